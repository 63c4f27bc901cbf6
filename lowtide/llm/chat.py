"""ChatML formatting with minimum-cost repair of each conversation's role sequence.

A state machine defines the allowed role transitions. A message can be relabelled, merged into the
previous turn, or preceded by empty turns, and dynamic programming finds the valid sequence with
the lowest cost. The result is rendered as ChatML.

Each message has a state transition cost matrix, and the min-plus product of these matrices gives
the costs for a sequence of messages. A conversation too long for one task is split into parts
whose products determine the states at the part boundaries, so the repair stays globally optimal.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lowtide.llm.corpus import sanitize_text
from lowtide.operators.scans import OrderedScan
from lowtide.sources.scratch import stage

# The current state is the role of the most recent turn.
STATES = ("start", "system", "user", "assistant", "tool", "end")
START, SYSTEM, USER, ASSISTANT, TOOL, END = range(len(STATES))
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL, END),
    TOOL: (ASSISTANT,),
    END: (),
}
UNKNOWN_ROLE = len(STATES)
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "model", "bot", "gpt"),
    TOOL: ("tool", "function"),
}

OPEN_TURN = "<|im_start|>{}\n"
CLOSE_TURN = "<|im_end|>\n"
BETWEEN_MERGED = "\n\n"
CHATML_MARKER_PATTERN = r"<\|(im_start|im_end)\|>"

# Fixed overhead added to each message's text size, which caps the number of messages per part.
MESSAGE_OVERHEAD_BYTES = 1024
PARTS_PER_GROUP = 1024

RENDERED_SCHEMA = """struct<
    text: string, spans: array<struct<role: string, edit: string, start: int, end: int>>,
    n_messages: int, n_merged: int, n_relabelled: int, n_inserted: int, repair_cost: double>"""


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit. ``label`` applies when assigning a role to a message with no known role.

    Adjacent messages that end up with the same role are always merged, so ``merge`` must not
    exceed the cost of separating them with an empty turn.
    """

    merge: float = 1
    insert: float = 2
    relabel: float = 4
    label: float = 1

    def __post_init__(self) -> None:
        if self.merge > self.insert:
            raise ValueError("a merge may not cost more than an insertion")


def format_conversations(
    messages: DataFrame, costs: RepairCosts = RepairCosts(), part_bytes: int = 1 << 20
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation of up to about ``part_bytes`` yields one row with ``part_no`` 0. A longer one
    yields several rows; concatenate their ``text`` in ``part_no`` order to get the full result.
    ``spans`` holds the role, edit and code point offsets in ``text`` of the content of each message
    and inserted turn, for building loss masks. The remaining columns report edit counts and cost.

    Messages are ordered by ``turn`` (nulls last), with ties broken by the standard role order and
    then a hash of the text. Duplicate rows are dropped. Null text is treated as empty, null or
    unknown roles are inferred by the repair, and null ids form a single conversation. Pipes are
    stripped from ChatML markers in the text to prevent turn injection. Among equal-cost repairs,
    the one whose roles at the end of a part come first in ``STATES`` is chosen. Other columns are
    ignored.
    """
    transition_costs = build_transition_costs(costs)
    messages_with_parts = _split_into_parts(messages, part_bytes)

    def group_by_part(df: DataFrame, *fields: str) -> DataFrame:
        sorted_messages = F.array_sort(
            F.collect_list(F.struct("reached", *fields))
        ).alias("messages")
        is_last = F.bool_or(F.col("reached") == F.col("total")).alias("is_last")
        return df.groupBy("conv", "part_no").agg(sorted_messages, is_last)

    parts_df = group_by_part(messages_with_parts, "role", "text")
    boundary_states = F.array(F.lit(START), F.lit(END))
    product_udf = _make_elementwise_udf(
        lambda part: _min_plus_product(transition_costs[list(_get_roles(part))]),
        "array<double>",
    )
    part_costs_df = stage(
        group_by_part(
            messages_with_parts.where(F.col("total") > part_bytes), "role"
        ).select(
            "conv",
            "part_no",
            product_udf(F.struct("messages", "is_last")).alias("costs"),
        )
    )
    max_part_no = part_costs_df.agg(F.max("part_no")).first()[0]
    if max_part_no:
        parts_df = parts_df.join(
            _resolve_boundary_states(part_costs_df, max_part_no),
            ["conv", "part_no"],
            "left",
        )
        boundary_states = F.coalesce("borders", boundary_states)

    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find_path = cache(
            lambda roles, *endpoints: find_min_cost_path(
                transition_costs[list(roles)], *endpoints
            )
        )
        for batch in batches:
            rendered_parts = (
                _render_part(
                    part,
                    find_path(_get_roles(part), *part["borders"]),
                    transition_costs,
                )
                for part in batch.to_pylist()
            )
            yield pa.array(rendered_parts, rendered_type)

    rendered_type = to_arrow_type(DataType.fromDDL(RENDERED_SCHEMA))
    part_struct = F.struct("messages", "is_last", boundary_states.alias("borders"))
    rendered_df = parts_df.withColumn(
        "rendered", F.arrow_udf(render_batches, RENDERED_SCHEMA)(part_struct)
    )
    return rendered_df.select("conv.conv_id", "part_no", "rendered.*")


def build_transition_costs(costs: RepairCosts) -> np.ndarray:
    """Return the minimum cost of consuming a message, indexed by (input role, from state, to state).

    The ``END`` role represents closing the conversation.
    """
    transition_costs = np.full((UNKNOWN_ROLE + 1, len(STATES), len(STATES)), np.inf)
    insert_costs = {
        transition: costs.insert * len(missing_turns)
        for transition, missing_turns in MISSING_TURNS.items()
    }
    merge_costs = {(role, role): costs.merge for role in ROLE_ALIASES}
    for (from_state, to_state), base_cost in (insert_costs | merge_costs).items():
        if to_state == END:
            transition_costs[END, from_state, END] = base_cost
            continue
        for role in (*ROLE_ALIASES, UNKNOWN_ROLE):
            label_cost = (
                costs.label
                if role == UNKNOWN_ROLE
                else costs.relabel * (role != to_state)
            )
            transition_costs[role, from_state, to_state] = base_cost + label_cost
    return transition_costs


def find_min_cost_path(
    cost_matrices: np.ndarray, start_state: int, end_state: int
) -> list[int]:
    """Return the minimum-cost state path through the cost matrices, with both endpoints (Viterbi)."""
    min_costs = np.where(np.arange(len(STATES)) == start_state, 0, np.inf)
    backpointers = []
    for matrix in cost_matrices:
        candidate_costs = min_costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        min_costs = candidate_costs.min(axis=0)
    path = [end_state]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _compute_missing_turns() -> dict[tuple[int, int], tuple[int, ...]]:
    """Return the shortest sequence of intermediate turns for each reachable pair of states."""
    missing_turns = {
        (from_state, to_state): ()
        for from_state in ALLOWED_TRANSITIONS
        for to_state in ALLOWED_TRANSITIONS[from_state]
    }
    for _ in STATES:
        for (from_state, via_state), turns in list(missing_turns.items()):
            for to_state in ALLOWED_TRANSITIONS[via_state]:
                missing_turns.setdefault((from_state, to_state), (*turns, via_state))
    return missing_turns


MISSING_TURNS = _compute_missing_turns()


def _split_into_parts(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Deduplicate messages and add ``part_no`` and the conversation's running and total size."""
    role_name = F.lower(F.trim("role"))
    role = F.coalesce(
        *[
            F.when(role_name.isin(*aliases), role_id)
            for role_id, aliases in ROLE_ALIASES.items()
        ]
    )
    role = F.coalesce(role, F.lit(UNKNOWN_ROLE))
    sort_key = F.struct(F.isnull("turn"), "turn", role, F.xxhash64(sanitize_text()))
    normalized_df = messages.select(
        F.struct("conv_id").alias("conv"),
        sort_key.alias("place"),
        role.alias("role"),
        F.regexp_replace(sanitize_text(), CHATML_MARKER_PATTERN, "<$1>").alias("text"),
        (F.octet_length(sanitize_text()).cast("bigint") + MESSAGE_OVERHEAD_BYTES).alias(
            "weight"
        ),
    )
    scan = OrderedScan.fit(normalized_df, ["conv"], ["place"])
    message_bytes = F.col("weight")
    is_duplicate = F.lag("place").over(scan.window).eqNullSafe(F.col("place"))
    flagged_df = scan.split(normalized_df, merge_copies=True).withColumn(
        "is_copy", is_duplicate
    )
    deduplicated_df = flagged_df.where("NOT is_copy")
    cumulative_df = scan.accumulate(
        deduplicated_df,
        sums={"reached": message_bytes},
        totals={"total": message_bytes},
    )
    return cumulative_df.withColumn(
        "part_no", F.expr(f"(reached - weight) div {part_bytes}")
    )


def _resolve_boundary_states(part_costs_df: DataFrame, max_part_no: int) -> DataFrame:
    """Compute the start and end state of each part from the ``costs`` of all parts.

    Parts are grouped recursively, with each group acting as a single part at the next level, so
    no task has to process more than one group at a time.
    """
    groups_df = part_costs_df.groupBy(
        "conv", F.expr(f"part_no div {PARTS_PER_GROUP}").alias("part_no")
    ).agg(F.array_sort(F.collect_list(F.struct("part_no", "costs"))).alias("members"))
    if max_part_no < PARTS_PER_GROUP:
        groups_df = groups_df.withColumn("borders", F.array(F.lit(START), F.lit(END)))
    else:
        product_udf = _make_elementwise_udf(
            lambda costs: _min_plus_product(_to_cost_matrices(costs)), "array<double>"
        )
        group_costs_df = stage(
            groups_df.select(
                "conv", "part_no", product_udf("members.costs").alias("costs")
            )
        )
        groups_df = groups_df.join(
            _resolve_boundary_states(group_costs_df, max_part_no // PARTS_PER_GROUP),
            ["conv", "part_no"],
        )

    path_udf = _make_elementwise_udf(
        lambda group: find_min_cost_path(
            _to_cost_matrices(group["costs"]), *group["borders"]
        ),
        "array<int>",
    )
    return stage(
        groups_df.withColumn(
            "path", path_udf(F.struct(F.col("members.costs").alias("costs"), "borders"))
        )
        .select(
            "conv", "path", F.posexplode("members.part_no").alias("at", "member_no")
        )
        .selectExpr(
            "conv", "member_no AS part_no", "array(path[at], path[at + 1]) AS borders"
        )
    )


def _make_elementwise_udf(func, return_type: str):
    """Wrap ``func`` as an element-wise Arrow UDF, meant for the few rows from long conversations."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in values.to_pylist()], arrow_type)

    return F.arrow_udf(apply, return_type)


def _to_cost_matrices(flat_costs: Sequence[Sequence[float]]) -> np.ndarray:
    return np.reshape(flat_costs, (-1, len(STATES), len(STATES)))


def _min_plus_product(cost_matrices: np.ndarray) -> np.ndarray:
    return reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
    ).ravel()


def _get_roles(part: dict) -> tuple[int, ...]:
    return (
        *(message["role"] for message in part["messages"]),
        *[END] * part["is_last"],
    )


def _render_part(part: dict, path: Sequence[int], transition_costs: np.ndarray) -> dict:
    """Render one part as ChatML. Each turn is closed by its successor so merges can span parts."""
    roles = _get_roles(part)
    texts = [message["text"] for message in part["messages"]]
    fragments = []
    spans = []
    edit_counts = Counter()
    offset = 0
    for input_role, from_state, to_state, text in zip(
        roles, path, path[1:], [*texts, ""]
    ):
        message_edits = ["relabelled"] * (input_role != to_state) + ["merged"] * (
            from_state == to_state
        )
        missing_turns = (
            () if from_state == to_state else MISSING_TURNS[from_state, to_state]
        )
        turns = [
            *((role, ["inserted"], "") for role in missing_turns),
            (to_state, message_edits, text),
        ]
        for role, turn_edits, content in turns:
            fragments += [_format_turn_prefix(from_state, role), content]
            start = offset + len(fragments[-2])
            from_state, offset = role, start + len(content)
            edit_counts.update(turn_edits)
            if role != END:
                spans.append(
                    (STATES[role], "+".join(turn_edits) or None, start, offset)
                )
    return {
        "text": "".join(fragments),
        "spans": spans,
        "n_messages": len(texts),
        **{
            f"n_{edit}": edit_counts[edit]
            for edit in ("merged", "relabelled", "inserted")
        },
        "repair_cost": transition_costs[roles, path[:-1], path[1:]].sum(),
    }


def _format_turn_prefix(previous_role: int, role: int) -> str:
    if role == previous_role:
        return BETWEEN_MERGED
    return CLOSE_TURN * (previous_role != START) + OPEN_TURN.format(STATES[role]) * (
        role != END
    )
