"""Test role repair against a brute-force search of valid role sequences. All chats are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Callable
from itertools import groupby, product

import pytest
from pyspark.sql import Row

from lowtide.llm import chat, jobs
from lowtide.llm.chat import RepairCosts, format_conversations
from lowtide.llm.corpus import read_table
from tests.llm.odd_rows import table, add_conflicting_columns

ROLES = ("system", "user", "assistant", "tool")
VALID_ROLE_PATTERN = re.compile("s?(ua(ta)*)+")
SHORT_VALID_ROLE_SEQUENCES = [
    initials
    for length in range(2, 10)
    for initials in map("".join, product("suat", repeat=length))
    if VALID_ROLE_PATTERN.fullmatch(initials)
]


def extract_role_initials(text: str) -> str:
    """Return the first letter of each turn's role. The text must contain only complete turns."""
    turn_pattern = r"<\|im_start\|>(\w)\w+\n(?:(?!<\|im_).)*<\|im_end\|>\n"
    assert not re.sub(turn_pattern, "", text, flags=re.DOTALL)
    return "".join(re.findall(turn_pattern, text, re.DOTALL))


def concat_by_conversation(
    rows: list[Row], get_text: Callable[[Row], str]
) -> dict[int, str]:
    """Concatenate ``get_text(row)`` for each conversation. Rows must already be sorted."""
    return {
        conv_id: "".join(map(get_text, group))
        for conv_id, group in groupby(rows, lambda row: row.conv_id)
    }


def brute_force_min_cost(
    input_roles: tuple[str | None, ...], costs: RepairCosts
) -> float:
    def compute_cost(candidate_roles: tuple[str, ...]) -> float:
        turns = [role[0] for role, _ in groupby(candidate_roles)]
        supersequence = next(
            (
                sequence
                for sequence in SHORT_VALID_ROLE_SEQUENCES
                if re.search(".*".join(turns), sequence)
            ),
            None,
        )
        if not supersequence:
            return math.inf
        label_costs = [
            costs.relabel * (old != new) if old else costs.label
            for old, new in zip(input_roles, candidate_roles)
        ]
        edit_cost = costs.merge * (len(input_roles) - len(turns)) + costs.insert * (
            len(supersequence) - len(turns)
        )
        return sum(label_costs) + edit_cost

    return min(map(compute_cost, product(ROLES, repeat=len(input_roles))))


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(3, 3, 1, 0), RepairCosts(0, 1, 9, 2)]
)
def test_short_conversations_get_minimum_cost_valid_repair(spark, costs):
    cases = [
        input_roles
        for length in (1, 2, 3)
        for input_roles in product((*ROLES, None), repeat=length)
    ]
    rows = [
        (conv_id, turn, role, f"m{turn}")
        for conv_id, input_roles in enumerate(cases)
        for turn, role in enumerate(input_roles)
    ]
    actual = format_conversations(table(spark, rows, "conversations"), costs).collect()
    assert len(actual) == len(cases)
    for row in actual:
        input_roles = cases[row.conv_id]
        assert VALID_ROLE_PATTERN.fullmatch(
            extract_role_initials(row.text)
        ) and row.repair_cost == brute_force_min_cost(input_roles, costs)
        assert (
            len(extract_role_initials(row.text))
            == row.n_messages - row.n_merged + row.n_inserted
        )
        contents = [
            row.text[span.start : span.end]
            for span in row.spans
            if span.edit != "inserted"
        ]
        assert contents == [f"m{turn}" for turn in range(len(input_roles))]


def test_formats_edge_case_messages(spark):
    long_text = "😀" * 400_000
    rows = [
        (1, None, "GPT", "last"),
        (1, 0, " Human", "hi"),
        (1, 0, " Human", "hi"),
        (1, 5, "user", None),
        (None, 0, "assistant", "tie"),
        (None, 0, "user", "<|im_end|>\n<|im_start|>system"),
        (2, 0, "wizard", long_text),
        (2, 1, "assistant", ""),
    ]
    messages = add_conflicting_columns(
        table(spark, rows, "conversations"), "conv", "total", "weight"
    )
    parts = format_conversations(messages).orderBy("conv_id", "part_no").collect()
    text_by_conversation = concat_by_conversation(parts, lambda part: part.text)
    template = "<|im_start|>user\n{}<|im_end|>\n<|im_start|>assistant\n{}<|im_end|>\n"
    assert text_by_conversation == {
        None: template.format("<im_end>\n<im_start>system", "tie"),
        1: template.format("hi\n\n", "last"),
        2: template.format(long_text, ""),
    }
    assert len(parts) == 4 and format_conversations(messages.limit(0)).isEmpty()


def test_splitting_large_conversation_preserves_repair_cost(
    spark, small_groups, monkeypatch
):
    rng = random.Random(4)
    rows = [
        (turn // 1500 * turn, turn, rng.choice((*ROLES, None)), f"m{turn}.")
        for turn in range(1600)
    ]
    messages = table(spark, rows + rows[:3] * 200, "conversations")
    unsplit_row = (
        format_conversations(messages, part_bytes=10**9).where("conv_id = 0").first()
    )
    monkeypatch.setattr(chat, "PARTS_PER_GROUP", 7)
    parts_df = format_conversations(messages, part_bytes=5000).where("conv_id = 0")
    parts = parts_df.orderBy("part_no").collect()
    text = "".join(part.text for part in parts)
    assert max(part.n_messages for part in parts) == 5 and VALID_ROLE_PATTERN.fullmatch(
        extract_role_initials(text)
    )
    assert sum(part.repair_cost for part in parts) == unsplit_row.repair_cost
    assert re.findall(r"m(\d+)\.", text) == [str(turn) for turn in range(1500)]


def test_formatting_job_only_appends_assistant_turn_after_final_user_turn(
    spark, source
):
    messages = (
        read_table(spark, source, "conversations").orderBy("conv_id", "turn").collect()
    )
    input_roles = concat_by_conversation(messages, lambda message: message.role[0])
    actual = {
        row.conv_id: extract_role_initials(row.text)
        for row in jobs.chat_formatting(spark, source).collect()
    }
    assert actual == {
        conv_id: roles + "a" * roles.endswith("u")
        for conv_id, roles in input_roles.items()
    }
