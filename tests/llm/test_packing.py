"""Test best-fit packing against a brute-force bin search and check packing plan invariants."""

from __future__ import annotations

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from lowtide.llm import jobs
from lowtide.llm.corpus import read_table
from lowtide.llm.packing import (
    PackingSettings,
    pack_best_fit,
    fill_sequences,
    pack_documents,
)
from tests.helpers import assert_same_rows
from tests.llm.brute_force import split_words
from tests.llm.odd_rows import table, add_conflicting_columns

SIZED_DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, cluster_id bigint, n_tokens bigint"
)


def assert_valid_plan(
    plan: pd.DataFrame, doc_lengths: dict[int, int], capacity: int
) -> None:
    """Assert that pieces cover their documents and sequences without gaps or overlaps.

    A sequence must not exceed the capacity or contain two pieces from the same source or cluster.
    """
    for group_col, offset_col in (
        ("doc_id", "token_start"),
        ("sequence_id", "sequence_offset"),
    ):
        sorted_plan = plan.sort_values(offset_col)
        assert (
            sorted_plan.groupby(group_col).n_tokens.cumsum()
            == sorted_plan[offset_col] + sorted_plan.n_tokens
        ).all()
    assert plan.groupby("doc_id").n_tokens.sum().to_dict() == doc_lengths
    assert plan.groupby("sequence_id").n_tokens.sum().max() <= capacity
    for key in ("source", "cluster_id"):
        assert not plan.dropna(subset=key).duplicated(["sequence_id", key]).any()


@given(
    st.lists(
        st.tuples(st.integers(1, 12), *[st.sampled_from([0, 1, 2, 4, 8])] * 2),
        max_size=60,
    )
)
@settings(deadline=None, database=None, derandomize=True)
def test_best_fit_selects_fullest_compatible_bin(items):
    bins: list[list[tuple]] = []
    for item, placement in zip(items, pack_best_fit(items, 12), strict=True):
        candidates = [
            (-used, bin_index)
            for bin_index, bin_items in enumerate([*bins, []])
            if (used := sum(size for size, _, _ in bin_items)) + item[0] <= 12
            and not any(
                item[1] & source_mask or item[2] & cluster_mask
                for _, source_mask, cluster_mask in bin_items
            )
        ]
        negated_used, bin_index = min(candidates)
        assert placement == (bin_index, -negated_used)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append(item)


def test_skewed_source_and_cluster_are_distributed_across_bounded_shards(spark):
    rng = random.Random(3)
    packing_settings = PackingSettings(capacity=100, shard_pieces=400)
    rows = [
        (
            doc_id,
            f"s{rng.randrange(30) * (doc_id % 3 > 0)}",
            doc_id * (doc_id % 3 != 1),
            rng.randint(1, 130),
        )
        for doc_id in range(3000)
    ]
    documents = table(spark, rows, SIZED_DOCUMENTS_SCHEMA)
    plan = pack_documents(documents, packing_settings)
    pieces = plan.toPandas()
    assert_valid_plan(pieces, {row[0]: row[3] for row in rows}, 100)
    assert pieces.n_tokens.sum() / pieces.sequence_id.nunique() > 96
    assert (pieces.sequence_id // 2**32).value_counts().max() < 480
    assert_same_rows(pack_documents(documents.repartition(7), packing_settings), plan)


def test_packs_edge_case_documents(spark):
    rows = [
        (1, None, None, 4),
        (2, None, None, 4),
        (2, None, None, 4),
        (None, "a", 1, 2),
    ]
    rows += [
        (3, "a", 3, 0),
        (4, "a", 4, None),
        (5, "a", 5, -1),
        (6, "b", 6, 20),
        (7, "c", 1, 2),
    ]
    documents = add_conflicting_columns(
        table(spark, rows, SIZED_DOCUMENTS_SCHEMA), "length", "sequence_id"
    )
    plan = pack_documents(documents, PackingSettings(capacity=10)).drop(
        "source", "cluster_id"
    )
    assert set(plan.collect()) == {
        (6, 0, 10, 0, 0),
        (6, 10, 10, 1, 0),
        (1, 0, 4, 2, 0),
        (2, 0, 4, 2, 4),
        (7, 0, 2, 2, 8),
        (None, 0, 2, 3, 0),
        *((doc_id, 0, 0, None, None) for doc_id in (3, 4, 5)),
    }
    assert pack_documents(documents.limit(0)).isEmpty()


def test_fill_sequences_applies_plan_to_token_ids(spark):
    encoded = table(
        spark,
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7]), (3, [])],
        "doc_id int, ids array<int>",
    )
    sized_documents = encoded.selectExpr(
        "*", "doc_id AS source", "doc_id AS cluster_id", "size(ids) n_tokens"
    )
    sequences = fill_sequences(
        pack_documents(sized_documents, PackingSettings(capacity=4)), encoded
    )
    assert sorted(sequences.collect()) == [
        (0, [1, 2, 3, 4], [1], [0]),
        (1, [5, 6, 7], [1, 2], [0, 1]),
    ]


def test_packing_job_packs_all_tokens_with_high_utilisation(spark, source):
    documents = read_table(spark, source, "documents").collect()
    plan = jobs.best_fit_packing(spark, source).toPandas()
    assert_valid_plan(
        plan, {row.doc_id: len(split_words(row.text)) + 1 for row in documents}, 1024
    )
    assert plan.n_tokens.sum() / plan.sequence_id.nunique() > 0.97 * 1024
    assert plan.cluster_id.nunique() <= len({row.text for row in documents})
