"""Tests comparing MaxScore top-k search with brute-force scoring of all pairs."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lowtide.llm import jobs
from lowtide.llm.definitions import EXACT_TOP_K_SQL
from lowtide.llm.search import (
    SearchSettings,
    build_inverted_index,
    search_max_score,
    quantize,
    search_top_k,
)
from tests.helpers import assert_same_rows
from tests.llm.odd_rows import run_duckdb_query, table, add_conflicting_columns

SPARSE_VECTORS = st.dictionaries(st.integers(0, 6), st.integers(-4, 4))


def dot_product(query: dict, candidate: dict) -> int:
    return sum(
        (weight or 0) * (candidate.get(term) or 0) for term, weight in query.items()
    )


@given(
    st.lists(SPARSE_VECTORS, min_size=1, max_size=25),
    SPARSE_VECTORS,
    st.integers(-5, 25),
)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_pruning_retains_all_rows_above_threshold(rows, query, threshold):
    entry_type = pa.struct({"key": pa.int64(), "value": pa.int64()})
    index = build_inverted_index(
        pa.array([list(row.items()) for row in rows], pa.list_(entry_type))
    )
    scores = {row_index: dot_product(query, row) for row_index, row in enumerate(rows)}
    expected = {
        row_index: score for row_index, score in scores.items() if score > threshold
    }
    assert dict(zip(*search_max_score(index, len(rows), query, threshold))) == expected


@pytest.mark.parametrize("sizes", [SearchSettings(), SearchSettings(7, 300, 9)])
def test_sparse_search_handles_ties_and_negative_weights(spark, sizes):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(40)]
    vectors = {
        n: {
            term: rng.randint(-2, 3)
            for term in rng.sample(vocabulary, rng.randrange(6))
        }
        for n in range(-20, 900)
    }
    vectors |= {n: {"w1": 3, "w2": None} for n in range(900, 1200)} | {
        1200: {"unique": -1}
    }
    rows = [*vectors.items(), (None, {"w1": 9}), (1230, None)]
    vectors_df = table(spark, rows, "vec_id bigint, terms map<string, int>")
    vectors_df = add_conflicting_columns(
        vectors_df, "shard", "block", "entries", "score"
    )
    expected = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 30 == 0):
        ranked = sorted(
            (-dot_product(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[: sizes.k], 1)
        ]
    assert (
        sorted(
            search_top_k(
                vectors_df.where("vec_id % 30 = 0"), vectors_df, sizes
            ).collect()
        )
        == expected
    )


def test_skips_invalid_embeddings_and_ranks_duplicate_candidates_separately(spark):
    rows = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, [-1.0, 1.0]),
        (1, [-1.0, 1.0]),
        (2, []),
    ]
    rows += [
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (7, [1e30]),
        (8, [0.25]),
    ]
    vectors_df = quantize(table(spark, rows, "vec_id bigint, embedding array<float>"))
    actual = search_top_k(vectors_df.where("vec_id IN (0, 3, 5)"), vectors_df).collect()
    assert sorted(actual) == [
        (0, 1, 8, 8192),
        (0, 2, 2, 0),
        (0, 3, 1, -33024),
        (0, 4, 1, -33024),
    ]
    assert (
        search_top_k(vectors_df.limit(0), vectors_df).isEmpty()
        and search_top_k(vectors_df, vectors_df.limit(0)).isEmpty()
    )


def test_job_matches_reference_sql(spark, source):
    assert_same_rows(
        jobs.exact_top_k(spark, source),
        run_duckdb_query(source, "embeddings", EXACT_TOP_K_SQL),
    )
