"""Tests comparing SimHash fingerprints, the range join and duplicate groups with brute force."""

from __future__ import annotations

import random
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from lowtide.llm import jobs
from lowtide.llm.components import connected_components
from lowtide.llm.corpus import read_table
from lowtide.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_pairs,
    with_fingerprints,
)
from lowtide.operators.lookups import BROADCAST_KEYS_SETTING
from tests.helpers import explain_plan, settings
from tests.llm import brute_force
from tests.llm.odd_rows import (
    create_edge_case_documents,
    generate_prose,
    table,
    create_texts_df,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(first: int, second: int) -> int:
    return ((first ^ second) % 2**64).bit_count()


def generate_clustered_fingerprints() -> list[int]:
    """Generate fingerprints clustered around a few centres, including all zeros and all ones.

    The flipped bits often fall in the same segment.
    """
    rng = random.Random(5)
    bit_positions = (0, 1, 2, 3, 4, 5, 30, 31, 60, 61, 62, 63)
    centres = (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3)))
    flip_masks = [
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(6)))
        for _ in range(120)
    ]
    return sorted(
        {to_signed_int64(centre ^ mask) for centre in centres for mask in flip_masks}
    )


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_brute_force_on_edge_cases(spark, length):
    documents = create_edge_case_documents(spark, "Fingerprint")
    for row in with_fingerprints(documents, SimHashSettings(length)).collect():
        assert row.fingerprint == to_signed_int64(
            brute_force.fingerprint(row.text, length)
        )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    fingerprints_df = with_fingerprints(create_texts_df(spark, ["a é c", "word"]))
    assert (
        fingerprints_df.where(F.col("fingerprint") == F.xxhash64("text")).count() == 2
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_range_join_finds_each_near_duplicate_pair_once(spark, max_distance):
    fingerprints = generate_clustered_fingerprints()
    actual = find_near_duplicate_pairs(
        table(spark, zip(fingerprints), "fingerprint bigint"), max_distance
    ).collect()
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_range_join_salts_skewed_key(spark, small_groups):
    skewed_fingerprints = [
        int("".join(digits), 16) for digits in product("3569ac", repeat=4)
    ]
    fingerprints = sorted(
        {*skewed_fingerprints, *generate_clustered_fingerprints(), 0x3331, 0x3377}
    )
    pairs_df = find_near_duplicate_pairs(
        table(spark, zip(fingerprints), "fingerprint bigint"), 2
    )
    expected = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert "_salt" in explain_plan(pairs_df)
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain_edges = pairwise(rng.sample(range(60), 60))
    star_edges = [(500, leaf) for leaf in range(100, 400)]
    random_edges = [
        (rng.randrange(600, 700), rng.randrange(700, 800)) for _ in range(80)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges[:5]]
    with settings(spark, {BROADCAST_KEYS_SETTING: "3"}):
        components_df = connected_components(
            table(spark, [*edges, (900, 900)], "a bigint, b bigint")
        )
    expected = brute_force.roots({node for edge in edges for node in edge}, edges)
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_grouping_is_transitive_and_includes_exact_duplicates(spark):
    rows = [
        (9, 0b111111),
        (8, 0b1111),
        (7, 0b11),
        (6, None),
        (None, 0),
        (3, -1),
        (None, 255 << 40),
    ]
    rows += [(100 + i, 0b1111) for i in range(500)]
    with settings(spark, {BROADCAST_KEYS_SETTING: "1"}):
        actual = group_fingerprints(
            table(spark, rows, "doc_id bigint, fingerprint bigint")
        ).collect()
    assert len(actual) == len(rows)
    assert all(
        row.component_id == {-1: 3, 255 << 40: None}.get(row.fingerprint, 6)
        for row in actual
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    documents = create_edge_case_documents(spark, "identity", "fingerprint", "root")
    deduplicated_df = drop_near_duplicates(documents)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == documents.columns and {
        row.root for row in rows
    } == {"mine"}
    assert sorted(row.doc_id for row in rows if row.doc_id is not None) == [
        0,
        *range(3, 12),
        11,
    ]
    assert [row.text for row in rows if row.doc_id is None] == [generate_prose(4)]
    assert drop_near_duplicates(documents.limit(0)).isEmpty()


def test_texts_are_shuffled_only_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(drop_near_duplicates(create_texts_df(spark, ["a", "b"])))
    assert "Exchange" not in plan.partition("SortMergeJoin")[0]


def test_job_matches_all_pairs_comparison(spark, source):
    documents = read_table(spark, source, "documents").collect()
    fingerprints = {row.doc_id: brute_force.fingerprint(row.text) for row in documents}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in brute_force.roots(fingerprints, edges).items()
    ]
    assert sorted(jobs.simhash_near_dedup(spark, source).collect()) == sorted(expected)
