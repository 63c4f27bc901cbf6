"""SimHash near-duplicate detection by a range join on the popcounts of fingerprint segments.

Each fingerprint maps to a point whose coordinates are its segment popcounts. Flipping a bit moves
the point one step along one axis, so Manhattan distance is a lower bound on Hamming distance.
Points are replicated to the grid cells within half the maximum distance, an equi-join on the cell
finds all candidate pairs, and their exact Hamming distance is then checked.

Identical fingerprints are deduplicated first. Each has a bounded number of neighbours, so the edge
count is linear in corpus size rather than quadratic in group size. Skewed cells are salted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.functions.arrays import constant_array
from lowtide.llm.batches import (
    build_list_array,
    apply_text_kernel,
    segment_sums,
    split_words,
)
from lowtide.llm.components import connected_components
from lowtide.llm.corpus import flatten_row_and_result, with_struct_fields
from lowtide.operators.lookups import look_up
from lowtide.operators.salting import SaltingPlan
from lowtide.sources.scratch import stage

# Two unrelated fingerprints match on all 16 segment popcounts with probability about 2^-30.
SEGMENT_BITS = 4
N_SEGMENTS = 64 // SEGMENT_BITS
SEGMENT_LSB_MASK = sum(1 << SEGMENT_BITS * segment for segment in range(N_SEGMENTS))
# Shuffling one row costs about as much as this many pair comparisons.
COMPARISONS_PER_ROW = 100


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 3
    max_distance: int = 2


def with_fingerprints(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of the full ``text`` as a bigint.

    A-Z is lower-cased, and a bit is 1 if it is set in the XXH64 of over half the shingles, counting
    duplicates. A text shorter than a shingle is hashed as one shingle. Null or blank text gives 0.
    """
    kernel = partial(_compute_fingerprints, settings.shingle_words)
    return with_struct_fields(
        documents, apply_text_kernel(kernel, "fingerprint bigint")
    )


def group_fingerprints(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Assign a near-duplicate group to each row with a ``doc_id`` and a ``fingerprint``.

    A group is a connected component whose edges join fingerprints at most ``max_distance`` bits
    apart. Its ``component_id`` is its smallest id, null only if all ids are null; its ``root`` is
    its smallest fingerprint. Every row is returned, including duplicates, and a null fingerprint
    is treated as 0. Drop text columns before calling this function.
    """
    fingerprint = F.coalesce("fingerprint", F.lit(0)).alias("fingerprint")
    df = stage(df.select(F.struct("*").alias("row"), fingerprint))
    nodes = stage(
        df.groupBy("fingerprint").agg(
            F.min("row.doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    roots = connected_components(
        find_near_duplicate_pairs(nodes, settings.max_distance)
    )
    connected_nodes = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    groups = connected_nodes.groupBy("root").agg(
        F.min("first").alias("lowest"), F.count("*").alias("size")
    )
    members = look_up(connected_nodes, stage(groups), "root", "size").select(
        "fingerprint", "root", "lowest"
    )
    result = F.struct(
        F.coalesce("lowest", "first").alias("component_id"),
        F.coalesce("root", "fingerprint").alias("root"),
    )
    assignments = nodes.join(members, "fingerprint", "left")
    assignments = stage(assignments.select("fingerprint", "n", result.alias("result")))
    return flatten_row_and_result(look_up(df, assignments, "fingerprint", "n"))


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest ``doc_id``, with all its columns.

    Null ids sort last, and null and blank texts form one group. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    join_keys = ["id_hash", "text_hash"]
    hashes = [
        F.xxhash64(name).alias(key) for name, key in zip(("doc_id", "text"), join_keys)
    ]
    fingerprints = with_fingerprints(
        documents.select("doc_id", "text", *hashes), settings
    )
    representatives = (
        group_fingerprints(fingerprints.drop("text"), settings)
        .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root")
        .agg(*[F.min(key).alias(key) for key in join_keys])
    )
    keyed_df = documents.select(F.struct("*").alias("row"), *hashes)
    # After an inner join on plain columns, Spark can reuse the partitioning to deduplicate.
    return (
        keyed_df.join(representatives, join_keys)
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def find_near_duplicate_pairs(points: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair of distinct fingerprints within the distance once, as ``first``, ``second``.

    Any two points have one canonical shortest walk, which takes the axes in order and starts with
    a negative step. The join key is the cell at its midpoint: the first point is replicated to the
    end cells of all first halves, and the second to the start cells of all second halves.
    """
    left_walks = [
        walk
        for walk in _enumerate_walks(-(-max_distance // 2))
        if not walk or walk[0][1] < 0
    ]
    right_walks = _enumerate_walks(max_distance // 2)
    point = segment_popcounts(F.col("fingerprint"))
    points = points.select("fingerprint", point.alias("point"))
    # Hint a sort-merge join: the optimizer ignores the explode's fan-out and might broadcast.
    left, right = (
        _explode_to_cells(points, walks, sign)
        .withColumnRenamed("visitor", name)
        .hint("merge")
        for name, walks, sign in (("a", left_walks, 1), ("b", right_walks, -1))
    )
    is_canonical_walk = F.expr(
        """CASE WHEN a.n_steps = 0 THEN b.n_steps = 0 AND a.fingerprint < b.fingerprint
                ELSE a.n_steps - b.n_steps IN (0, 1) AND (
                    b.n_steps = 0 OR a.last_step = b.first_step
                    OR abs(a.last_step) < abs(b.first_step))
           END"""
    )
    first = F.col("a.fingerprint")
    second = F.col("b.fingerprint")
    is_within_distance = F.bit_count(first.bitwiseXOR(second)) <= max_distance
    candidate_pairs = _salt_skewed_cells(points, right_walks).join(
        left, right, "a.fingerprint"
    )
    return candidate_pairs.where(is_canonical_walk & is_within_distance).select(
        first.alias("first"), second.alias("second")
    )


def segment_popcounts(fingerprint: Column) -> Column:
    """Return a fingerprint's point as a packed bigint, each segment holding its own popcount."""
    return sum(
        F.shiftrightunsigned(fingerprint, bit).bitwiseAND(SEGMENT_LSB_MASK)
        for bit in range(SEGMENT_BITS)
    )


def _enumerate_walks(max_steps: int) -> list[tuple[tuple[int, int], ...]]:
    """List the walks of (axis, direction) steps that take the axes in order and never backtrack."""
    steps = [(axis, direction) for axis in range(N_SEGMENTS) for direction in (-1, 1)]
    return [
        walk
        for length in range(max_steps + 1)
        for walk in combinations_with_replacement(steps, length)
        if not any((axis, -direction) in walk for axis, direction in walk)
    ]


def _salt_skewed_cells(points: DataFrame, walks: list) -> SaltingPlan:
    """Build a salting plan for cells that receive many fingerprints with the same popcounts."""
    hot_points = (
        points.groupBy("point").count().where(F.col("count") > COMPARISONS_PER_ROW)
    )
    join_cost = F.ceil(F.pow(F.sum("visitor.count"), 2) / COMPARISONS_PER_ROW).alias(
        "work"
    )
    return SaltingPlan.from_counts(
        _explode_to_cells(hot_points, walks, -1).groupBy("cell").agg(join_cost),
        "cell",
        "work",
    )


def _explode_to_cells(points: DataFrame, walks: list, sign: int) -> DataFrame:
    """Explode each point into one row per walk, with a ``cell`` key and a ``visitor`` payload.

    ``cell`` is the end of a walk from the point if ``sign`` is 1, or the start of a walk to the
    point if it is -1.
    """
    packed_walks = [
        [direction << SEGMENT_BITS * axis for axis, direction in walk] for walk in walks
    ]

    def look_up_by_walk(values) -> Column:
        return constant_array(values, "bigint")[F.col("walk")]

    offsets = constant_array([sign * sum(steps) for steps in packed_walks], "bigint")
    payload = F.struct(
        *points.drop("point").columns,
        look_up_by_walk(map(len, packed_walks)).alias("n_steps"),
        look_up_by_walk(sum(steps[:1]) for steps in packed_walks).alias("first_step"),
        look_up_by_walk(sum(steps[-1:]) for steps in packed_walks).alias("last_step"),
    )
    exploded_df = points.select("*", F.posexplode(offsets).alias("walk", "shift"))
    return exploded_df.select(
        (F.col("point") + F.col("shift")).alias("cell"), payload.alias("visitor")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    n_windows = max(len(words.values) - shingle_words + 1, 0)
    is_within_text = words.owners[:n_windows] == words.owners[shingle_words - 1 :]
    shifted_words = (
        words.values[offset : offset + n_windows] for offset in range(shingle_words)
    )
    separator = pa.scalar(" ", texts.type)
    hashes = _hash_shingles(
        pc.binary_join_element_wise(*shifted_words, separator).filter(is_within_text)
    )

    n_shingles = np.maximum(words.counts - shingle_words + 1, 0)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        is_set = 2 * segment_sums((hashes >> bit) & 1, n_shingles) > n_shingles
        fingerprints |= is_set.astype(np.int64) << bit

    is_short = (words.counts > 0) & (n_shingles == 0)
    short_text_words = build_list_array(words.values, words.counts).filter(is_short)
    fingerprints[is_short] = _hash_shingles(pc.binary_join(short_text_words, separator))
    return {"fingerprint": fingerprints}


def _hash_shingles(shingles: pa.Array) -> np.ndarray:
    """Hash each shingle with XXH64 and seed 42, matching Spark's ``xxhash64``."""
    encoded = shingles.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(42)), np.uint64
    ).view(np.int64)
