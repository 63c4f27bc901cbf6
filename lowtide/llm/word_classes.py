"""Exchange clustering: find word classes that maximise the likelihood of a class bigram model.

Implements Martin, Liermann and Ney (1998), distributed as in Uszkoreit and Brants (2008). In each
sweep, tasks move a random subset of the words to their best class, and the class counts are then
recomputed. A sweep that lowers the likelihood is rolled back, and later sweeps move fewer words.

Class assignments are stored with one row per shard of words. Assignments of the most frequent
words are broadcast and the rest are joined. Each word's neighbour counts are pre-aggregated by
class before the shuffle. Only the broadcast assignments and the class bigram count matrix are
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.config import SEED
from lowtide.llm.batches import limit_arrow_batch_size
from lowtide.llm.corpus import stage_and_clean_shuffle
from lowtide.llm.packed_counts import (
    Counts,
    merge_counts,
    downcast_unsigned,
    pack,
    pack_counts_by_group,
    unpack,
)
from lowtide.sources.scratch import stage

INITIAL_MOVE_FRACTION = 0.5
# A word changes class only if the gain exceeds this tolerance for floating-point error.
MIN_GAIN = 1e-6

# These limits bound memory per task. A larger corpus gets more shards and more rows.
SHARD_TOKENS = 1 << 20
SHARD_WORDS = 1 << 13
MAX_NEIGHBOURS_PER_ROW = 1 << 16

NEIGHBOURS_SCHEMA = "part bigint, counts binary"


@dataclass(frozen=True)
class WordShards:
    """Round-robin sharding of word ids, which run from 0 in descending order of frequency.

    The classes of the first ``n_broadcast`` words are broadcast. Only ``n_words`` affects the
    clustering result.
    """

    n_words: int
    n_shards: int
    n_broadcast: int

    @classmethod
    def fit(
        cls, spark: SparkSession, n_words: int, n_tokens: int, n_broadcast: int
    ) -> WordShards:
        min_shards = math.ceil(max(n_tokens / SHARD_TOKENS, n_words / SHARD_WORDS))
        n_shards = min(max(min_shards, spark.sparkContext.defaultParallelism), n_words)
        return cls(n_words, n_shards, min(n_broadcast, n_words))


def count_neighbours(
    left_ids: np.ndarray, right_ids: np.ndarray, shards: WordShards
) -> pa.RecordBatch:
    """Count bigrams of word ids in both directions, returning rows of ``NEIGHBOURS_SCHEMA``.

    Word ``w`` has side id ``2 * w`` for its left context and ``2 * w + 1`` for its right context.
    Each shard has an even ``part`` for neighbours whose class is broadcast, and an odd ``part``
    for neighbours whose class is joined from that shard.
    """
    n_words = shards.n_words
    n_shards = shards.n_shards
    keys = np.r_[
        2 * right_ids * n_words + left_ids, (2 * left_ids + 1) * n_words + right_ids
    ]
    keys, counts = np.unique(keys, return_counts=True)
    word_ids = keys // (2 * n_words)
    neighbour_ids = keys % n_words
    is_joined = neighbour_ids >= shards.n_broadcast
    # Only the most frequent words can exceed a shard's share of the tokens, so their counts are
    # sharded by neighbour to avoid skew.
    shard_ids = (
        np.where(is_joined | (word_ids < n_shards), neighbour_ids, word_ids) % n_shards
    )
    return _pack_count_rows(2 * shard_ids + is_joined, keys, counts, "part")


def run_exchange_clustering(
    neighbours: DataFrame,
    shards: WordShards,
    n_classes: int,
    n_fixed: int,
    n_sweeps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``class`` of every word id (``number``), and the class bigram count matrix.

    ``neighbours`` holds the output of ``count_neighbours`` for the whole corpus. The first
    ``n_fixed`` words are pinned to the first classes, which no other word can join.
    """
    limit_arrow_batch_size()
    contexts = _aggregate_contexts(neighbours)
    initial_classes = _initialize_classes(
        neighbours.sparkSession, shards, n_classes, n_fixed
    )
    state, pair_counts = _compute_class_counts(
        contexts, initial_classes, shards, n_classes
    )
    move_fraction = INITIAL_MOVE_FRACTION
    for sweep in range(n_sweeps if shards.n_words > n_classes else 0):
        classes = _apply_class_moves(
            state, pair_counts, shards, n_fixed, sweep, move_fraction
        )
        new_state, new_pair_counts = _compute_class_counts(
            contexts, classes, shards, n_classes
        )
        if log_likelihood(new_pair_counts) >= log_likelihood(pair_counts):
            state, pair_counts = new_state, new_pair_counts
        else:
            move_fraction /= 2
    assignments = state.select("shard", F.posexplode("classes").alias("place", "class"))
    word_id = F.col("place").cast("bigint") * shards.n_shards + F.col("shard")
    return assignments.select(word_id.alias("number"), "class"), pair_counts


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the part of the corpus log-likelihood that depends on the class assignments."""
    return (
        _xlogx(pair_counts).sum()
        - _xlogx(pair_counts.sum(axis=0)).sum()
        - _xlogx(pair_counts.sum(axis=1)).sum()
    )


def compute_move_gains(
    pair_counts: np.ndarray,
    current_class: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gain from moving a word from ``current_class`` to each class.

    ``left`` and ``right`` count its neighbours by class; ``self_loops`` counts bigrams of the word
    with itself. For a batch with one row per word, each word's gains assume that no other moves.
    """
    shape, self_loops = left.shape, np.reshape(self_loops, (-1, 1))
    left, right = np.atleast_2d(left, right)
    current_class = np.atleast_1d(current_class)
    is_current = current_class[:, None] == np.arange(len(pair_counts))
    n_out, n_in = (
        side.sum(axis=1, keepdims=True) + self_loops for side in (right, left)
    )

    # Counts with the word removed: the diagonal, and the row and column of its current class.
    diagonal = pair_counts.diagonal() - is_current * (left + right + self_loops)
    row = np.where(is_current, diagonal, pair_counts[current_class] - right)
    column = np.where(is_current, diagonal, pair_counts.T[current_class] - left)

    gains = _compute_side_gains(pair_counts, is_current, right, row, column)
    gains += _compute_side_gains(pair_counts.T, is_current, left, column, row)
    # Correct the diagonal cell, which receives all three counts at once rather than per side.
    gains += _xlogx_delta(diagonal + left, right + self_loops) - _xlogx_delta(
        diagonal, right
    )
    gains -= _xlogx_delta(pair_counts.sum(axis=1) - is_current * n_out, n_out)
    gains -= _xlogx_delta(pair_counts.sum(axis=0) - is_current * n_in, n_in)
    return (gains - gains[is_current][:, None]).reshape(shape)


def _compute_side_gains(
    pair_counts: np.ndarray,
    is_current: np.ndarray,
    counts: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
) -> np.ndarray:
    """Return the gain from adding each word's ``counts`` to each matrix row, with that word removed."""
    gains = _xlogx_delta(column, counts[is_current][:, None])
    # Outside their current class, all words update the same cells, and most share the same few
    # counts, so compute the delta once per distinct count.
    for cells, increments in zip(pair_counts.T, np.where(is_current, 0, counts).T):
        distinct = np.unique(increments)
        gains += _xlogx_delta(cells, distinct[:, None])[
            np.searchsorted(distinct, increments)
        ]
    gains[is_current] = _xlogx_delta(row, counts).sum(axis=1)
    return gains


def _xlogx_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _xlogx(counts + increments) - _xlogx(counts)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _pack_count_rows(
    groups: np.ndarray, keys: np.ndarray, counts: np.ndarray, group_col: str
) -> pa.RecordBatch:
    rows = dict(pack_counts_by_group(groups, keys, counts))
    schema = pa.schema({group_col: pa.int64(), "counts": pa.binary()})
    return pa.record_batch(
        {group_col: list(rows), "counts": list(rows.values())}, schema
    )


def _aggregate_contexts(neighbours: DataFrame) -> DataFrame:
    """Sum neighbour counts by ``shard``, split into ``common`` (broadcast) and ``rare`` (joined)."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        keys, counts = merge_counts(map(unpack, rows["counts"].to_pylist()))
        split_points = range(MAX_NEIGHBOURS_PER_ROW, len(keys), MAX_NEIGHBOURS_PER_ROW)
        packed = list(
            map(pack, np.split(keys, split_points), np.split(counts, split_points))
        )
        return pa.table(
            {"part": [rows["part"][0].as_py()] * len(packed), "counts": packed}
        )

    totals = neighbours.groupBy("part").applyInArrow(sum_counts, NEIGHBOURS_SCHEMA)
    return stage_and_clean_shuffle(
        totals.selectExpr(
            "part div 2 AS shard",
            "if(part % 2 = 0, counts, NULL) AS common",
            "if(part % 2 = 1, counts, NULL) AS rare",
        )
    )


def _initialize_classes(
    spark: SparkSession, shards: WordShards, n_classes: int, n_fixed: int
) -> DataFrame:
    word_ids_expr = f"sequence(id, {shards.n_words - 1}, {shards.n_shards})"
    round_robin_expr = (
        f"if(w < {n_fixed}, w, {n_fixed} + (w - {n_fixed}) % {n_classes - n_fixed})"
    )
    classes_expr = (
        f"transform({word_ids_expr}, w -> int({round_robin_expr})) AS classes"
    )
    return stage(spark.range(shards.n_shards).selectExpr("id AS shard", classes_expr))


def _collect_frequent_word_classes(
    classes: DataFrame, shards: WordShards
) -> np.ndarray:
    n_per_shard = math.ceil(shards.n_broadcast / shards.n_shards)
    prefixes = classes.select(
        "shard", F.slice("classes", 1, n_per_shard).alias("classes")
    ).toArrow()
    class_matrix = np.zeros((n_per_shard, shards.n_shards), np.int32)
    for shard, prefix in zip(prefixes["shard"].to_pylist(), prefixes["classes"]):
        class_matrix[: len(prefix), shard] = prefix.values.to_numpy()
    return downcast_unsigned(class_matrix.ravel()[: shards.n_broadcast])


def _count_neighbour_classes(
    contexts: DataFrame, classes: DataFrame, shards: WordShards, n_classes: int
) -> DataFrame:
    """Return partial counts of each word's left and right neighbours by class, keyed by its ``shard``.

    Self-loops (a word next to itself) are counted in an extra slot after the last class.
    """
    broadcast_classes = _collect_frequent_word_classes(classes, shards)
    width = n_classes + 1

    def sum_by_class(packed: pa.Scalar, joined_classes: pa.ListScalar) -> Counts:
        keys, counts = unpack(packed.as_py())
        side_ids = keys // shards.n_words
        neighbour_ids = keys - side_ids * shards.n_words
        if joined_classes.is_valid:
            neighbour_classes = joined_classes.values.to_numpy()[
                neighbour_ids // shards.n_shards
            ]
        else:
            neighbour_classes = broadcast_classes[neighbour_ids].astype(np.int32)
        neighbour_classes[side_ids // 2 == neighbour_ids] = n_classes
        is_group_start = np.r_[True, side_ids[1:] != side_ids[:-1]]
        sums = np.bincount(
            (np.cumsum(is_group_start) - 1) * width + neighbour_classes, counts
        )
        nonzero = np.flatnonzero(sums > 0)
        return (
            side_ids[is_group_start][nonzero // width] * width + nonzero % width,
            sums[nonzero],
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = merge_counts(
                map(sum_by_class, batch["counts"], batch["classes"])
            )
            yield _pack_count_rows(
                keys // (2 * width) % shards.n_shards, keys, counts, "shard"
            )

    common = contexts.selectExpr("common AS counts").dropna()
    rare = contexts.selectExpr("shard", "rare AS counts").dropna()
    # The constant filter lets the optimiser eliminate the join if all classes are broadcast.
    rare = rare.where(F.lit(shards.n_broadcast < shards.n_words)).join(classes, "shard")
    combined = common.unionByName(rare.drop("shard"), allowMissingColumns=True)
    return combined.mapInArrow(aggregate_batches, "shard bigint, counts binary")


def _compute_class_counts(
    contexts: DataFrame, classes: DataFrame, shards: WordShards, n_classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each shard's ``classes`` and neighbour counts, and the global class bigram counts."""
    width = n_classes + 1

    def aggregate_shard(shard_row: pa.Table, partial_counts: pa.Table) -> pa.Table:
        word_classes = shard_row["classes"][0].values.to_numpy()
        side_counts = np.zeros((len(word_classes), 2 * width), np.int64)
        for keys, counts in map(unpack, partial_counts["counts"].to_pylist()):
            side_counts[
                keys // (2 * width * shards.n_shards), keys % (2 * width)
            ] += counts
        right_counts = np.zeros((n_classes, width), np.int64)
        np.add.at(right_counts, word_classes, side_counts[:, width:])
        pair_counts = (right_counts[:, :-1] + np.diag(right_counts[:, -1])).ravel()
        packed = pa.array(
            [pack(np.flatnonzero(side_counts), side_counts[side_counts > 0])]
        )
        return shard_row.append_column("sides", packed).append_column(
            "pairs", pa.array([pair_counts])
        )

    state = stage_and_clean_shuffle(
        classes.groupBy("shard")
        .cogroup(
            _count_neighbour_classes(contexts, classes, shards, n_classes).groupBy(
                "shard"
            )
        )
        .applyInArrow(
            aggregate_shard,
            "shard bigint, classes array<int>, sides binary, pairs array<bigint>",
        )
    )
    cell_totals = (
        state.select(F.posexplode("pairs")).groupBy("pos").agg(F.sum("col").alias("n"))
    )
    pair_counts = cell_totals.toArrow().sort_by("pos")["n"].to_numpy()
    return state, pair_counts.reshape(n_classes, n_classes).astype(float)


def _draw_random_values(
    shards: WordShards, sweep: int, word_ids: np.ndarray
) -> np.ndarray:
    """Draw a shard's values from a single seeded random stream, indexed by sweep and word id."""
    bit_generator = np.random.PCG64(SEED).advance(
        sweep * shards.n_words + int(word_ids[0])
    )
    rng = np.random.Generator(bit_generator)
    draws = np.empty(len(word_ids))
    for i in range(len(word_ids)):
        draws[i] = rng.random()
        bit_generator.advance(shards.n_shards - 1)
    return draws


def _apply_class_moves(
    state: DataFrame,
    pair_counts: np.ndarray,
    shards: WordShards,
    n_fixed: int,
    sweep: int,
    move_fraction: float,
) -> DataFrame:
    """Move a random fraction of the words to their best class.

    All moves are evaluated against the same counts, so the result is independent of partitioning.
    """

    def reassign_shard(
        shard: pa.Scalar, classes: pa.ListScalar, packed: pa.Scalar
    ) -> np.ndarray:
        word_ids = np.arange(shard.as_py(), shards.n_words, shards.n_shards)
        is_candidate = (
            _draw_random_values(shards, sweep, word_ids) < move_fraction
        ) & (word_ids >= n_fixed)
        new_classes = classes.values.to_numpy().copy()
        side_counts = np.zeros((len(word_ids), 2, len(pair_counts) + 1))
        side_counts.put(*unpack(packed.as_py()))
        current_class = new_classes[is_candidate]
        side_counts = side_counts[is_candidate]
        gains = compute_move_gains(
            pair_counts,
            current_class,
            side_counts[:, 0, :-1],
            side_counts[:, 1, :-1],
            side_counts[:, 1, -1],
        )
        best_class = n_fixed + gains[:, n_fixed:].argmax(axis=1)
        best_gain = gains[:, n_fixed:].max(axis=1)
        new_classes[is_candidate] = np.where(
            best_gain > MIN_GAIN, best_class, current_class
        )
        return new_classes

    def reassign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new_classes = list(map(reassign_shard, *batch.columns))
            yield pa.record_batch({"shard": batch["shard"], "classes": new_classes})

    shard_rows = state.select("shard", "classes", "sides")
    return stage(
        shard_rows.mapInArrow(reassign_batches, "shard bigint, classes array<int>")
    )
