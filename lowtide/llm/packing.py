"""Best-fit bin packing of documents into training sequences, keeping related documents apart.

No sequence contains two pieces from the same source or duplicate cluster. Pieces are
hash-partitioned into shards of a fixed target size, which spreads a skewed source or cluster
evenly. Each shard is then packed by best fit, in decreasing order of packing difficulty. Only
lengths and keys are shuffled, never texts.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.llm.batches import factorize
from lowtide.sources.scratch import stage

SEQUENCES_PER_SHARD = 1 << 32
TIEBREAK_COLUMNS = ("doc_id", "token_start", "source", "cluster_id")
# A piece with one conflict per sequence is sorted as if it were longer by this fraction of a
# sequence (Fernandes Muritiba et al., 2010). If packed last, each would open a new sequence.
CONFLICT_WEIGHT = 0.5


@dataclass(frozen=True)
class PackingSettings:
    """``capacity`` is in tokens per sequence. Larger shards pack tighter but take longer."""

    capacity: int = 1024
    shard_pieces: int = 4096


def pack_documents(
    documents: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Build a packing plan from rows of ``doc_id``, ``source``, ``cluster_id`` and ``n_tokens``.

    Returns one row per piece, assigning ``n_tokens`` tokens from ``token_start`` of the document
    to ``sequence_id`` at ``sequence_offset``. Only documents longer than a sequence are split, into
    full-length pieces and a remainder. Ties in packing difficulty are broken by document ID, and
    ties in remaining capacity go to the oldest sequence.

    A null source or cluster never conflicts. A document with a null or non-positive token count
    gets one row with 0 tokens and a null sequence. Rows are deduplicated on the four input columns,
    a null ID is treated like any other ID, and extra columns are ignored.
    """
    capacity = settings.capacity
    length = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(capacity)
    )
    pieces = stage(
        documents.select("doc_id", "source", "cluster_id", length.alias("length"))
        .distinct()
        .withColumn("token_start", F.explode(starts))
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("token_start"), F.lit(capacity))
        )
        .drop("length")
    )
    n_shards = max(math.ceil(pieces.count() / settings.shard_pieces), 1)
    null_assignment = dict.fromkeys(
        ["sequence_id", "sequence_offset"], F.lit(None).cast("bigint")
    )
    empty_pieces = pieces.where("n_tokens = 0").withColumns(null_assignment)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = _sort_by_packing_difficulty(shard, capacity)
        sizes = shard["n_tokens"].to_pylist()
        items = zip(
            sizes, _to_bitmasks(shard["source"]), _to_bitmasks(shard["cluster_id"])
        )
        bin_ids, offsets = np.array(list(pack_best_fit(items, capacity)), np.int64).T
        return (
            shard.append_column("sequence_id", [shard["first_id"].to_numpy() + bin_ids])
            .append_column("sequence_offset", [offsets])
            .drop_columns("first_id")
        )

    shard_id = F.pmod(F.xxhash64(*pieces.columns), F.lit(n_shards))
    return (
        pieces.where("n_tokens > 0")
        .withColumn("first_id", shard_id * SEQUENCES_PER_SHARD)
        .groupBy("first_id")
        .applyInArrow(pack_shard, empty_pieces.schema)
        .unionByName(empty_pieces)
    )


def fill_sequences(plan: DataFrame, encoded: DataFrame) -> DataFrame:
    """Assemble token sequences from a packing plan.

    ``encoded`` must have one row of ``doc_id`` and token ``ids`` per document. Each output sequence
    has its ``ids``, plus the ``doc_ids`` and ``offsets`` needed for attention masks. The query
    fails if a piece's document is missing from ``encoded`` or has a null ID.
    """
    tokens = F.slice(
        "ids", F.col("token_start").cast("int") + 1, F.col("n_tokens").cast("int")
    )
    tokens = F.coalesce(tokens, F.raise_error("the plan has a document without ids"))
    pieces = F.array_sort(
        F.collect_list(F.struct("sequence_offset", "doc_id", tokens.alias("ids")))
    )
    return (
        plan.where(F.isnotnull("sequence_id"))
        .join(encoded.select("doc_id", "ids"), "doc_id", "left")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.sequence_offset").alias("offsets"),
        )
    )


def pack_best_fit(
    items: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin ID and offset for each ``(size, source bit, cluster bit)`` item.

    Open bins are sorted by remaining capacity. The search starts at the fullest bin that fits the
    item and continues until it finds one whose bitmasks do not conflict with it.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    n_bins = 0
    for size, source_bit, cluster_bit in items:
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        yield bin_id, capacity - remaining
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )


def _sort_by_packing_difficulty(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in TIEBREAK_COLUMNS])
    fill_ratios = shard["n_tokens"].to_numpy() / capacity
    n_conflicts = np.maximum(
        _count_conflicts(shard["source"]), _count_conflicts(shard["cluster_id"])
    )
    return shard.take(
        np.argsort(
            -fill_ratios - CONFLICT_WEIGHT * n_conflicts / fill_ratios.sum(),
            kind="stable",
        )
    )


def _count_conflicts(keys: pa.ChunkedArray) -> np.ndarray:
    codes = factorize(keys.combine_chunks()) + 1
    return (np.bincount(codes)[codes] - 1) * (codes > 0)


def _to_bitmasks(keys: pa.ChunkedArray) -> Iterator[int]:
    """Map each distinct key in a shard to a unique single-bit mask, and null to 0."""
    return (
        0 if code < 0 else 1 << code
        for code in factorize(keys.combine_chunks()).tolist()
    )
