"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each
task searches one shard for one block. Within a shard, a query's terms are sorted by their score
upper bounds. Terms whose combined bounds cannot beat the current k-th best score are non-essential:
their postings are only probed for essential-term candidates that can still reach the top k.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.sources.scratch import stage

# Each shard is searched in growing id ranges, to find a good pruning threshold cheaply.
FIRST_RANGE_ROWS = 256
RANGE_GROWTH_FACTOR = 8
# Below this squared norm, the inner product of two vectors cannot overflow 64 bits.
MAX_SQUARED_NORM = 2.0**62

HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class SearchSettings:
    """Search settings. ``shard_rows`` and ``block_queries`` affect task size, not results."""

    k: int = 5
    shard_rows: int = 16_384
    block_queries: int = 512


class Postings(NamedTuple):
    """A term's posting list: ascending row indices, their weights, and the min and max weight.

    A term that occurs in most rows is stored densely, with weight 0 for the other rows. This uses
    less memory and lets a probe skip the binary search.
    """

    rows: np.ndarray | slice
    weights: np.ndarray
    lowest: int
    highest: int

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of the given rows, returning 0 for rows without the term."""
        if isinstance(self.rows, slice):
            return self.weights[rows]
        positions = np.minimum(self.rows.searchsorted(rows), len(self.rows) - 1)
        return self.weights[positions] * (self.rows[positions] == rows)

    def bound(self, query_weight: int) -> int:
        """Return the term's score upper bound, which is at least 0 as rows without it add 0."""
        return max(query_weight * self.lowest, query_weight * self.highest, 0)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``terms``, a map from ``embedding`` dimension to floor(scale * x).

    Zero weights are omitted. Vectors are dropped if they are null, contain a null or non-finite
    component, or are too large for 64-bit scores.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes the sum null; NaN and infinity both compare as too large.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    entries = F.transform(
        scaled,
        lambda x, i: F.struct(
            i.cast("bigint").alias("term"), F.floor(x).alias("weight")
        ),
    )
    terms = F.map_from_entries(F.filter(entries, lambda entry: entry["weight"] != 0))
    valid_df = embeddings.where(squared_norm < MAX_SQUARED_NORM)
    return valid_df.select("vec_id", terms.alias("terms"))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs have an integer ``vec_id`` and ``terms``, a map from words or numbers to signed
    integer weights; other columns are ignored. A missing term or null weight counts as 0, so
    candidates with no shared term are ranked with score 0. Ties go to the smaller id, and a query
    never matches its own id. Rows with a null id or map are dropped. Duplicate candidates are
    ranked separately; queries are deduplicated by id, keeping the one whose terms sort highest.
    """
    unique_queries = stage(
        _prepare_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("entries").alias("entries"))
    )
    n_blocks = max(math.ceil(unique_queries.count() / settings.block_queries), 1)
    n_shards = max(math.ceil(candidates.count() / settings.shard_rows), 1)
    blocks = unique_queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
        "shard", _explode_buckets(n_shards)
    )
    shards = _prepare_vectors(candidates).withColumn("shard", _hash_bucket(n_shards))
    shards = shards.withColumn("block", _explode_buckets(n_blocks))
    k = settings.k

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = np.array(list(_search_shard(block, shard, k)), np.int64).reshape(-1, 3)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), hits.T)))

    cogrouped = blocks.groupBy("shard", "block").cogroup(
        shards.groupBy("shard", "block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(search, HITS_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def search_max_score(
    index: dict[object, Postings],
    n_rows: int,
    query: dict[object, int],
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexed rows that score above the threshold, and their exact scores."""
    matched_terms = (
        (weight, index[term]) for term, weight in query.items() if term in index
    )
    bounded_terms = (
        (postings.bound(weight), weight, postings) for weight, postings in matched_terms
    )
    terms = sorted(bounded_terms, key=itemgetter(0))
    cumulative_bounds = list(accumulate(bound for bound, _, _ in terms))
    n_non_essential = bisect_right(cumulative_bounds, threshold)

    # With a negative threshold, even rows that match no query term are candidates.
    scores = np.zeros(n_rows, np.int64)
    is_candidate = np.full(n_rows, threshold < 0)
    for _, weight, postings in terms[n_non_essential:]:
        scores[postings.rows] += weight * postings.weights
        is_candidate[postings.rows] = True
    rows = np.flatnonzero(is_candidate)
    scores = scores[is_candidate]

    for i in reversed(range(n_non_essential)):
        is_competitive = scores > threshold - cumulative_bounds[i]
        rows = rows[is_competitive]
        scores = scores[is_competitive]
        if not len(rows):
            break
        _, weight, postings = terms[i]
        scores += weight * postings.probe(rows)
    return rows[scores > threshold], scores[scores > threshold]


def build_inverted_index(vectors: pa.ListArray) -> dict[object, Postings]:
    """Map each term to its postings, given vectors as lists of (term, weight) entries."""
    terms, weights = vectors.flatten().flatten()
    terms = terms.dictionary_encode()
    order = np.argsort(terms.indices, kind="stable")
    end_offsets = np.cumsum(np.bincount(terms.indices))
    rows = np.split(vectors.value_parent_indices().to_numpy()[order], end_offsets)
    weights = np.split(weights.to_numpy()[order], end_offsets)
    return {
        term: _build_postings(term_rows, term_weights, len(vectors))
        for term, term_rows, term_weights in zip(
            terms.dictionary.to_pylist(), rows, weights
        )
    }


def _build_postings(rows: np.ndarray, weights: np.ndarray, n_rows: int) -> Postings:
    weight_range = int(weights.min()), int(weights.max())
    if 2 * len(rows) <= n_rows:
        return Postings(rows, weights, *weight_range)
    dense_weights = np.zeros(n_rows, np.int64)
    dense_weights[rows] = weights
    return Postings(slice(None), dense_weights, *weight_range)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int
) -> Iterator[tuple[int, int, int]]:
    range_indexes = list(_iter_range_indexes(shard))
    for query_id, entries in zip(block["vec_id"].to_pylist(), block["entries"]):
        query = {entry["key"]: entry["value"] for entry in entries.as_py()}
        best_ids = best_scores = np.empty(0, np.int64)
        for ids, index in range_indexes:
            # Later ranges have larger ids and lose ties, so they must beat the k-th score.
            threshold = int(best_scores[-1]) if len(best_scores) == k else -math.inf
            rows, scores = search_max_score(index, len(ids), query, threshold)
            is_not_self = ids[rows] != query_id
            best_ids = np.concatenate([best_ids, ids[rows][is_not_self]])
            best_scores = np.concatenate([best_scores, scores[is_not_self]])
            top_indices = np.lexsort((best_ids, -best_scores))[:k]
            best_ids, best_scores = best_ids[top_indices], best_scores[top_indices]
        yield from ((query_id, *hit) for hit in zip(best_ids, best_scores))


def _iter_range_indexes(
    shard: pa.Table,
) -> Iterator[tuple[np.ndarray, dict[object, Postings]]]:
    ids = shard["vec_id"].to_numpy()
    vectors = shard["entries"].combine_chunks()
    sorted_rows = np.argsort(ids)
    range_size = FIRST_RANGE_ROWS
    while len(sorted_rows):
        yield ids[sorted_rows[:range_size]], build_inverted_index(
            vectors.take(sorted_rows[:range_size])
        )
        sorted_rows = sorted_rows[range_size:]
        range_size = range_size * RANGE_GROWTH_FACTOR


def _prepare_vectors(df: DataFrame) -> DataFrame:
    weights = F.transform_values(
        "terms", lambda _, weight: F.zeroifnull(weight).cast("bigint")
    )
    return df.dropna(subset=["vec_id", "terms"]).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.map_entries(weights).alias("entries"),
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
