"""Skew-resistant lookup joins that keep hot keys from overloading a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_KEYS_SETTING = "spark.lowtide.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 100_000

# Counts are bucketed on a log scale, which gives about a thousand buckets up to 2^63.
BUCKETS_PER_DOUBLING = 16


def is_frequent(lookup_df: DataFrame, count_col: str, max_rows: int) -> Column:
    """Return a predicate that selects at most ``max_rows`` rows with the highest ``count_col``.

    Counts must be positive. Rows with similar counts are included or excluded as one bucket, which
    avoids sorting the table. An excluded row has at most about ``1 / max_rows`` of the total count.
    """
    bucket = F.floor(F.log2(count_col) * BUCKETS_PER_DOUBLING)
    remaining_rows = max_rows
    for bucket_no, n_rows in sorted(
        lookup_df.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining_rows -= n_rows
        if remaining_rows < 0:
            return bucket > bucket_no
    return F.lit(True)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``df`` to a lookup table whose ``count_col`` holds each key's frequency.

    Lookup rows for the hottest keys are broadcast, up to ``spark.lowtide.broadcastKeys`` rows, so
    their width must be bounded. Only rows with the remaining keys are shuffled. Both DataFrames
    are scanned more than once and should be cheap to read.
    """
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS))
    )
    is_hot_key = is_frequent(lookup_df, count_col, max_rows)
    hot_lookup, cold_lookup = (
        lookup_df.where(condition).drop(count_col)
        for condition in (is_hot_key, ~is_hot_key)
    )
    remaining_df = df.join(
        F.broadcast(hot_lookup.select(join_key)), join_key, "left_anti"
    )
    return df.join(F.broadcast(hot_lookup), join_key).unionByName(
        remaining_df.join(cold_lookup, join_key, how)
    )
