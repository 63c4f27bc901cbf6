"""Sliced scans match plain window functions while keeping slice sizes bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lowtide.operators.scans import (
    SLICE,
    OrderedScan,
    rank_descending,
    add_running_aggregates,
)
from tests.helpers import assert_same_rows, settings

N_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and another third a null key."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 + 1 END AS key",
        "nullif(pmod(hash(id), 5), 0) AS day",
        "pmod(hash(id, 1), 100) - 50 AS amount",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_plain_window(rows, small_groups, keys):
    amount = F.col("amount")
    sparse_id = F.when(amount > 47, F.col("id"))
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("day", "id")
    expected = rows.withColumns(
        {
            "sum": F.sum(amount).over(running_window),
            "max": F.max(sparse_id).over(running_window),
            "total": F.sum(amount).over(group_window),
        }
    )
    actual = add_running_aggregates(
        rows,
        keys,
        ["day", "id"],
        {"sum": amount},
        {"max": sparse_id},
        {"total": amount},
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ties_spanning_multiple_slices_share_rank(rows, small_groups, keys):
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("day"))).cast("long")
    expected = rows.withColumn("rank", F.when(F.col("day").isNotNull(), rank))
    assert_same_rows(rank_descending(rows, keys, "day", "id", "rank"), expected)


def test_slice_size_is_bounded_and_only_skewed_keys_are_split(rows, small_groups):
    scan = OrderedScan.fit(rows, ["key"], ["day", "id"])
    slice_sizes = scan.split(rows).groupBy("key", SLICE).count().collect()
    assert max(row["count"] for row in slice_sizes) < N_ROWS / 8
    assert {row.key for row in slice_sizes if row[SLICE]} == {0, None}
    assert not scan.has_heavy_ties


def test_lead_crosses_slice_boundaries(rows, small_groups):
    scan = OrderedScan.fit(rows, ["key"], ["id"])
    actual = scan.split(rows).select("id", scan.lead("id").alias("next"))
    lead = F.lead("id").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(actual, rows.select("id", lead.alias("next")))


def test_lead_distinguishes_null_from_slice_boundary(rows, small_groups):
    scan = OrderedScan.fit(rows, ["key"], ["day", "id"])
    actual = scan.split(rows).select("id", scan.lead("day").alias("next"))
    lead = F.lead("day").over(Window.partitionBy("key").orderBy("day", "id"))
    assert_same_rows(actual, rows.select("id", lead.alias("next")))


def test_running_aggregates_scale_to_many_slices(spark, small_groups):
    with settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        numbered_df = add_running_aggregates(
            spark.range(100_000), [], ["id"], sums={"number": F.lit(1)}
        )
        assert numbered_df.where(F.col("number") == F.col("id") + 1).count() == 100_000
