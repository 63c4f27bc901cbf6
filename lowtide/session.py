"""SparkSession setup, recommended Spark settings, and tuning options read by the jobs."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow the row groups of small, highly compressed files to be read in parallel.
    "spark.sql.files.openCostInBytes": "1m",
    # Reuse generated code across jobs with a shared lineage; it is slow until JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Retain 64 MB of freed memory in Python workers to avoid page faults on NumPy temporaries.
    "spark.executorEnv.MALLOC_TOP_PAD_": str(64 << 20),
}

# Groups up to this many rows are never split; one task sorts them in a fraction of a second.
SMALL_GROUP_ROWS_SETTING = "spark.lowtide.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 100_000

# Target transactions or spans per sort or aggregation task, sized to fit comfortably in memory.
ROWS_PER_TASK_SETTING = "spark.lowtide.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Broadcast row limit for narrow tables (a few numeric columns); larger tables are shuffled.
BROADCAST_ROWS_SETTING = "spark.lowtide.broadcastRows"
DEFAULT_BROADCAST_ROWS = 3_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("lowtide")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(spark: SparkSession, requested_tasks: int) -> int:
    """Return the requested count, raised to one task per core and capped at shuffle partitions."""
    return min(
        max(requested_tasks, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def get_small_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_GROUP_ROWS_SETTING, str(DEFAULT_SMALL_GROUP_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def choose_partition_count(spark: SparkSession, n_rows: float) -> int:
    """Return a partition count that uses every core and bounds partition size as data grows."""
    return max(
        math.ceil(n_rows / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def fits_broadcast(narrow_df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast.

    Runs a count, so materialize the input first. Always False if broadcast joins are disabled.
    """
    conf = narrow_df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return narrow_df.count() <= int(
        conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition a large DataFrame by ``keys``, sized by row count, before a groupBy or window."""
    spark = df.sparkSession
    if n_rows <= get_rows_per_task(spark):
        return df
    return df.repartition(choose_partition_count(spark, n_rows), *keys)
