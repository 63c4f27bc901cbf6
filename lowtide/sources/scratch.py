"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lowtide.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors share.

    It may be unset only in local mode, where it defaults to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lowtide-"))
    return context.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory so iterative MLlib algorithms can truncate their lineage."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


@lru_cache(maxsize=8)
def _make_scratch_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temp_folder(spark, parent, "scratch")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the context on exit, so long-running jobs do not leak storage."""
    with files.temporary_folder(spark, get_shared_folder(spark), "scratch") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, deleted when the scope or application exits."""
    folder = _scope_folder.get() or _make_scratch_folder(
        spark, get_shared_folder(spark)
    )
    return files.join(folder, uuid.uuid4().hex)


def compact_parquet_options(frame: DataFrame) -> dict[str, str]:
    """Return Parquet write options for large tables.

    Only string columns are dictionary-encoded; numeric sequences compress better without it.
    """
    string_columns = [name for name, data_type in frame.dtypes if data_type == "string"]
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "true" for name in string_columns
    }
    return {
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
        **dictionary_options,
    }


def stage(
    frame: DataFrame, reader: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    Unlike caching, this truncates the lineage and survives executor loss. Unlike an RDD
    checkpoint, it allows column pruning and row group skipping downstream.
    ``compact`` trades write time for smaller files.
    """
    spark = reader or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.options(**(compact_parquet_options(frame) if compact else {})).parquet(
        path
    )
    return spark.read.schema(frame.schema).parquet(path)


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as settings or one row per feature."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_to_local_frame(frame: DataFrame) -> DataFrame:
    """Collect a DataFrame of bounded size to the driver and return it as a local relation."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


def use_all_cores(frame: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(cores) if frame.rdd.getNumPartitions() < cores else frame
