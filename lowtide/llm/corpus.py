"""Corpus table schemas and the column expressions shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.config import SEED
from lowtide.sources.inputs import input_path
from lowtide.sources.scratch import stage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read ``<source>/<table_name>.parquet``, a file or directory with the columns in ``SCHEMAS``."""
    return spark.read.parquet(input_path(source, table_name))


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Stage the result of a large shuffle and have Spark delete its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        return stage(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def estimate_token_count() -> Column:
    """Estimate length for packing without a tokenizer: the words in ``text`` plus one end token."""
    return F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("bigint") + 1


def assign_fold(n_folds: int) -> Column:
    """Assign a zero-based fold from the CRC32 of ``doc_id``, so other systems can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and append its fields, replacing any columns with the same names."""
    return flatten_row_and_result(
        df.select(F.struct("*").alias("row"), struct_col.alias("result"))
    )


def flatten_row_and_result(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``result`` structs, preferring ``result`` when field names collide.

    Operators wrap their input in a struct so their internal columns cannot clash with the caller's.
    """
    result_fields = {name.lower() for name in df.schema["result"].dataType.names}
    passthrough_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_fields
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_fields], "result.*"
    )


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one ``quality`` label (0 or 1) per ``doc_id``, dropping documents with conflicts."""
    return (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("quality"))
        .where("lowest = quality")
        .drop("lowest")
    )


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest key hashes, or all rows if within the limit."""
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    uniform_hash = F.pmod(F.xxhash64(F.lit(SEED), *key_cols), F.lit(2**53)) / 2**53
    # Pre-filter, with a margin for sampling variance, to keep each task's sort small.
    sample_fraction = (max_rows + 8 * math.sqrt(max_rows) + 32) / n_rows
    return (
        df.where(uniform_hash < sample_fraction).orderBy(uniform_hash).limit(max_rows)
    )
