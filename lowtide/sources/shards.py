"""Streaming reader for the scoring service's JSON Lines files, stored in one folder per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.sources import files


def stream_shards(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Stream ``batch_name, payload`` per line from files or subfolders with ``kind`` in their name.

    The stream tracks processed files, so each is read exactly once, even if it arrives late.
    Lines are left unparsed so truncated records can be distinguished from missing values.
    """
    shards = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d"
    ).text(files.join(folder, "*", f"*{kind}*"))
    path_segments = F.split(
        F.regexp_replace("_metadata.file_path", r"^[^/]*(//[^/]*)?/", ""), "/"
    )
    encoded_name = F.replace(
        path_segments[files.depth(spark, folder)], F.lit("+"), F.lit("%2B")
    )
    return shards.select(
        F.url_decode(encoded_name).alias("batch_name"), F.col("value").alias("payload")
    )
