"""Lossless reading and writing of delimited text files.

The dialect is RFC 4180 plus the usual database convention: an unquoted empty field is null
and a quoted empty field is an empty string.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lowtide.sources import files

# Multiline CSV files are not splittable, so cap the file size to allow parallel reads.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"'}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def strict_read_options(separator: str = ",") -> dict[str, str]:
    """Return CSV reader options that fail on a header mismatch or a malformed row."""
    return {
        **_CSV_OPTIONS,
        "sep": separator,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        # Spark reads fields equal to nullValue (default "") as null; a sentinel preserves "".
        "nullValue": uuid.uuid4().hex,
    }


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", compress: bool = False
) -> None:
    """Write delimited files with headers to a new folder, gzipped if ``compress`` is set."""
    options = _CSV_OPTIONS | _GZIP_OPTIONS if compress else _CSV_OPTIONS
    df.write.options(**options, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path,
        sep=separator,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    separator: str = ",",
    infer_types: bool = False,
) -> DataFrame:
    """Read a file or folder. Without a schema, columns are strings unless types are inferred."""
    reader = spark.read.options(**strict_read_options(separator))
    return reader.csv(path, schema=schema, inferSchema=infer_types)


def find_dataset_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the named dataset's file or folder, regardless of extension."""
    for entry in files.list_names(spark, folder):
        if entry.partition(".")[0] == name:
            return files.join(folder, entry)
    raise FileNotFoundError(f"no data set '{name}' in {folder}")


def find_date_columns(df: DataFrame) -> list[str]:
    """Return the column names that contain ``date``."""
    return [name for name in df.columns if "date" in name]


def load_named_files(
    spark: SparkSession, folder: str, names: Iterable[str], infer_types: bool = True
) -> dict[str, DataFrame]:
    """Load CSV datasets by name, casting their date columns to the date type."""
    tables = {
        name: read_delimited(
            spark, find_dataset_path(spark, folder, name), infer_types=infer_types
        )
        for name in names
    }
    return {
        name: df.withColumns(
            {column: F.col(column).cast("date") for column in find_date_columns(df)}
        )
        for name, df in tables.items()
    }
