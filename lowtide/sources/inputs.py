"""Schemas and readers for the source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lowtide.functions.feature_names import ARCHIVE_FEATURES
from lowtide.sources import files
from lowtide.sources.tables import Table

EXTRACT_SCHEMAS = {
    "bank_account": "account_id bigint, district_id bigint, frequency string, date_code string",
    "bank_card": "card_id bigint, disp_id bigint, type_code string, issued string",
    "bank_client": "client_id bigint, birth_number string, district_id bigint",
    "bank_disp": "disp_id bigint, client_id bigint, account_id bigint, type_code string",
    "bank_district": (
        "a1 bigint, a2 string, a3 string, a4 bigint, a5 int, a6 int, a7 int, a8 int, a9 int, "
        "a10 double, a11 bigint, a12 string, a13 double, a14 int, a15 string, a16 bigint"
    ),
    "bank_loan": (
        "loan_id bigint, account_id bigint, date_code string, amount decimal(12,2), "
        "duration int, payments decimal(12,2), status string"
    ),
    "bank_order": (
        "order_id bigint, account_id bigint, bank_to string, account_to string, "
        "amount decimal(12,2), k_symbol string"
    ),
    "bank_trans": (
        "trans_id bigint, account_id bigint, date_code string, type_code string, "
        "operation string, amount decimal(12,2), balance decimal(12,2), k_symbol string, "
        "bank string, other_account string"
    ),
}

SCHEMAS = {
    **EXTRACT_SCHEMAS,
    "feature_archive": "account_id bigint, target boolean, "
    + ", ".join(f"{name} double" for name in ARCHIVE_FEATURES),
    "model_runs": (
        "run_id bigint, model_name string, roc_auc_validation double, optimal_threshold double, "
        "time_of_training timestamp, estimator string, drivers array<string>"
    ),
    "model_scores": (
        "account_id bigint, run_id bigint, fold string, probability_positive double, "
        "target boolean"
    ),
    "scoring_lines": (
        "line_id bigint, batch_name string, file_name string, written_at timestamp, "
        "payload string"
    ),
}


def input_path(source: str, name: str) -> str:
    return files.join(source, f"{name}.parquet")


def published_table(spark: SparkSession, layer_folder: str, name: str) -> Table:
    return Table(spark, files.join(layer_folder, name))


def read_input(
    spark: SparkSession,
    source: str,
    name: str,
    column_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``<source>/<name>.parquet``, a file or a folder, with its declared schema.

    ``column_names`` maps declared column names to those in the files, where they differ.
    ``source`` may also be a workspace layer to which a job has published the table.
    """
    if (published := published_table(spark, source, name)).exists():
        return published.read()
    if not column_names:
        return spark.read.schema(SCHEMAS[name]).parquet(input_path(source, name))
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    file_schema = StructType()
    for field in declared_schema:
        file_schema.add(column_names.get(field.name, field.name), field.dataType)
    return (
        spark.read.schema(file_schema)
        .parquet(input_path(source, name))
        .toDF(*declared_schema.names)
    )


def input_fingerprint(spark: SparkSession, source: str, names: Iterable[str]) -> str:
    """Return a fingerprint that changes when the tables' files are added, removed or rewritten."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([input_path(source, name) for name in names])
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return listing.agg(F.concat_ws(":", F.count("*"), F.hex(digest))).first()[0]
