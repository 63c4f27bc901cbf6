"""Jobs that clean the extracts, split them at the snapshot date and validate them."""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lowtide.concurrency import run_concurrently
from lowtide.config import SNAPSHOT_DATE
from lowtide.functions.dates import is_past, classify_period
from lowtide.operators import cleaning, holders
from lowtide.operators.cleaning import EXTRACT_SPECS
from lowtide.sources import delimited, files
from lowtide.sources.inputs import EXTRACT_SCHEMAS, read_input
from lowtide.sources.scratch import new_scratch_path, create_local_frame, stage
from lowtide.sources.workspace import Layer, Workspace, publish

log = logging.getLogger(__name__)


def _read_cleaned(spark: SparkSession, source: str, name: str) -> DataFrame:
    return EXTRACT_SPECS[name].clean(read_input(spark, source, name))


def _publish_cleaned(
    spark: SparkSession, source: str, name: str, workspace: Workspace | None
) -> DataFrame:
    cleaned_df = _read_cleaned(spark, source, name)
    return publish(cleaned_df, workspace, Layer.ELABORATION, EXTRACT_SPECS[name].table)


def clean_accounts(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish accounts with their opening date and statement frequency."""
    return _publish_cleaned(spark, source, "bank_account", workspace)


def clean_transactions(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish decoded, deduplicated transactions without counterparty details."""
    return _publish_cleaned(spark, source, "bank_trans", workspace)


def clean_loans(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish decoded loans with their estimated end date."""
    return _publish_cleaned(spark, source, "bank_loan", workspace)


def clean_cards(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish cards with their issue date."""
    return _publish_cleaned(spark, source, "bank_card", workspace)


def clean_payment_orders(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish deduplicated standing orders with their decoded purpose."""
    return _publish_cleaned(spark, source, "bank_order", workspace)


def clean_dispositions(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish dispositions (client-account links) with lowercase roles."""
    return _publish_cleaned(spark, source, "bank_disp", workspace)


def clean_districts(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the six district columns that analysts use, with descriptive names."""
    return _publish_cleaned(spark, source, "bank_district", workspace)


def clean_clients(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish clients without their birth numbers."""
    return _publish_cleaned(spark, source, "bank_client", workspace)


def ingest_extracts(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load, clean and publish the eight semicolon-delimited extracts in a directory.

    Returns the number of rows read, written, and written with a null date for each extract.
    The load fails if a header does not match the declared schema.
    """
    workspace = workspace or Workspace.new(spark)

    def ingest_extract(name: str) -> tuple[str, int, int, int]:
        spec = EXTRACT_SPECS[name]
        path = delimited.find_dataset_path(spark, source, name)
        raw_df = delimited.read_delimited(
            spark, path, EXTRACT_SCHEMAS[name], separator=";"
        )
        # Stage as Parquet so that each file is parsed once and every header field is validated.
        # Dropped columns would skip that validation, so mask private columns with a null flag.
        staged_df = stage(
            raw_df.withColumns(
                {col_name: F.isnull(col_name) for col_name in spec.private_columns}
            )
        )
        is_date_null = F.isnull(spec.date_column) if spec.date_column else F.lit(False)
        observation = Observation()
        cleaned_df = spec.clean(staged_df).observe(
            observation, F.count_if(is_date_null).alias("bad")
        )
        write_result = workspace.table(Layer.ELABORATION, spec.table).replace(
            cleaned_df
        )
        return name, staged_df.count(), write_result.num_rows, observation.get["bad"]

    schema = (
        "table_name string, rows_read bigint, rows_written bigint, bad_dates bigint"
    )
    return create_local_frame(
        spark, run_concurrently(spark, ingest_extract, EXTRACT_SPECS), schema
    )


def publish_primary_snapshot(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Publish pre-snapshot transactions, accounts and cards, and count each table's rows by period."""
    workspace = workspace or Workspace.new(spark)

    def publish_and_count(name: str) -> list[tuple]:
        table_name = EXTRACT_SPECS[name].table
        date_col = EXTRACT_SPECS[name].date_column
        cleaned_df = _publish_cleaned(spark, source, name, workspace)
        is_before_snapshot = is_past(date_col, snapshot_date)
        past_df = publish(
            cleaned_df.where(is_before_snapshot), workspace, Layer.PRIMARY, table_name
        )
        period_stats_df = (
            past_df.union(cleaned_df.where(~is_before_snapshot | F.isnull(date_col)))
            .groupBy(classify_period(date_col, snapshot_date))
            .agg(F.count("*"), F.min(date_col), F.max(date_col))
        )
        stats_by_period = {row[0]: row[1:] for row in period_stats_df.collect()}
        periods = ("past", "future", "undated")
        return [
            (table_name, period, *stats_by_period.get(period, (0, None, None)))
            for period in periods
        ]

    counts = run_concurrently(
        spark, publish_and_count, ["bank_trans", "bank_account", "bank_card"]
    )
    schema = "table_name string, period string, n_rows bigint, first_date date, last_date date"
    return create_local_frame(spark, [row for rows in counts for row in rows], schema)


def reload_elaboration_layer(spark: SparkSession, source: str) -> DataFrame:
    """Export the cleaned tables to CSV, reload them by name and report their date coverage."""
    export_dir = new_scratch_path(spark)

    def export_table(name: str) -> None:
        delimited.write_delimited(
            _read_cleaned(spark, source, name), files.join(export_dir, f"{name}.csv")
        )

    run_concurrently(spark, export_table, EXTRACT_SPECS)
    tables = delimited.load_named_files(
        spark, export_dir, EXTRACT_SPECS, infer_types=False
    )
    coverage_dfs = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(date_col).alias("column_name"),
            F.count(date_col).alias("n_dated"),
            F.count_if(F.isnull(date_col)).alias("n_null"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
        for name, df in tables.items()
        for date_col in delimited.find_date_columns(df)
    ]
    return reduce(DataFrame.union, coverage_dfs)


def joint_account_check(spark: SparkSession, source: str) -> DataFrame:
    """Check that no client has multiple account links, log the result and return the violations."""
    violations_df = holders.find_multi_link_clients(
        read_input(spark, source, "bank_disp"),
        read_input(spark, source, "bank_account"),
    )
    n_violations = violations_df.count()
    if n_violations:
        log.warning(
            "joint account check failed: %d clients have several links", n_violations
        )
    else:
        log.info("joint account check passed")
    return violations_df


def dispositions_by_period(
    spark: SparkSession, source: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Join dispositions to their accounts and assign a period based on the account opening date."""
    return holders.assign_disposition_periods(
        _read_cleaned(spark, source, "bank_disp"),
        _read_cleaned(spark, source, "bank_account"),
        snapshot_date,
    )


def holder_transactions(
    spark: SparkSession, source: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return pre-snapshot transactions, with one row per client authorized to use the account."""
    return holders.holder_transactions(
        cleaning.decode_transactions(read_input(spark, source, "bank_trans")),
        _read_cleaned(spark, source, "bank_disp"),
        _read_cleaned(spark, source, "bank_account"),
        snapshot_date,
    )


def matured_loan_outcomes(
    spark: SparkSession, source: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return pre-snapshot loans that were repaid or defaulted, with the count for each outcome."""
    return holders.filter_matured_loans(
        _read_cleaned(spark, source, "bank_loan"), snapshot_date
    )


def loans_ended_before_cutoff(
    spark: SparkSession, source: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return loans whose estimated end date is before the snapshot date."""
    return holders.filter_ended_loans(
        _read_cleaned(spark, source, "bank_loan"), snapshot_date
    )
