"""Jobs that register datasets as catalog tables and query them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.concurrency import run_concurrently
from lowtide.config import SNAPSHOT_DATE
from lowtide.functions.dates import is_past
from lowtide.operators import cleaning
from lowtide.operators.balance import MONEY_TYPE
from lowtide.plans.portfolio import Portfolio
from lowtide.sources.delimited import write_delimited
from lowtide.sources.inputs import EXTRACT_SCHEMAS, read_input
from lowtide.sources.scratch import create_local_frame
from lowtide.sources.warehouse import DailyTable, Warehouse, run_stored_query
from lowtide.sources.workspace import Layer, Workspace

BALANCE_SCHEMA = (
    "account_id bigint, row_no bigint, trans_id bigint, balance_date date, "
    f"end_of_day_balance {MONEY_TYPE}, daily_amount_flow {MONEY_TYPE}, account_creation_date date, "
    f"daily_amount_inflow {MONEY_TYPE}, daily_amount_outflow {MONEY_TYPE}"
)


def _sum_money(amount: str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def register_workspace(
    spark: SparkSession, source: str, namespace: str = ""
) -> DataFrame:
    """Register each dataset in the workspace at ``source`` as a catalog table and profile it."""
    workspace = Workspace(spark, source)
    warehouse = Warehouse.of(workspace, namespace)
    table_layers = warehouse.register_layers(workspace)

    def profile_table(name: str) -> tuple:
        df = warehouse.table(name)
        return (
            name,
            table_layers[name].value,
            df.count(),
            len(df.columns),
            sorted(df.columns),
        )

    schema = (
        "table_name string, layer string, num_rows bigint, num_columns int, "
        "column_names array<string>"
    )
    return create_local_frame(
        spark, run_concurrently(spark, profile_table, table_layers), schema
    )


def register_layer_tables(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Export the main datasets to a new workspace as CSV, then register and profile them."""
    workspace = workspace or Workspace.new(spark)
    portfolio = Portfolio.load(spark, source)
    transactions = cleaning.transactions(read_input(spark, source, "bank_trans"))
    snapshot_accounts = portfolio.accounts.where(
        is_past("account_creation_date", SNAPSHOT_DATE)
    )
    exports = {
        workspace.path(Layer.RAW, "accounts.csv"): portfolio.accounts,
        workspace.path(Layer.RAW, "transactions.csv"): transactions,
        workspace.path(Layer.ELABORATION, "eod_balance.csv"): portfolio.history.rows(),
        workspace.path(Layer.PRIMARY, "incidents.csv"): portfolio.incidents,
        workspace.path(Layer.PRIMARY, "accounts.csv"): snapshot_accounts,
    }
    run_concurrently(
        spark, lambda path: write_delimited(exports[path], path, compress=True), exports
    )
    return register_workspace(spark, workspace.root)


def daily_balance_table(workspace: Workspace) -> DailyTable:
    """Return the balance history table, partitioned by date."""
    storage = workspace.table(Layer.ELABORATION, "eod_balance_by_day")
    warehouse = Warehouse.of(workspace)
    return DailyTable(
        warehouse, "eod_balance_by_day", storage, BALANCE_SCHEMA, "balance_date"
    )


def partitioned_balance_table(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    first_day: date = date(1996, 10, 1),
    last_day: date = date(1996, 12, 31),
) -> DataFrame:
    """Write the full history partitioned by date, then aggregate a range with partition pruning."""
    table = daily_balance_table(workspace or Workspace.new(spark))
    history = Portfolio.load(spark, source).history.staged()
    table.replace(history.rows_by_period(), is_clustered=True)
    return (
        table.read(first_day, last_day)
        .groupBy("balance_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("account_id").alias("n_accounts"),
            _sum_money("daily_amount_inflow").alias("total_inflow"),
            _sum_money("daily_amount_outflow").alias("total_outflow"),
        )
    )


def raw_purpose_totals(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Register an external table over raw transaction files and aggregate it by purpose code."""
    warehouse = Warehouse.of(workspace or Workspace.new(spark))
    raw_df = warehouse.register_delimited(
        "raw_transactions", source, EXTRACT_SCHEMAS["bank_trans"]
    )
    return raw_df.groupBy("k_symbol").agg(
        F.count("*").alias("n_rows"),
        F.count("amount").alias("n_amounts"),
        _sum_money("amount").alias("total_amount"),
    )


def transaction_type_totals(
    transactions: DataFrame, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return reconciliation totals per transaction type, with rows appended since the snapshot."""
    in_snapshot = is_past("transaction_date", snapshot_date)
    return transactions.groupBy("transaction_type").agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count_if(in_snapshot)).alias("n_appended"),
        _sum_money("transaction_amount").alias("total_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def templated_flow_report(
    spark: SparkSession,
    source: str,
    transaction_types: Sequence[str] = ("inflow", "outflow"),
    end_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Report monthly amounts per district by running a SQL template for each transaction type."""
    template = (
        package_files(__package__)
        .joinpath("monthly_district_flows.template.sql")
        .read_text()
    )
    columns = (
        "account_id",
        "transaction_date",
        "transaction_type",
        "transaction_amount",
    )
    tables = {
        "transactions": cleaning.transactions(
            read_input(spark, source, "bank_trans"), *columns
        ),
        "accounts": read_input(spark, source, "bank_account"),
    }
    reports = [
        run_stored_query(
            spark,
            template,
            tables,
            transaction_type=txn_type,
            end_date=end_date.isoformat(),
        )
        for txn_type in transaction_types
    ]
    return reduce(DataFrame.union, reports)
