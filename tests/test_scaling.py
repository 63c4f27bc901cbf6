"""Scalability tests for shuffle volume, storage size and rows per task."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lowtide.functions.feature_names import SERVING_FEATURES
from lowtide.operators import balance, cleaning
from lowtide.plans.definitions import definition
from lowtide.plans.portfolio import Portfolio
from lowtide.plans.warehouse.jobs import (
    partitioned_balance_table,
    register_layer_tables,
)
from lowtide.plans.workflow.jobs import configured_training_matrix
from lowtide.plans.workflow.stages import TrainingSetBuild
from lowtide.session import BROADCAST_ROWS_SETTING, ROWS_PER_TASK_SETTING
from lowtide.sources.inputs import read_input
from lowtide.sources.warehouse import Warehouse
from lowtide.sources.workspace import Layer
from lowtide.streaming import balance_refresh
from tests.helpers import assert_same_rows, run_sql, settings, shuffled_rows


def test_exported_layers_are_gzipped_csv_with_inferred_schema(
    spark, odd_source, workspace
):
    report_df = register_layer_tables(spark, odd_source, workspace)
    part_files = list(
        Path(workspace.path(Layer.ELABORATION, "eod_balance.csv")).glob("part-*")
    )
    contents = [gzip.decompress(path.read_bytes()) for path in part_files]
    assert all(content.startswith(b"account_id,row_no,") for content in contents)
    assert 3 * sum(path.stat().st_size for path in part_files) < sum(map(len, contents))
    n_rows = run_sql(odd_source, definition("eod_balance")).num_rows
    assert report_df.where("table_name = 'eod_balance'").first().num_rows == n_rows
    assert ("balance_date", "date") in Warehouse.of(workspace).table(
        "eod_balance"
    ).dtypes


def test_reading_restated_history_avoids_full_shuffle(spark, odd_source, workspace):
    bookings_df = cleaning.decode_transactions(
        read_input(spark, odd_source, "bank_trans")
    )
    accounts_df = cleaning.accounts(read_input(spark, odd_source, "bank_account"))
    history_table = workspace.table(*balance_refresh.HISTORY_TABLE)
    expected = run_sql(odd_source, definition("eod_balance"))
    with settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        for predicate in (
            "trans_id % 200 > 1",
            "trans_id % 200 = 1",
            "trans_id % 200 = 0",
        ):
            balance_refresh.merge_delivery(
                bookings_df.where(predicate), accounts_df, workspace
            )
    with shuffled_rows(spark) as shuffle_counts:
        assert_same_rows(history_table.read(), expected)
    assert sum(shuffle_counts) < expected.num_rows / 10
    with settings(spark, {BROADCAST_ROWS_SETTING: "0"}):
        assert_same_rows(history_table.read(), expected)


@pytest.fixture
def no_automatic_broadcast(spark):
    """Plan joins as if the tables exceeded Spark's automatic broadcast threshold."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def test_fair_window_stage_does_not_shuffle_history(
    spark, odd_source, workspace, no_automatic_broadcast
):
    build = TrainingSetBuild(odd_source, workspace)
    with settings(spark, {ROWS_PER_TASK_SETTING: "1000"}), shuffled_rows(
        spark
    ) as shuffle_counts:
        build.run(last_stage="fair_window")
    assert max(shuffle_counts) < build.table("eod_balance").profile().num_rows / 2
    expected = run_sql(odd_source, definition("fair_window"))
    assert_same_rows(build.table("fair_window").read(), expected)


def test_cleaning_limits_transactions_per_task(spark, odd_source):
    with settings(spark, {ROWS_PER_TASK_SETTING: "400"}):
        cleaned_df = cleaning.transactions(read_input(spark, odd_source, "bank_trans"))
        partition_ids = (
            cleaned_df.withColumn("task", F.spark_partition_id()).toPandas().task
        )
    assert partition_ids.value_counts().max() < 600
    assert_same_rows(cleaned_df, run_sql(odd_source, definition("clean_transactions")))


def test_partitioning_history_by_day_does_not_shuffle_inactive_days(
    spark, odd_source, workspace
):
    expected = run_sql(odd_source, definition("eod_balance"))
    with shuffled_rows(spark) as shuffle_counts:
        partitioned_balance_table(spark, odd_source, workspace)
    assert max(shuffle_counts) < expected.num_rows / 2
    assert_same_rows(
        workspace.table(Layer.ELABORATION, "eod_balance_by_day").read(), expected
    )


def test_streaks_are_numbered_without_shuffling_spans(
    spark, odd_source, no_automatic_broadcast
):
    history = Portfolio.load(spark, odd_source, reread_history=True).flagged
    expected = run_sql(odd_source, definition("balance_preprocessing"))
    with shuffled_rows(spark) as shuffle_counts:
        assert_same_rows(history.rows(), expected)
    assert sum(shuffle_counts) < history.spans.count() / 10
    with settings(spark, {BROADCAST_ROWS_SETTING: "0"}):
        assert_same_rows(history.rows(), expected)


def test_daily_balances_limit_days_per_task(spark, odd_source, small_groups):
    with settings(spark, {ROWS_PER_TASK_SETTING: "300"}):
        balances_df = balance.compute_daily_balances(
            Portfolio.load(spark, odd_source).history
        )
        balances_pdf = balances_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert balances_pdf.task[balances_pdf.n_bookings > 0].value_counts().max() < 400
    assert_same_rows(
        balances_df, run_sql(odd_source, definition("daily_closing_balance"))
    )


def test_configured_matrix_shuffles_bookings_only_for_cleaning_and_replay(
    spark, odd_source, workspace, no_automatic_broadcast
):
    with settings(spark, {ROWS_PER_TASK_SETTING: "1000"}), shuffled_rows(
        spark
    ) as shuffle_counts:
        matrix_df = configured_training_matrix(spark, odd_source, workspace)
    history_df = workspace.table(Layer.ELABORATION, "eod_balance").read()
    assert (
        history_df.where("trans_id IS NOT NULL OR row_no = 0").count()
        not in shuffle_counts
    )
    assert_same_rows(
        matrix_df, run_sql(odd_source, definition("configured_training_matrix")), 1e-6
    )


def test_training_windows_join_to_spans_without_shuffle(
    spark, odd_source, no_automatic_broadcast
):
    portfolio = Portfolio.load(spark, odd_source, reread_history=True)
    spans_df = portfolio.training_spans
    with shuffled_rows(spark) as shuffle_counts:
        actual = spans_df.toArrow()
    assert sum(shuffle_counts) == 0
    assert_same_rows(
        actual, portfolio.flagged.within(portfolio.windows).select(*spans_df.columns)
    )


def test_current_matrix_shuffles_each_span_at_most_once(
    spark, odd_source, no_automatic_broadcast
):
    portfolio = Portfolio.load(spark, odd_source, reread_history=True)
    n_accounts = portfolio.flagged.account_summary.count()
    n_spans = portfolio.flagged.spans.count()
    with shuffled_rows(spark) as shuffle_counts:
        matrix = portfolio.current_matrix(SERVING_FEATURES)
    assert sum(shuffle_counts) <= n_spans + n_accounts
    with settings(spark, {BROADCAST_ROWS_SETTING: "0"}):
        assert_same_rows(matrix.frame, portfolio.current_matrix(SERVING_FEATURES).frame)
