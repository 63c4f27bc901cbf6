"""Scheduler entry points that incrementally process the deliveries received since the last run.

Each source table is a directory that continuously receives Parquet files. Progress is stored in
the workspace, so pass the same workspace on every run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lowtide.config import DistressRules
from lowtide.models.registry import DEFAULT_MODEL_NAME
from lowtide.operators import cleaning
from lowtide.sources.inputs import input_path, read_input
from lowtide.sources.scratch import create_local_frame
from lowtide.sources.workspace import Layer, Workspace
from lowtide.streaming import alerts, balance_refresh, scores, transactions
from lowtide.streaming.deliveries import Inbox


def follow_transactions(
    spark: SparkSession,
    source: str,
    workspace: Workspace,
    rules: DistressRules = DistressRules(),
) -> DataFrame:
    """Update cleaned transactions, daily flows, account states and distress alerts."""
    inbox = Inbox(input_path(source, "bank_trans"))
    accounts = cleaning.accounts(read_input(spark, source, "bank_account"))
    queries = [
        transactions.clean_transactions(inbox, workspace),
        transactions.track_daily_flows(inbox, workspace),
        transactions.track_account_state(inbox, accounts, workspace, rules),
        alerts.raise_alerts(inbox, accounts, workspace, rules),
    ]
    for query in queries:
        query.awaitTermination()
    table_refs = [
        transactions.CLEANED_TABLE,
        transactions.DAILY_FLOWS_TABLE,
        transactions.ACCOUNT_STATE_TABLE,
    ]
    return _summarise_last_writes(workspace, [*table_refs, alerts.ALERTS_TABLE])


def follow_scoring_lines(
    spark: SparkSession,
    source: str,
    workspace: Workspace,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Update the latest scores and score new requests with a saved model."""
    inbox = Inbox(input_path(source, "scoring_lines"))
    queries = [
        scores.score_requests(inbox, workspace, model_name),
        scores.track_latest_scores(inbox, workspace),
    ]
    for query in queries:
        query.awaitTermination()
    return _summarise_last_writes(
        workspace, [scores.RESPONSES_TABLE, scores.LATEST_SCORES_TABLE]
    )


def refresh_balances(
    spark: SparkSession, source: str, workspace: Workspace
) -> DataFrame:
    """Merge the transactions of one delivery into the stored balance history."""
    delivery = cleaning.decode_transactions(read_input(spark, source, "bank_trans"))
    accounts = cleaning.accounts(read_input(spark, source, "bank_account"))
    balance_refresh.merge_delivery(delivery, accounts, workspace)
    return _summarise_last_writes(workspace, [balance_refresh.HISTORY_TABLE])


def _summarise_last_writes(
    workspace: Workspace, table_refs: Iterable[tuple[Layer, str]]
) -> DataFrame:
    profiles = {
        name: workspace.table(layer, name).profile() for layer, name in table_refs
    }
    rows = [
        (name, profile.version, profile.num_rows)
        for name, profile in profiles.items()
        if profile
    ]
    return create_local_frame(
        workspace.spark, rows, "table_name string, version int, rows_written bigint"
    )
