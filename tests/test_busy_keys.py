"""Skewed keys are distributed across tasks without changing the results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.operators import cleaning
from lowtide.operators.lookups import BROADCAST_KEYS_SETTING, is_frequent, look_up
from lowtide.operators.salting import SaltingPlan
from lowtide.plans.definitions import definition
from lowtide.plans.extracts.jobs import holder_transactions
from lowtide.plans.workflow.stages import TrainingSetBuild
from lowtide.sources.inputs import read_input
from lowtide.sources.scratch import stage
from lowtide.streaming import alerts, balance_refresh, jobs, transactions
from lowtide.streaming.deliveries import Inbox
from tests import odd_bank
from tests.helpers import assert_same_rows, run_sql, settings

NO_SKEW_OPTIMIZATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture
def largest_shares(spark, small_groups, monkeypatch):
    """Record the skewed account's largest partition share in each salted join that includes it."""
    shares, original_join = [], SaltingPlan.join

    def join_spy(salting: SaltingPlan, *args) -> DataFrame:
        joined_df = original_join(salting, *args)
        if not joined_df.isStreaming:
            partitions_pdf = joined_df.select(
                "account_id", F.spark_partition_id().alias("part")
            ).toPandas()
            skewed_partition_ids = partitions_pdf.part[
                partitions_pdf.account_id == odd_bank.SKEWED_ACCOUNT_ID
            ]
            shares.extend(skewed_partition_ids.value_counts(normalize=True).head(1))
        return joined_df

    monkeypatch.setattr(SaltingPlan, "join", join_spy)
    with settings(spark, NO_SKEW_OPTIMIZATION_CONF):
        yield shares


def split_into_two_batches() -> list[list[tuple]]:
    """Split the edge-case transactions into two batches, with backdated rows in the second."""
    rows = odd_bank.tables()["bank_trans"]
    return [rows[::2], rows[1::2]]


def test_holder_transactions_salts_skewed_key(spark, tmp_path, largest_shares):
    holders = [
        *odd_bank.tables()["bank_disp"],
        (99, 1, odd_bank.SKEWED_ACCOUNT_ID, "OWNER"),
    ]
    source = odd_bank.write_tables(tmp_path, odd_bank.tables() | {"bank_disp": holders})
    expected = run_sql(source, definition("holder_transactions"))
    assert_same_rows(holder_transactions(spark, source), expected)
    assert max(largest_shares) < 0.6


def test_fair_window_stage_salts_skewed_key(odd_source, workspace, largest_shares):
    build = TrainingSetBuild(odd_source, workspace)
    build.run(last_stage="fair_window")
    expected = run_sql(odd_source, definition("fair_window"))
    assert_same_rows(build.table("fair_window").read(), expected)
    assert max(largest_shares) < 0.6


def test_alert_and_account_state_streams_salt_skewed_key(
    spark, odd_source, tmp_path, workspace, largest_shares
):
    inbox = Inbox(str(tmp_path / "inbox"))
    accounts_df = cleaning.accounts(read_input(spark, odd_source, "bank_account"))
    for batch_id, rows in enumerate(split_into_two_batches()):
        odd_bank.write_rows(f"{inbox.path}/{batch_id}.parquet", "bank_trans", rows)
        start_fns = (alerts.raise_alerts, transactions.track_account_state)
        for query in [
            start_fn(inbox, accounts_df, workspace) for start_fn in start_fns
        ]:
            query.awaitTermination()
    definition_by_table = {
        alerts.ALERTS_TABLE: "distress_alerts",
        transactions.ACCOUNT_STATE_TABLE: "account_state",
    }
    for table_id, definition_name in definition_by_table.items():
        expected = run_sql(odd_source, definition(definition_name))
        assert_same_rows(
            workspace.table(*table_id).read().select(expected.column_names), expected
        )
    assert max(largest_shares) < 0.6


def test_balance_refresh_salts_skewed_key(
    spark, odd_source, tmp_path, workspace, largest_shares
):
    base_tables = {"bank_account": odd_bank.tables()["bank_account"]}
    for batch_id, rows in enumerate(split_into_two_batches()):
        batch_dir = odd_bank.write_tables(
            tmp_path / str(batch_id), base_tables | {"bank_trans": rows}
        )
        jobs.refresh_balances(spark, batch_dir, workspace)
    history_df = workspace.table(*balance_refresh.HISTORY_TABLE).read()
    assert_same_rows(history_df, run_sql(odd_source, definition("eod_balance")))
    assert max(largest_shares) < 0.6


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_plain_join_for_any_broadcast_key_limit(spark, how):
    df = spark.range(2000).withColumn(
        "key", F.nullif(F.floor(F.log2(F.col("id") + 1)), F.lit(3))
    )
    lookup_df = stage(
        df.where("key != 5").groupBy("key").agg(F.count("*").alias("n"), F.max("id"))
    )
    assert {
        row.key for row in lookup_df.where(is_frequent(lookup_df, "n", 2)).collect()
    } == {9, 10}
    for n_keys in ("0", "2", "100"):
        with settings(spark, {BROADCAST_KEYS_SETTING: n_keys}):
            actual = look_up(df, lookup_df, "key", "n", how)
        assert_same_rows(actual, df.join(lookup_df.drop("n"), "key", how))
