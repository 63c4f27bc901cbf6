"""Scalability tests for streaming state size and data rereads as batches accumulate."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lowtide.operators import balance, cleaning
from lowtide.plans.definitions import definition
from lowtide.session import ROWS_PER_TASK_SETTING
from lowtide.sources.inputs import read_input
from lowtide.sources.tables import Table
from lowtide.sources.workspace import Layer
from lowtide.streaming import alerts, transactions
from lowtide.streaming.deliveries import Inbox, start_stream
from tests import odd_bank
from tests.helpers import assert_same_rows, run_sql, settings, shuffled_rows
from tests.test_streaming import make_chronological_batches, unreadable


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "1",
        ROWS_PER_TASK_SETTING: "2000",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(str(tmp_path / "inbox"))


def test_daily_flows_are_stateless_and_write_only_changed_days(
    odd_source, inbox, workspace
):
    def ingest_batch(name: str, rows: list[tuple]) -> None:
        odd_bank.write_rows(f"{inbox.path}/{name}.parquet", "bank_trans", rows)
        query = transactions.track_daily_flows(inbox, workspace)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators

    early_rows, late_rows = make_chronological_batches(500)
    ingest_batch("early", early_rows)
    with unreadable(Path(workspace.root).rglob("*.parquet")):
        ingest_batch("late", late_rows)
    ingest_batch("copies", early_rows[::9] + late_rows[::9])
    flows_table = workspace.table(*transactions.DAILY_FLOWS_TABLE)
    assert flows_table.profile().num_rows == 0
    ingest_batch("nothing", [])
    assert_same_rows(flows_table.read(), run_sql(odd_source, definition("daily_flows")))


def test_heavily_upserted_table_is_read_in_one_shuffle(spark, workspace):
    table = workspace.table(Layer.PRIMARY, "numbers")
    for batch_id in range(3):
        updates_df = spark.range(batch_id * 1000, batch_id * 1000 + 3000).withColumn(
            "value", F.lit(batch_id)
        )
        table.upsert(updates_df, ["id"], delete=F.col("id") == batch_id * 1000)
    expected = spark.range(5000).where("id NOT IN (0, 1000, 2000)")
    expected = expected.selectExpr("id", "int(least(id div 1000, 2)) AS value")
    with shuffled_rows(spark) as shuffle_counts:
        assert_same_rows(table.read(), expected)
    assert sum(shuffle_counts) == 2999 + 3000 + 3000


def test_alerts_deduplicate_against_ledger_after_crash(
    spark, odd_source, inbox, workspace, monkeypatch
):
    rows = odd_bank.tables()["bank_trans"]
    accounts_df = cleaning.accounts(read_input(spark, odd_source, "bank_account"))
    odd_bank.write_rows(f"{inbox.path}/half.parquet", "bank_trans", rows[::2])
    query = alerts.raise_alerts(inbox, accounts_df, workspace)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators

    odd_bank.write_rows(f"{inbox.path}/all.parquet", "bank_trans", rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(Table, "upsert", lambda *_, **__: 1 / 0)
        alerts.raise_alerts(inbox, accounts_df, workspace).awaitTermination()
    alerts.raise_alerts(inbox, accounts_df, workspace).awaitTermination()
    alerts_df = workspace.table(*alerts.ALERTS_TABLE).read()
    assert_same_rows(alerts_df, run_sql(odd_source, definition("distress_alerts")))


def test_account_state_uses_far_fewer_state_rows_than_bookings(
    spark, odd_source, inbox, workspace
):
    rows = odd_bank.tables()["bank_trans"]
    accounts_df = cleaning.accounts(read_input(spark, odd_source, "bank_account"))
    odd_bank.write_rows(f"{inbox.path}/all.parquet", "bank_trans", rows)
    query = transactions.track_account_state(inbox, accounts_df, workspace)
    query.awaitTermination()
    assert (
        0
        < sum(op.numRowsUpdated for op in query.lastProgress.stateOperators)
        < len(rows) / 5
    )
    expected = run_sql(odd_source, definition("account_state"))
    states_df = workspace.table(*transactions.ACCOUNT_STATE_TABLE).read()
    assert_same_rows(states_df.select(expected.column_names), expected)


def test_deduplication_preserves_extreme_and_null_ids(spark, inbox, workspace):
    ids = (None, 0, -(2**63), 2**63 - 1, *range(2**62, 2**62 + 60))
    common_fields = (
        odd_bank.format_date_code(5),
        "VYDAJ",
        None,
        Decimal("9999999999.99"),
        *[None] * 4,
    )
    rows = [
        (trans_id, account_id, *common_fields)
        for trans_id, account_id in zip(ids, reversed(ids))
    ]
    table = workspace.table(Layer.PRIMARY, "bookings")
    for batch_id, batch_rows in enumerate([rows[::2] * 2, rows]):
        odd_bank.write_rows(
            f"{inbox.path}/{batch_id}.parquet", "bank_trans", batch_rows
        )
        bookings_df = transactions.stream_deduplicated_bookings(inbox, workspace)
        start_stream(
            bookings_df,
            inbox,
            workspace,
            "bookings",
            lambda batch: batch.append(table, batch.rows),
        ).awaitTermination()
    decoded_df = cleaning.decode_transactions(inbox.read_all(spark, "bank_trans"))
    assert_same_rows(table.read(), balance.to_signed_bookings(decoded_df).distinct())


def test_alerts_shuffle_late_batch_and_ledger_only_once(
    spark, odd_source, inbox, workspace, monkeypatch
):
    rows = odd_bank.tables()["bank_trans"]
    shuffle_totals = []
    accounts_df = cleaning.accounts(read_input(spark, odd_source, "bank_account"))

    def start_instrumented_stream(stream, inbox, workspace, name, handle, **options):
        def handle_and_count_shuffles(batch):
            with shuffled_rows(spark) as shuffle_counts:
                handle(batch)
            shuffle_totals.append(sum(shuffle_counts))

        return start_stream(
            stream, inbox, workspace, name, handle_and_count_shuffles, **options
        )

    monkeypatch.setattr(alerts, "start_stream", start_instrumented_stream)
    for batch_id, batch_rows in enumerate([rows[::2], rows[1::2] + rows[::50]]):
        odd_bank.write_rows(
            f"{inbox.path}/{batch_id}.parquet", "bank_trans", batch_rows
        )
        alerts.raise_alerts(inbox, accounts_df, workspace).awaitTermination()
    assert len(rows) / 2 < shuffle_totals[-1] < 1.5 * len(rows)
    alerts_df = workspace.table(*alerts.ALERTS_TABLE).read()
    assert_same_rows(alerts_df, run_sql(odd_source, definition("distress_alerts")))
