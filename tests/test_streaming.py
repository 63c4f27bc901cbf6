"""After each batch, incrementally updated tables match a full recompute over all ingested rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from lowtide.models.classifiers import fit_forest
from lowtide.operators import cleaning
from lowtide.plans.definitions import definition
from lowtide.plans.scoring.jobs import align_scoring_requests
from lowtide.sources.inputs import read_input
from lowtide.sources.tables import Table
from lowtide.streaming import alerts, balance_refresh, jobs, transactions
from lowtide.streaming.deliveries import Inbox
from tests import odd_bank
from tests.helpers import assert_same_rows, run_sql, settings


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield


def make_out_of_order_batches() -> list[list[tuple]]:
    """Build three batches of out-of-order transactions.

    The second extends the date range at both ends; the third adds duplicates and late rows.
    """
    rows = odd_bank.tables()["bank_trans"]
    middle_dates = {odd_bank.format_date_code(day) for day in range(100, 600)}
    first = [row for row in rows[:-30] if row[2] in middle_dates and row[1] != 12]
    second = [row for row in rows[:-30] if row[2] not in middle_dates or row[1] == 12]
    late_credits = [
        (
            10**6 + account,
            account,
            odd_bank.format_date_code(95),
            "PRIJEM",
            None,
            Decimal(10**6),
            *[None] * 4,
        )
        for account in range(20, 30)
    ]
    return [first, second, rows[-30:] + first[:5] + late_credits]


def make_chronological_batches(*cutoff_days: int) -> list[list[tuple]]:
    """Split transactions with valid dates into chronological batches at inclusive cutoff days."""
    day_by_code = {
        odd_bank.format_date_code(day): day for day in range(odd_bank.N_DAYS)
    }
    rows = [row for row in odd_bank.tables()["bank_trans"] if row[2] in day_by_code]
    return [
        [row for row in rows if start < day_by_code[row[2]] <= end]
        for start, end in zip((-1, *cutoff_days), (*cutoff_days, odd_bank.N_DAYS))
    ]


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the row data in Parquet files, leaving their footers intact."""
    originals = {path: path.read_bytes() for path in paths}
    assert originals
    for path, content in originals.items():
        footer_start = len(content) - pq.read_metadata(path).serialized_size - 8
        path.write_bytes(content[:4] + bytes(footer_start - 4) + content[footer_start:])
    yield
    for path, content in originals.items():
        path.write_bytes(content)


def test_in_order_batch_does_not_scan_ledger_or_old_state(
    spark, odd_source, tmp_path, workspace
):
    inbox = Inbox(str(tmp_path / "inbox"))
    expected = run_sql(odd_source, definition("account_state"))
    accounts_df = cleaning.accounts(read_input(spark, odd_source, "bank_account"))
    ledger = workspace.table(*alerts.LEDGER_TABLE)
    states = workspace.table(*transactions.ACCOUNT_STATE_TABLE)

    def ingest_batch(rows: list[tuple]) -> None:
        odd_bank.write_rows(f"{inbox.path}/{rows[0][0]}.parquet", "bank_trans", rows)
        stream_jobs = (alerts.raise_alerts, transactions.track_account_state)
        for query in [job(inbox, accounts_df, workspace) for job in stream_jobs]:
            query.awaitTermination()

    first_batch, *later_batches = make_chronological_batches(300, 480, 500)
    ingest_batch(first_batch)
    with unreadable(
        path
        for table in (ledger, states)
        for path in Path(table.path).rglob("*.parquet")
    ):
        for rows in later_batches:
            ingest_batch(rows)
    alerts_df = workspace.table(*alerts.ALERTS_TABLE).read()
    assert_same_rows(alerts_df, run_sql(odd_source, definition("distress_alerts")))
    assert_same_rows(states.read().select(expected.column_names), expected)


def test_in_order_batch_prunes_earlier_history_partitions(
    spark, odd_source, tmp_path, workspace
):
    accounts = {"bank_account": odd_bank.tables()["bank_account"]}
    first_source, second_source = (
        odd_bank.write_tables(tmp_path / str(batch_id), accounts | {"bank_trans": rows})
        for batch_id, rows in enumerate(make_chronological_batches(890))
    )
    jobs.refresh_balances(spark, first_source, workspace)
    last_month = (odd_bank.FIRST_DAY + timedelta(890)).replace(day=1)
    partition_files = Path(workspace.root).rglob("_month=*/*.parquet")
    with unreadable(
        path
        for path in partition_files
        if date.fromisoformat(path.parent.name[-10:]) < last_month
    ):
        jobs.refresh_balances(spark, second_source, workspace)
    history_df = workspace.table(*balance_refresh.HISTORY_TABLE).read()
    assert_same_rows(history_df, run_sql(odd_source, definition("eod_balance")))


def test_streaming_tables_match_full_recompute(spark, tmp_path, workspace):
    accounts = {"bank_account": odd_bank.tables()["bank_account"]}
    inbox = odd_bank.write_tables(tmp_path / "inbox", accounts)
    ingested_rows = []
    alerted_ids = []
    definition_by_table = {
        transactions.CLEANED_TABLE: "dated_transactions",
        transactions.DAILY_FLOWS_TABLE: "daily_flows",
        transactions.ACCOUNT_STATE_TABLE: "account_state",
        alerts.ALERTS_TABLE: "distress_alerts",
    }
    for batch_id, rows in enumerate(make_out_of_order_batches()):
        odd_bank.write_rows(
            f"{inbox}/bank_trans.parquet/{batch_id}.parquet", "bank_trans", rows
        )
        jobs.follow_transactions(spark, inbox, workspace)
        ingested_rows += rows
        full_source = odd_bank.write_tables(
            tmp_path / str(batch_id), accounts | {"bank_trans": ingested_rows}
        )
        for table_id, name in definition_by_table.items():
            expected = run_sql(full_source, definition(name))
            assert_same_rows(
                workspace.table(*table_id).read().select(expected.column_names),
                expected,
            )
        alerted_ids.append(
            {
                row.account_id
                for row in workspace.table(*alerts.ALERTS_TABLE).read().collect()
            }
        )
    assert alerted_ids[1] - alerted_ids[0] and alerted_ids[1] - alerted_ids[2]


def test_crash_between_table_writes_does_not_lose_or_duplicate_rows(
    tmp_path, workspace, monkeypatch
):
    rows = odd_bank.tables()["bank_trans"]
    inbox = Inbox(str(tmp_path / "inbox"), 1)
    odd_bank.write_rows(f"{inbox.path}/a.parquet", "bank_trans", rows[:5000])
    odd_bank.write_rows(f"{inbox.path}/b.parquet", "bank_trans", rows[4000:])
    cleaned = workspace.table(*transactions.CLEANED_TABLE)
    quarantine = workspace.table(*transactions.QUARANTINE_TABLE)
    original_append = Table.append

    def crash_in_second_batch(table, *args):
        if table == quarantine and table.exists():
            raise OSError("power cut")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "append", crash_in_second_batch)
        transactions.clean_transactions(inbox, workspace).awaitTermination()
    transactions.clean_transactions(inbox, workspace).awaitTermination()

    invalid_date_rows = {row for row in rows if row[2] in odd_bank.INVALID_DATE_CODES}
    assert sorted(map(tuple, quarantine.read().collect())) == sorted(invalid_date_rows)
    cleaned_ids = sorted(row.trans_id for row in cleaned.read().collect())
    assert cleaned_ids == sorted(row[0] for row in set(rows) - invalid_date_rows)


def test_balance_refresh_restates_history_and_recovers_from_failed_upsert(
    spark, tmp_path, workspace, small_groups, monkeypatch
):
    accounts = {"bank_account": odd_bank.tables()["bank_account"]}
    ingested_rows = []
    history = workspace.table(*balance_refresh.HISTORY_TABLE)
    for batch_id, rows in enumerate(make_out_of_order_batches()):
        batch_source = odd_bank.write_tables(
            tmp_path / f"new{batch_id}", accounts | {"bank_trans": rows}
        )
        if batch_id == 2:
            profile_before = history.profile()
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(Table, "upsert", lambda *_, **__: 1 / 0)
                jobs.refresh_balances(spark, batch_source, workspace)
            assert history.profile() == profile_before
        jobs.refresh_balances(spark, batch_source, workspace)
        ingested_rows += rows
        full_source = odd_bank.write_tables(
            tmp_path / str(batch_id), accounts | {"bank_trans": ingested_rows}
        )
        assert_same_rows(
            history.read(), run_sql(full_source, definition("eod_balance"))
        )

    latest_profile = history.profile()
    assert 0 < latest_profile.num_rows < history.read().count()
    jobs.refresh_balances(spark, batch_source, workspace)
    assert history.profile() == latest_profile
