"""Incremental merge of transaction batches into the stored balance history.

Each account is recomputed from the first day that the batch affects: its earliest new booking,
or else the day after the previous end of the calendar. Earlier rows are neither recomputed nor
rewritten. An account's row count never decreases, so upserting on ``(account_id, row_no)`` also
replaces the gap-fill row of a day that receives a late booking.

The ledger and history are stored in monthly files and read with range filters on IDs and dates,
so a batch scans only the months it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.config import ColumnMapping
from lowtide.functions.dates import date_literal
from lowtide.operators import balance
from lowtide.operators.balance import MONEY_TYPE, BalanceHistory, BookingDateRange
from lowtide.operators.salting import SaltingPlan
from lowtide.session import fits_broadcast, spread
from lowtide.sources.scratch import scratch_scope, stage
from lowtide.sources.tables import VERSION_COLUMN
from lowtide.sources.workspace import Layer, Workspace

LEDGER_TABLE = (Layer.ELABORATION, "balance_ledger")
HISTORY_TABLE = (Layer.ELABORATION, "eod_balance_incremental")
# Accounts with bookings but a creation date past the calendar's end; they get a history once it is reached.
EARLY_BOOKING_ACCOUNTS_TABLE = (Layer.ELABORATION, "balance_early_bookers")


def merge_delivery(
    transactions: DataFrame,
    accounts: DataFrame,
    workspace: Workspace,
    mapping: ColumnMapping = ColumnMapping(),
) -> None:
    """Merge a batch of cleaned transactions into the stored balance history.

    New bookings are first appended to a ledger. The history records the last ledger version it
    merged, so reprocessing a batch is idempotent and the next call completes an interrupted merge.
    """
    ledger = workspace.table(*LEDGER_TABLE).filed_by_month("booking_date")
    history = workspace.table(*HISTORY_TABLE).filed_by_month("balance_date")
    bookings = balance.to_signed_bookings(transactions, mapping)
    key = ["trans_id", "booking_date"]
    ledger.append_new(spread(bookings, transactions.count(), *key).distinct(), key)
    merged_version = history.notes().get("ledger_version", 0)
    pending = ledger.read_appended(after_version=merged_version)
    if history.exists() and pending.isEmpty():
        return

    prev_calendar = BookingDateRange.from_notes(history.notes())
    calendar = prev_calendar.extended_by(pending)
    accounts = balance.get_dated_accounts(accounts, mapping)
    future_accounts = accounts.where(
        F.col("account_creation_date") > date_literal(calendar.last_day)
    )
    early_booking_accounts = workspace.table(*EARLY_BOOKING_ACCOUNTS_TABLE)
    pending_account_ids = pending.select("account_id").distinct()
    early_booking_accounts.append_new(
        pending_account_ids.join(future_accounts, "account_id", "left_semi"),
        ["account_id"],
    )
    with scratch_scope(workspace.spark):
        if prev_calendar.last_day:
            updates = pending.unionByName(
                early_booking_accounts.read(), allowMissingColumns=True
            )
            restart_points = stage(
                _find_restart_points(
                    accounts, history.read_writes(), updates, prev_calendar, calendar
                )
            )
            past_bookings = ledger.read_appended(up_to_version=merged_version)
            replay_bookings = stage(
                _get_bookings_to_replay(past_bookings, restart_points, prev_calendar)
            )
            openings = stage(
                _derive_opening_states(restart_points, replay_bookings, prev_calendar)
            )
            recomputed = _replay_from_openings(
                openings, pending.unionByName(replay_bookings), calendar
            )
        else:
            recomputed = balance.replay_bookings(pending, accounts, calendar)
        history.upsert(
            recomputed.rows(),
            ["account_id", "row_no"],
            notes={"ledger_version": ledger.profile().version, **calendar.to_notes()},
            tails=True,
        )


def _find_restart_points(
    accounts: DataFrame,
    stored_history: DataFrame,
    updates: DataFrame,
    prev_calendar: BookingDateRange,
    calendar: BookingDateRange,
) -> DataFrame:
    """Return each account's ``start_date`` to recompute from, and its closing state if it ``resumes``.

    Only accounts with stored rows or a row in ``updates`` have a history. An account is fully
    recomputed if it has no rows yet or needs a backfill because the calendar now starts earlier.
    """
    closing_states = (
        stored_history.where(
            F.col("balance_date") == date_literal(prev_calendar.last_day)
        )
        .groupBy("account_id")
        .agg(
            F.max_by("end_of_day_balance", F.struct(VERSION_COLUMN, "row_no")).alias(
                "closing_balance"
            ),
            (F.max("row_no") + 1).alias("n_stored"),
        )
    )
    earliest_updates = updates.groupBy("account_id").agg(
        F.min("booking_date").alias("earliest"), F.lit(True).alias("has_news")
    )
    history_start = F.greatest(
        "account_creation_date", date_literal(calendar.first_day)
    )
    can_resume = F.col("n_stored").isNotNull() & (
        history_start >= date_literal(prev_calendar.first_day)
    )
    first_affected_date = F.least(
        "earliest", F.date_add(date_literal(prev_calendar.last_day), 1)
    )
    return (
        accounts.join(closing_states, "account_id", "left")
        .join(earliest_updates, "account_id", "left")
        .where("has_news OR n_stored IS NOT NULL")
        .select(
            "account_id",
            "account_creation_date",
            F.greatest(history_start, F.when(can_resume, first_affected_date)).alias(
                "start_date"
            ),
            can_resume.alias("resumes"),
            "closing_balance",
            "n_stored",
        )
    )


def _get_bookings_to_replay(
    past_bookings: DataFrame, restart_points: DataFrame, prev_calendar: BookingDateRange
) -> DataFrame:
    """Return previously merged bookings dated on or after their account's restart date."""
    overlaps_history = F.col("start_date") <= date_literal(prev_calendar.last_day)
    replay_accounts = restart_points.where(
        overlaps_history & F.col("n_stored").isNotNull()
    )
    (min_start_date,) = replay_accounts.agg(F.min("start_date")).first()
    recent_bookings = past_bookings.where(
        F.col("booking_date") >= date_literal(min_start_date)
    )
    start_dates = replay_accounts.select("account_id", "start_date")
    if fits_broadcast(start_dates):
        joined = recent_bookings.join(F.broadcast(start_dates), "account_id")
    else:
        salting = SaltingPlan.from_counts(replay_accounts, "account_id", "n_stored")
        joined = salting.join(recent_bookings, start_dates, "trans_id")
    return joined.where(F.col("booking_date") >= F.col("start_date")).select(
        *past_bookings.columns
    )


def _derive_opening_states(
    restart_points: DataFrame,
    replay_bookings: DataFrame,
    prev_calendar: BookingDateRange,
) -> DataFrame:
    """Derive each account's opening state by subtracting the replayed period from its closing state."""
    replay_totals = replay_bookings.groupBy("account_id").agg(
        F.sum("flow").alias("undone_flow"),
        (F.count("*") - F.count_distinct("booking_date")).alias("extra_rows"),
    )
    n_replay_days = F.datediff(date_literal(prev_calendar.last_day), "start_date") + 1
    first_row_no = (
        F.col("n_stored") - n_replay_days - F.coalesce("extra_rows", F.lit(0))
    )
    opening_balance = F.col("closing_balance") - F.coalesce("undone_flow", F.lit(0))
    return restart_points.join(replay_totals, "account_id", "left").select(
        "account_id",
        "account_creation_date",
        "start_date",
        F.when(F.col("resumes"), opening_balance).otherwise(0).alias("opening_balance"),
        F.when(F.col("resumes"), first_row_no).otherwise(0).alias("first_row_no"),
    )


def _replay_from_openings(
    openings: DataFrame, bookings: DataFrame, calendar: BookingDateRange
) -> BalanceHistory:
    """Replay each account from its restart date, then offset by its opening balance and row number."""
    partial_history = balance.replay_from_openings(openings, bookings, calendar)
    end_of_day_balance = F.col("opening_balance") + F.col("end_of_day_balance")
    spans = partial_history.spans.withColumns(
        {
            "row_no": F.col("first_row_no") + F.col("row_no"),
            "end_of_day_balance": end_of_day_balance.cast(MONEY_TYPE),
        }
    )
    return BalanceHistory(spans, partial_history.scan)
