"""Streaming distress alerts that are corrected when late bookings arrive.

An account can enter distress without any activity, because days without bookings extend its
low-balance streak. To avoid recomputing every account whenever the calendar advances, each has
an *outlook*: its projected first day of distress, assuming no further bookings. A micro-batch
recomputes the outlook of the affected accounts only, and an outlook becomes an alert once the
calendar reaches its date.

The outlook also stores the balance, activity count and streak as of the account's latest booking,
so later bookings are processed incrementally. Only a backdated or redelivered booking triggers a
full replay of the account from the ledger. The ledger stores rows as received; duplicates are
dropped during the replay, whose sort makes them adjacent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lowtide.config import DistressRules
from lowtide.functions.dates import date_literal
from lowtide.operators.balance import (
    MONEY_TYPE,
    BookingDateRange,
    get_dated_accounts,
    replay_from_openings,
    to_signed_transactions,
)
from lowtide.operators.cleaning import decode_transactions
from lowtide.operators.distress import first_distress_aggregates, flag_distress
from lowtide.operators.salting import SaltingPlan
from lowtide.session import fits_broadcast
from lowtide.sources.scratch import create_local_frame, stage
from lowtide.sources.tables import Table
from lowtide.sources.workspace import Layer, Workspace
from lowtide.streaming.deliveries import Inbox, MicroBatch, start_stream
from lowtide.streaming.ledgers import split_latest_batch

LEDGER_TABLE = (Layer.ELABORATION, "alert_ledger")
OUTLOOK_TABLE = (Layer.PROCESSING, "distress_outlook")
ALERTS_TABLE = (Layer.OUTPUT, "distress_alerts")

# ``latest`` is null until the account has a valid booking; ``alert`` is null if none is projected.
OUTLOOK_SCHEMA = f"""
    account_id bigint,
    n_moving bigint,
    latest struct<booking_date date, trans_id bigint, balance {MONEY_TYPE}, streak bigint>,
    alert struct<alert_date date, end_of_day_balance {MONEY_TYPE}, low_balance_streak bigint>"""

_FAR_FUTURE = date(9999, 1, 1)


def raise_alerts(
    inbox: Inbox,
    accounts: DataFrame,
    workspace: Workspace,
    rules: DistressRules = DistressRules(),
) -> StreamingQuery:
    """Start a stream that inserts, updates and deletes alerts for the cleaned ``accounts``."""
    ledger, outlook, alerts = (
        workspace.table(*spec) for spec in (LEDGER_TABLE, OUTLOOK_TABLE, ALERTS_TABLE)
    )
    accounts, has_date = get_dated_accounts(accounts), F.col("booking_date").isNotNull()

    def process_batch(batch: MicroBatch) -> None:
        batch.append(ledger, batch.rows)
        # Drop null dates on read, because filtering the stream would decode every date twice.
        new_bookings, past_bookings = (
            df.where(has_date) for df in split_latest_batch(ledger)
        )
        prev_calendar = BookingDateRange.from_notes(outlook.notes())
        calendar = prev_calendar.extended_by(new_bookings)
        if not batch.is_in(outlook):
            prev_outlook = (
                outlook.read() if outlook.exists() else _empty_outlook(workspace)
            )
            openings = stage(
                _compute_opening_states(
                    accounts, prev_outlook, new_bookings, prev_calendar, calendar
                )
            )
            bookings = new_bookings.unionByName(
                _build_prior_bookings(openings, past_bookings)
            )
            outlook.upsert(
                _compute_outlook(openings, bookings, calendar, rules),
                ["account_id"],
                notes=batch.notes | calendar.to_notes(),
            )
        is_due = F.col("alert_date") <= date_literal(calendar.last_day)
        _publish_alert_changes(
            outlook.read().select("account_id", "alert.*").where(is_due), alerts
        )

    booking_stream = to_signed_transactions(
        decode_transactions(inbox.read(workspace.spark, "bank_trans"))
    )
    return start_stream(
        booking_stream, inbox, workspace, "alerts", process_batch, reads_once=True
    )


def _empty_outlook(workspace: Workspace) -> DataFrame:
    return create_local_frame(workspace.spark, [], OUTLOOK_SCHEMA)


def _compute_opening_states(
    accounts: DataFrame,
    prev_outlook: DataFrame,
    bookings: DataFrame,
    prev_calendar: BookingDateRange,
    calendar: BookingDateRange,
) -> DataFrame:
    """Return each affected account's opening state, with ``rewinds`` set if it needs a full replay.

    An account is affected if it has a new booking, or if it needs a backfill because the calendar
    now starts earlier.
    """
    # Lower bound on the new bookings' sort key. Taking min() of a struct would sort the batch.
    min_columns = [F.min(name).alias(name) for name in ("booking_date", "trans_id")]
    lower_bound = F.struct(*min_columns).alias("earliest")
    booking_bounds = bookings.groupBy("account_id").agg(lower_bound)
    starts_earlier = bool(
        prev_calendar.first_day and calendar.first_day < prev_calendar.first_day
    )
    needs_backfill = (
        F.col("account_creation_date") < date_literal(prev_calendar.first_day)
    ) & starts_earlier
    is_in_order = F.col("earliest") > F.struct("latest.booking_date", "latest.trans_id")
    can_resume = F.col("latest").isNotNull() & ~needs_backfill & is_in_order
    # The latest booking is replayed with the full balance as its flow, so avoid counting it twice.
    moves_before = F.col("n_moving") - (F.col("latest.balance") != 0).cast("int")
    is_alert_final = F.col("alert.alert_date") <= F.col("latest.booking_date")
    return (
        accounts.join(booking_bounds, "account_id", "left")
        .join(prev_outlook, "account_id", "left")
        .where(
            F.col("earliest").isNotNull()
            | (needs_backfill & F.col("n_moving").isNotNull())
        )
        .select(
            "account_id",
            "account_creation_date",
            "n_moving",
            (F.col("latest").isNotNull() & ~can_resume).alias("rewinds"),
            F.when(can_resume, F.col("latest")).alias("resumed"),
            F.when(can_resume, moves_before).otherwise(0).alias("moves_before"),
            F.greatest(F.when(can_resume, F.col("latest.streak") - 1), F.lit(0)).alias(
                "low_before"
            ),
            F.when(can_resume & is_alert_final, F.col("alert")).alias("settled_alert"),
        )
        .withColumn(
            "start_date", F.coalesce("resumed.booking_date", "account_creation_date")
        )
    )


def _build_prior_bookings(openings: DataFrame, past_bookings: DataFrame) -> DataFrame:
    """Return one carry-forward booking per resumed account, and all past bookings for full replays."""
    carry_forward = openings.where(F.col("resumed").isNotNull()).selectExpr(
        "account_id",
        "resumed.booking_date",
        "resumed.trans_id",
        "resumed.balance AS flow",
    )
    replay_accounts = openings.where("rewinds")
    if replay_accounts.isEmpty():
        return carry_forward
    if fits_broadcast(replay_accounts):
        account_ids = F.broadcast(replay_accounts.select("account_id"))
        return carry_forward.unionByName(
            past_bookings.join(account_ids, "account_id", "left_semi")
        )
    salting = SaltingPlan.from_counts(replay_accounts, "account_id", "n_moving")
    return carry_forward.unionByName(
        stage(salting.join(past_bookings, replay_accounts, "trans_id", "left_semi"))
    )


def _compute_outlook(
    openings: DataFrame,
    bookings: DataFrame,
    calendar: BookingDateRange,
    rules: DistressRules,
) -> DataFrame:
    history = replay_from_openings(
        openings, bookings, calendar._replace(last_day=_FAR_FUTURE)
    )
    spans = flag_distress(
        history, rules, F.col("moves_before"), F.col("low_before")
    ).spans
    # Aggregate only scalar columns: a struct would prevent Spark's code-generated hash aggregation.
    booking_row_no = F.when(F.col("trans_id").isNotNull(), F.col("row_no"))
    latest_state = F.struct(
        F.max_by("balance_date", booking_row_no).alias("booking_date"),
        F.max_by("trans_id", booking_row_no).alias("trans_id"),
        F.max_by("end_of_day_balance", booking_row_no).alias("balance"),
        F.max_by("low_balance_streak", booking_row_no).alias("streak"),
    )
    alert_date, balance, streak = first_distress_aggregates()
    alert = F.struct(
        alert_date.alias("alert_date"),
        balance.alias("end_of_day_balance"),
        streak.alias("low_balance_streak"),
    )
    account_states = spans.groupBy("account_id").agg(
        (F.max("moves_before") + F.count_if(F.col("daily_amount_flow") != 0)).alias(
            "n_moving"
        ),
        F.when(F.count("trans_id") > 0, latest_state).alias("latest"),
        F.when(alert_date.isNotNull(), alert).alias("alert"),
    )
    return account_states.join(
        openings.select("account_id", "settled_alert"), "account_id"
    ).select(
        "account_id",
        "n_moving",
        "latest",
        F.coalesce("settled_alert", "alert").alias("alert"),
    )


def _publish_alert_changes(due_alerts: DataFrame, alerts: Table) -> None:
    """Upsert only new or changed alerts, and delete those that no longer apply."""
    changes = due_alerts
    if alerts.exists():
        details = F.struct(*due_alerts.drop("account_id").columns)
        published = alerts.read().select("account_id", details.alias("published"))
        joined = due_alerts.join(published, "account_id", "full")
        changes = joined.where(~details.eqNullSafe(F.col("published"))).drop(
            "published"
        )
    alerts.upsert(changes, ["account_id"], delete=F.col("alert_date").isNull())
