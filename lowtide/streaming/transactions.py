"""Streaming queries that maintain tables from raw transactions. Results are independent of how
rows are split into deliveries and of the order in which deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lowtide.config import DistressRules
from lowtide.functions.dates import parse_date_code
from lowtide.operators import balance, cleaning, distress
from lowtide.operators.salting import SaltingPlan
from lowtide.session import fits_broadcast, get_small_group_rows, spread
from lowtide.sources.tables import Table
from lowtide.sources.workspace import Layer, Workspace
from lowtide.streaming.copies import deduplicate_booking_stream
from lowtide.streaming.deliveries import Inbox, MicroBatch, start_stream
from lowtide.streaming.ledgers import split_latest_batch, filter_to_delivery_dates

CLEANED_TABLE = (Layer.ELABORATION, "streamed_transactions")
QUARANTINE_TABLE = (Layer.RAW, "quarantined_transactions")
FLOW_LEDGER_TABLE = (Layer.ELABORATION, "flow_ledger")
DAILY_FLOWS_TABLE = (Layer.PRIMARY, "daily_flows")
ACCOUNT_STATE_TABLE = (Layer.PRIMARY, "account_state")


def stream_bookings(inbox: Inbox, workspace: Workspace) -> DataFrame:
    """Return the stream of signed, dated bookings, including duplicates."""
    transactions = cleaning.decode_transactions(
        inbox.read(workspace.spark, "bank_trans")
    )
    return balance.to_signed_bookings(transactions)


def stream_deduplicated_bookings(inbox: Inbox, workspace: Workspace) -> DataFrame:
    """Return the stream of signed, dated bookings, keeping only the first occurrence of each."""
    return deduplicate_booking_stream(stream_bookings(inbox, workspace))


def clean_transactions(inbox: Inbox, workspace: Workspace) -> StreamingQuery:
    """Deduplicate, clean and append transactions; quarantine raw rows without a valid date."""

    def process_batch(batch: MicroBatch) -> None:
        has_valid_date = parse_date_code(F.col("date_code")).isNotNull()
        cleaned_df = cleaning.decode_transactions(batch.rows.where(has_valid_date))
        batch.append(workspace.table(*CLEANED_TABLE), cleaned_df)
        batch.append(
            workspace.table(*QUARANTINE_TABLE), batch.rows.where(~has_valid_date)
        )

    deduplicated_df = inbox.read(workspace.spark, "bank_trans").dropDuplicates(
        ["trans_id"]
    )
    return start_stream(
        deduplicated_df, inbox, workspace, "clean_transactions", process_batch
    )


def track_daily_flows(inbox: Inbox, workspace: Workspace) -> StreamingQuery:
    """Upsert inflow and outflow per account and day; a late booking updates its booking date.

    There are nearly as many account-days as bookings. Recomputing the changed account-days from a
    ledger avoids keeping a state store entry for every booking and every account-day.
    """
    ledger = workspace.table(*FLOW_LEDGER_TABLE)
    flows_table = workspace.table(*DAILY_FLOWS_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(ledger, batch.rows)
        batch.upsert(
            flows_table, _recompute_changed_flows(ledger), ["account_id", "flow_date"]
        )

    bookings = stream_bookings(inbox, workspace)
    return start_stream(
        bookings, inbox, workspace, "daily_flows", process_batch, reads_once=True
    )


def _recompute_changed_flows(ledger: Table) -> DataFrame:
    """Recompute flows for the account-days that have non-duplicate bookings in the latest batch."""
    latest_batch, earlier_batches = split_latest_batch(ledger)
    existing_df = filter_to_delivery_dates(latest_batch, earlier_batches).withColumn(
        "is_new", F.lit(False)
    )
    combined_df = latest_batch.withColumn("is_new", F.lit(True)).unionByName(
        existing_df
    )
    deduplicated_df = (
        spread(combined_df, combined_df.count(), "account_id", "booking_date")
        .groupBy(*latest_batch.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    daily_flows = balance.daily_flows(
        deduplicated_df, F.bool_or("is_new").alias("has_changed")
    )
    return daily_flows.where("has_changed").drop("has_changed")


def track_account_state(
    inbox: Inbox,
    accounts: DataFrame,
    workspace: Workspace,
    rules: DistressRules = DistressRules(),
) -> StreamingQuery:
    """Upsert each cleaned account's balance, usage and primary status.

    Running totals are kept in Spark's state store, so a delivery only reads and writes the state
    of the accounts it contains.
    """
    state_table = workspace.table(*ACCOUNT_STATE_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        batch.upsert(state_table, batch.rows, ["account_id"])

    bookings = stream_deduplicated_bookings(inbox, workspace)
    dated_accounts = balance.get_dated_accounts(accounts)
    if fits_broadcast(dated_accounts):
        bookings = bookings.join(F.broadcast(dated_accounts), "account_id")
    else:
        bookings = _plan_account_salting(inbox, state_table).join(
            bookings, dated_accounts, "trans_id"
        )
    updated_states = distress.compute_account_states(bookings, rules)
    return start_stream(
        updated_states, inbox, workspace, "account_state", process_batch, "update"
    )


def _plan_account_salting(inbox: Inbox, state_table: Table) -> SaltingPlan:
    """Build a salting plan from the stored account states, or from the inbox if there are none.

    File statistics let Spark skip most of the stored states.
    """
    if not state_table.exists():
        return SaltingPlan.fit(
            inbox.read_all(state_table.spark, "bank_trans"), "account_id"
        )
    n_moving_bookings = F.col("n_moving_bookings")
    skewed_accounts = state_table.read_writes().where(
        n_moving_bookings > get_small_group_rows(state_table.spark)
    )
    counts = skewed_accounts.groupBy("account_id").agg(
        F.max(n_moving_bookings).alias("n")
    )
    return SaltingPlan.from_counts(counts, "account_id", "n")
