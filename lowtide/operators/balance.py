"""Running balance histories.

A history has one row per booking and one per inactive day of an account, and most rows are
inactive days. It is therefore run-length encoded as *spans*: one booking, or the account opening,
plus the inactive days that follow. All shuffles, sorts and joins operate on spans. Spans are
expanded to rows last, within their own task, and many queries never need to expand them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.config import ColumnMapping
from lowtide.functions.dates import date_literal
from lowtide.operators.scans import SLICE, OrderedScan
from lowtide.session import choose_partition_count, spread
from lowtide.sources.scratch import stage

MONEY_TYPE = "decimal(18,2)"

BALANCE_COLUMNS = (
    "account_id",
    "row_no",
    "trans_id",
    "balance_date",
    "end_of_day_balance",
    "daily_amount_flow",
    "account_creation_date",
    "daily_amount_inflow",
    "daily_amount_outflow",
)

# These columns are zero on the inactive days of a span; other amounts are carried forward.
FLOW_COLUMNS = ("daily_amount_flow", "daily_amount_inflow", "daily_amount_outflow")

# Longer periods split fewer spans, but produce more small files in a table partitioned by day.
PERIOD_DAYS = 16

# Partition sizing ratio: a write-only task can handle this many rows per span it could sort.
ROWS_PER_SPAN = 4


class BookingDateRange(NamedTuple):
    """Earliest and latest booking dates across all accounts; both None if there are no bookings."""

    first_day: date | None = None
    last_day: date | None = None

    @classmethod
    def from_notes(cls, metadata: Mapping[str, Any]) -> BookingDateRange:
        return cls(*map(date.fromisoformat, metadata.get("calendar", [])))

    def to_notes(self) -> dict[str, list[str]]:
        return {"calendar": [day.isoformat() for day in self if day]}

    def extended_by(self, bookings: DataFrame) -> BookingDateRange:
        date_bounds = bookings.agg(F.min("booking_date"), F.max("booking_date")).first()
        days = [day for day in (*self, *date_bounds) if day]
        return BookingDateRange(min(days, default=None), max(days, default=None))


def zero_amount() -> Column:
    return F.lit(0).cast(MONEY_TYPE)


def inflow_amount(flow: Column) -> Column:
    return F.greatest(flow, zero_amount())


def outflow_amount(flow: Column) -> Column:
    return F.greatest(-flow, zero_amount())


@dataclass(frozen=True)
class BalanceHistory:
    """Balance spans and the scan that orders them within each account.

    A span stores the ``BALANCE_COLUMNS`` of its first row plus ``n_rows``. Its remaining rows are
    the following days, with the same balance and zero flow.
    """

    spans: DataFrame
    scan: OrderedScan

    @classmethod
    def from_rows(cls, rows: DataFrame) -> BalanceHistory:
        """Rebuild spans from the rows of a complete, stored history."""
        span_starts = rows.where(F.col("trans_id").isNotNull() | (F.col("row_no") == 0))
        last_day, n_bookings = rows.agg(
            F.max("balance_date"), F.count("trans_id")
        ).first()
        scan = OrderedScan.fit(
            span_starts, ["account_id"], ["balance_date", "row_no"], n_bookings
        )
        next_start = F.coalesce(
            scan.lead("balance_date"), F.date_add(date_literal(last_day), 1)
        )
        n_rows = F.greatest(F.datediff(next_start, "balance_date"), F.lit(1))
        spans = scan.spread(
            scan.split(span_starts.select(*BALANCE_COLUMNS).drop(*split_flow()))
        )
        spans = spans.withColumn("n_rows", n_rows).withColumns(split_flow())
        return cls(spans.select(*BALANCE_COLUMNS, "n_rows", SLICE), scan)

    def staged(self) -> BalanceHistory:
        """Materialize the history so it can be reused without recomputation."""
        staged_spans = stage(self.spans.drop(*split_flow()), compact=True)
        return replace(self, spans=staged_spans.withColumns(split_flow()))

    def rows(self) -> DataFrame:
        """Return one row per booking and per inactive day."""
        return expand_spans(self.spans).select(*BALANCE_COLUMNS)

    def rows_by_period(self) -> DataFrame:
        """Return :meth:`rows`, range-partitioned by period. Only spans are shuffled.

        A skewed period is split across tasks. The history is read repeatedly, so stage it first.
        """
        epoch_day = F.unix_date("balance_date")
        periods = F.sequence(
            epoch_day - F.pmod(epoch_day, PERIOD_DAYS),
            epoch_day + F.col("n_rows") - 1,
            F.lit(PERIOD_DAYS),
        )
        period_start = F.date_from_unix_date("period")
        spans = self.spans.withColumn("period", F.explode(periods))
        (n_rows,) = self.spans.agg(F.sum("n_rows")).first()
        n_partitions = choose_partition_count(
            spans.sparkSession, (n_rows or 0) / ROWS_PER_SPAN
        )
        clipped_spans = (
            clip(spans, period_start, F.date_add(period_start, PERIOD_DAYS - 1))
            .drop(*split_flow())
            .repartitionByRange(n_partitions, "period", "account_id", "row_no")
        )
        return expand_spans(clipped_spans.withColumns(split_flow())).select(
            *BALANCE_COLUMNS
        )


def split_flow() -> dict[str, Column]:
    """Return the inflow and outflow columns derived from ``daily_amount_flow``."""
    flow = F.col("daily_amount_flow")
    return {
        "daily_amount_inflow": inflow_amount(flow),
        "daily_amount_outflow": outflow_amount(flow),
    }


def advance(spans: DataFrame, step: Column) -> DataFrame:
    """Set the ``BALANCE_COLUMNS`` to their values at row offset ``step`` within each span."""
    is_first, zero = F.col("step") == 0, zero_amount()
    return spans.withColumn("step", step).withColumns(
        {
            "row_no": F.col("row_no") + F.col("step"),
            "balance_date": F.date_add("balance_date", "step"),
            "trans_id": F.when(is_first, F.col("trans_id")),
            **{
                name: F.when(is_first, F.col(name)).otherwise(zero)
                for name in FLOW_COLUMNS
            },
        }
    )


def expand_spans(spans: DataFrame) -> DataFrame:
    """Explode spans into rows; ``step`` is each row's offset within its span."""
    return advance(spans, F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)))


def clip(spans: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Trim spans to an inclusive date range; ``step`` is the number of leading rows removed."""
    n_skipped = F.greatest(F.datediff(first_day, "balance_date"), F.lit(0))
    n_rows = F.least("n_rows", F.datediff(last_day, "balance_date") + 1) - n_skipped
    return advance(
        spans.withColumn("n_rows", n_rows).where(F.col("n_rows") > 0), n_skipped
    )


def to_signed_transactions(
    transactions: DataFrame, mapping: ColumnMapping = ColumnMapping()
) -> DataFrame:
    """Convert transactions to ``account_id, booking_date, trans_id, flow``, keeping duplicates.

    Only the mapping's outflow types are negated. A null amount is treated as zero.
    """
    amount = F.coalesce(
        F.col(mapping.transaction_amount).cast(MONEY_TYPE), zero_amount()
    )
    is_outflow = F.col(mapping.transaction_type).isin(*mapping.outflow_types)
    return transactions.select(
        F.col(mapping.account_id).alias("account_id"),
        F.col(mapping.transaction_date).cast("date").alias("booking_date"),
        F.col(mapping.trans_id).alias("trans_id"),
        F.when(is_outflow, -amount).otherwise(amount).alias("flow"),
    )


def to_signed_bookings(
    transactions: DataFrame, mapping: ColumnMapping = ColumnMapping()
) -> DataFrame:
    """Apply :func:`to_signed_transactions` and drop rows with a null booking date."""
    return to_signed_transactions(transactions, mapping).where(
        F.col("booking_date").isNotNull()
    )


def standardize_accounts(
    accounts: DataFrame, mapping: ColumnMapping = ColumnMapping()
) -> DataFrame:
    """Rename account columns to the operators' standard names and cast the creation date."""
    names = ("account_id", "district_id", "account_creation_date")
    renamed = accounts.withColumnsRenamed(
        {getattr(mapping, name): name for name in names}
    )
    return renamed.withColumn(
        "account_creation_date", F.col("account_creation_date").cast("date")
    )


def get_dated_accounts(
    accounts: DataFrame, mapping: ColumnMapping = ColumnMapping()
) -> DataFrame:
    """Return ``account_id, account_creation_date`` for accounts with a non-null creation date."""
    openings = standardize_accounts(accounts, mapping).select(
        "account_id", "account_creation_date"
    )
    return openings.where(F.col("account_creation_date").isNotNull())


def build_history(
    transactions: DataFrame,
    accounts: DataFrame,
    mapping: ColumnMapping = ColumnMapping(),
) -> BalanceHistory:
    """Build the balance history of every account with a creation date and a dated transaction.

    Transactions are deduplicated. Those that predate their account or have no matching account
    do not affect any balance, but still extend the overall date range.
    """
    if mapping.trans_id is None:
        transactions = stage(
            transactions.withColumn("trans_id", F.monotonically_increasing_id())
        )
        mapping = replace(mapping, trans_id="trans_id")
    # The few null dates are dropped after the shuffle; filtering here would parse every date twice.
    bookings = to_signed_transactions(transactions, mapping)
    booking_stats = bookings.agg(
        F.min("booking_date"), F.max("booking_date"), F.count("*")
    )
    first_day, last_day, n_bookings = booking_stats.first()
    date_range = BookingDateRange(first_day, last_day)
    return replay_bookings(
        bookings, get_dated_accounts(accounts, mapping), date_range, n_bookings
    )


def replay_bookings(
    bookings: DataFrame,
    accounts: DataFrame,
    date_range: BookingDateRange,
    n_bookings: int | None = None,
    keep_idle: bool = False,
) -> BalanceHistory:
    """Compute running balances from bookings and accounts in a single shuffle.

    The inputs come from :func:`to_signed_transactions` and :func:`get_dated_accounts`. Each
    account starts at zero on its creation date or the start of ``date_range``, whichever is later.
    Accounts without a dated booking are omitted unless ``keep_idle`` is set, in which case all
    bookings must have a date.
    """
    scan = OrderedScan.fit(
        bookings, ["account_id"], ["booking_date", "trans_id"], n_bookings
    )

    # An account row has a null booking date and ID, so it sorts first in each of its slices and the
    # window propagates its creation date to the bookings. This avoids a skewed join on account_id.
    entries = (
        scan.split(bookings, merge_copies=True)
        .unionByName(scan.replicate(accounts), allowMissingColumns=True)
        .transform(scan.spread)
        .withColumns(
            {
                "account_creation_date": F.first("account_creation_date").over(
                    scan.so_far
                ),
                "next_date": scan.lead("booking_date"),
                "is_copy": F.lead("trans_id").over(scan.window) == F.col("trans_id"),
            }
        )
    )

    # Each entry covers the days until the next entry, excluding days before the account opened. Of
    # the leading null-date entries, only the one directly before the first booking starts a span.
    is_counted = F.col("booking_date") >= F.col("account_creation_date")
    is_replica = F.col("trans_id").isNull() & ~scan.in_first_slice
    is_opening_entry = (F.col("next_date").isNotNull() | keep_idle) & ~is_replica
    first_day, last_day = map(date_literal, date_range)
    span_start = F.greatest("booking_date", "account_creation_date", first_day)
    n_days = F.datediff(F.coalesce("next_date", F.date_add(last_day, 1)), span_start)
    n_inactive_days = F.when(
        F.col("booking_date").isNotNull() | is_opening_entry, n_days
    )
    spans = entries.withColumns(
        {
            "balance_date": span_start,
            "daily_amount_flow": F.when(is_counted, F.col("flow")).otherwise(
                zero_amount()
            ),
            "n_rows": F.when(is_counted, F.greatest(n_days, F.lit(1))).otherwise(
                n_inactive_days
            ),
        }
    ).where("account_creation_date IS NOT NULL AND is_copy IS NOT TRUE AND n_rows > 0")

    running_sums = {
        "balance": F.col("daily_amount_flow"),
        "rows_so_far": F.col("n_rows"),
    }
    spans = scan.accumulate(spans, running_sums).withColumns(
        {
            "row_no": F.col("rows_so_far") - F.col("n_rows"),
            "end_of_day_balance": F.col("balance").cast(MONEY_TYPE),
            "booking_id": F.col("trans_id"),
            "trans_id": F.when(is_counted, F.col("trans_id")),
            **split_flow(),
        }
    )
    # Downstream scans reuse the same sort keys, so Spark does not sort the spans again.
    sort_keys = ("booking_date", "booking_id")
    return BalanceHistory(
        spans.select(*BALANCE_COLUMNS, "n_rows", SLICE, *sort_keys),
        replace(scan, order=sort_keys),
    )


def replay_from_openings(
    openings: DataFrame, bookings: DataFrame, date_range: BookingDateRange
) -> BalanceHistory:
    """Replay bookings with each account starting at zero on its ``start_date`` in ``openings``.

    Each span is joined to its row in ``openings``, which must include the actual creation date.
    """
    accounts = openings.select(
        "account_id", F.col("start_date").alias("account_creation_date")
    )
    history = replay_bookings(bookings, accounts, date_range, keep_idle=True)
    spans = history.spans.drop("account_creation_date")
    return replace(history, spans=history.scan.join(spans, openings, keep_order=True))


def reconcile_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count the transactions included in a history, and the excluded ones by reason.

    Expects the output of :func:`to_signed_transactions`. The included flows sum to the total
    closing balance of all accounts.
    """
    # Pre-aggregate so the join input has at most one row per account and day.
    daily_totals = (
        transactions.groupBy(*transactions.columns)
        .agg((F.count("*") - 1).alias("n_copies"))
        .groupBy("account_id", "booking_date")
        .agg(
            F.count("*").alias("n"),
            *[F.sum(name).alias(name) for name in ("n_copies", "flow")],
        )
    )
    booking_date = F.col("booking_date")
    creation_date = F.col("account_creation_date")
    treatment = (
        F.when(booking_date.isNull(), "undated")
        .when(F.col("is_listed").isNull(), "unlisted_account")
        .when(creation_date.isNull(), "undated_account")
        .when(booking_date < creation_date, "before_opening")
        .otherwise("counted")
    )
    return (
        daily_totals.join(
            accounts.withColumn("is_listed", F.lit(True)), "account_id", "left"
        )
        .groupBy(treatment.alias("treatment"))
        .agg(
            F.sum("n").alias("n_transactions"),
            F.sum("n_copies").alias("n_copies"),
            F.sum("flow").cast("decimal(28,2)").alias("net_flow"),
        )
    )


def compute_daily_balances(history: BalanceHistory) -> DataFrame:
    """Return one row per account and day with its closing balance and total flows."""
    spans = history.spans
    group_keys = ("account_id", "balance_date")
    if history.scan.cuts is not None:
        # A day can cross two slices, so reshuffle. Few spans share a day, so pre-aggregation gains little.
        narrow_spans = spans.drop(*split_flow())
        spans = spread(narrow_spans, history.scan.n_rows, *group_keys).withColumns(
            split_flow()
        )
    daily_totals = spans.groupBy(*group_keys).agg(
        F.max_by("end_of_day_balance", "row_no").alias("closing_balance"),
        F.count("trans_id").alias("n_bookings"),
        F.sum("daily_amount_inflow").cast(MONEY_TYPE).alias("inflow"),
        F.sum("daily_amount_outflow").cast(MONEY_TYPE).alias("outflow"),
        F.sum("daily_amount_flow").cast(MONEY_TYPE).alias("net_flow"),
        F.max("n_rows").alias("n_days"),
    )
    is_first_day = F.col("step") == 0
    return daily_totals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1))
    ).select(
        "account_id",
        F.date_add("balance_date", "step").alias("balance_date"),
        "closing_balance",
        F.when(is_first_day, F.col("n_bookings")).otherwise(0).alias("n_bookings"),
        *[
            F.when(is_first_day, F.col(name)).otherwise(zero_amount()).alias(name)
            for name in ("inflow", "outflow", "net_flow")
        ],
        F.when(is_first_day & (F.col("net_flow") > 0), "inflow")
        .otherwise("outflow")
        .alias("flow_category"),
    )


def daily_flows(bookings: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum already deduplicated bookings per account and day, adding any ``extra_aggregates``."""
    flow = F.col("flow")
    return bookings.groupBy("account_id", F.col("booking_date").alias("flow_date")).agg(
        F.count("*").alias("n_bookings"),
        F.sum(inflow_amount(flow)).cast(MONEY_TYPE).alias("inflow"),
        F.sum(outflow_amount(flow)).cast(MONEY_TYPE).alias("outflow"),
        F.sum(flow).cast(MONEY_TYPE).alias("net_flow"),
        *extra_aggregates,
    )
