"""Derive usage, primary status, low-balance streaks and distress from balance histories.

Within a span, the balance and transaction count are constant, while seniority and streak length
increase by one per row. A span's first distressed row can therefore be computed arithmetically,
so distressed rows are found and counted without expanding spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.config import DistressRules
from lowtide.operators.balance import (
    BALANCE_COLUMNS,
    MONEY_TYPE,
    BalanceHistory,
    clip,
    expand_spans,
    split_flow,
)
from lowtide.operators.scans import OrderedScan, add_running_aggregates
from lowtide.session import fits_broadcast
from lowtide.sources.scratch import stage

FLAG_COLUMNS = (
    "n_transactions",
    "days_since_account_creation",
    "is_primary",
    "low_balance_flag",
    "streak_id",
    "low_balance_streak",
    "target",
)


def usage_transaction_count(n_nonzero_bookings: Column) -> Column:
    """Return the usage count: bookings with a non-zero flow, excluding the initial deposit."""
    return F.greatest(n_nonzero_bookings - 1, F.lit(0))


def is_primary(
    n_transactions: Column, seniority_days: Column, rules: DistressRules
) -> Column:
    return (n_transactions >= rules.min_transactions) & (
        seniority_days >= rules.min_seniority_days
    )


def is_distressed(
    primary_flag: Column, low_balance_streak: Column, rules: DistressRules
) -> Column:
    return primary_flag & (low_balance_streak >= rules.duration_rows)


def _nonzero_flow_flag() -> Column:
    return (F.col("daily_amount_flow") != 0).cast("int")


def _seniority_days() -> Column:
    return F.datediff("balance_date", "account_creation_date")


def _is_low_balance(floor: int) -> Column:
    return F.col("end_of_day_balance") < floor


def _is_streak_start(floor: int) -> Column:
    was_low = F.col("end_of_day_balance") - F.col("daily_amount_flow") < floor
    return (F.col("row_no") == 0) | (_is_low_balance(floor) != was_low)


def _low_balance_streak_length(streak_start: Column, floor: int) -> Column:
    return F.when(_is_low_balance(floor), F.col("row_no") - streak_start + 1).otherwise(
        0
    )


def _offset_to_distress(streak: Column, rules: DistressRules) -> Column:
    """Return the offset of a span's first distressed row, or null if it has none."""
    offset = F.greatest(
        F.lit(0),
        rules.duration_rows - streak,
        rules.min_seniority_days - _seniority_days(),
    ).cast("int")
    has_min_transactions = F.col("n_transactions") >= rules.min_transactions
    return F.when(
        (streak > 0) & has_min_transactions & (offset < F.col("n_rows")), offset
    )


def _derived_flag_columns(rules: DistressRules) -> dict[str, Column]:
    """Return the flag columns that can be derived from the other columns of the same span."""
    return {
        "days_since_account_creation": _seniority_days(),
        "low_balance_flag": _is_low_balance(rules.balance_floor),
        "distress_step": _offset_to_distress(F.col("low_balance_streak"), rules),
    }


def _advance_flags(spans: DataFrame) -> DataFrame:
    """Update seniority and streak length for spans that have been advanced by ``step`` rows."""
    streak = F.when(
        F.col("low_balance_flag"), F.col("low_balance_streak") + F.col("step")
    )
    return spans.withColumns(
        {
            "days_since_account_creation": _seniority_days(),
            "low_balance_streak": streak.otherwise(0),
        }
    ).drop("step")


def first_distress_aggregates() -> list[Column]:
    """Return span aggregates for the date, balance and streak length of the first distressed row."""
    step = F.col("distress_step")
    distress_row_no = F.col("row_no") + step
    return [
        F.min(F.date_add("balance_date", step)).alias("distress_date"),
        F.min_by("end_of_day_balance", distress_row_no).alias("distress_balance"),
        F.min_by(F.col("low_balance_streak") + step, distress_row_no).alias(
            "distress_streak"
        ),
    ]


@dataclass(frozen=True)
class FlaggedHistory:
    """Spans annotated with the usage, seniority and streak length of their first row.

    ``streak_no`` and ``episode_no`` are 1-based sequence numbers of an account's streaks and
    low-balance streaks. ``distress_step`` is the offset of the span's first distressed row.
    """

    spans: DataFrame
    scan: OrderedScan
    rules: DistressRules

    def staged(self) -> FlaggedHistory:
        """Materialize the history so it can be reused without recomputation."""
        flow_columns = split_flow()
        flag_columns = _derived_flag_columns(self.rules)
        staged_spans = stage(
            self.spans.drop(*flow_columns, *flag_columns), compact=True
        )
        return replace(
            self, spans=staged_spans.withColumns(flow_columns | flag_columns)
        )

    def summarise_accounts(self) -> DataFrame:
        """Return each account's first date, streak count, primary status and first distress event."""
        last_seniority = F.col("days_since_account_creation") + F.col("n_rows") - 1
        became_primary = is_primary(F.col("n_transactions"), last_seniority, self.rules)
        return self.spans.groupBy("account_id").agg(
            F.min("balance_date").alias("first_date"),
            F.max("streak_no").alias("n_streaks"),
            F.bool_or(became_primary).alias("is_primary"),
            *first_distress_aggregates(),
        )

    @cached_property
    def account_summary(self) -> DataFrame:
        """The materialized result of :meth:`summarise_accounts`."""
        return stage(self.summarise_accounts())

    def within(self, windows: DataFrame, are_stored: bool = False) -> DataFrame:
        """Join spans to ``windows`` by account and clip them to the range ``t0`` to ``t1``.

        Other columns of ``windows`` are passed through. Set ``are_stored`` if the windows are
        materialized: they are then counted, and broadcast if small enough.
        """
        join = self.scan.look_up if are_stored else self.scan.join
        spans = clip(join(self.spans, windows), F.col("t0"), F.col("t1"))
        return _advance_flags(spans).drop("t0", "t1", "distress_step")

    def rows(
        self, windows: DataFrame | None = None, number_streaks: bool = True
    ) -> DataFrame:
        """Expand spans to flagged rows, optionally only those :meth:`within` the given windows.

        ``streak_id`` numbers streaks across all accounts, which requires an extra pass. Set
        ``number_streaks=False`` to omit it.
        """
        spans = self.spans if windows is None else self.within(windows)
        if number_streaks:
            if fits_broadcast(self.account_summary):
                spans = spans.join(F.broadcast(self._streak_offsets()), "account_id")
            else:
                spans = self.scan.join(spans, self._streak_offsets())
            spans = spans.withColumn(
                "streak_id", F.col("earlier_streaks") + F.col("streak_no")
            )
        seniority = F.col("days_since_account_creation")
        primary_flag = is_primary(F.col("n_transactions"), seniority, self.rules)
        target = is_distressed(primary_flag, F.col("low_balance_streak"), self.rules)
        rows = _advance_flags(expand_spans(spans)).withColumns(
            {"is_primary": primary_flag, "target": target}
        )
        flag_columns = [
            name for name in FLAG_COLUMNS if number_streaks or name != "streak_id"
        ]
        passthrough_columns = (
            [] if windows is None else windows.drop("account_id", "t0", "t1").columns
        )
        return rows.select(*BALANCE_COLUMNS, *flag_columns, *passthrough_columns)

    def _streak_offsets(self) -> DataFrame:
        counts = self.account_summary.select("account_id", "n_streaks")
        running_totals = add_running_aggregates(
            counts, [], ["account_id"], sums={"so_far": F.col("n_streaks")}
        )
        offset = F.col("so_far") - F.col("n_streaks")
        return running_totals.select("account_id", offset.alias("earlier_streaks"))


def flag_distress(
    history: BalanceHistory,
    rules: DistressRules = DistressRules(),
    prior_nonzero_bookings: Column | int = 0,
    prior_streak_length: Column | int = 0,
) -> FlaggedHistory:
    """Add usage, streak and distress columns to a history without an extra shuffle or sort.

    To continue an earlier history, pass the number of non-zero bookings and the low-balance streak
    length accumulated before this history's first row.
    """
    floor = rules.balance_floor
    is_streak_start = _is_streak_start(floor)
    streak_start = F.col("streak_start")
    streak_start = F.when(streak_start == 0, -prior_streak_length).otherwise(
        streak_start
    )
    spans = history.scan.accumulate(
        history.spans,
        sums={
            "n_moving": _nonzero_flow_flag(),
            "streak_no": is_streak_start.cast("int"),
            "episode_no": (is_streak_start & _is_low_balance(floor)).cast("int"),
        },
        maxima={"streak_start": F.when(is_streak_start, F.col("row_no"))},
    ).withColumns(
        {
            "n_transactions": usage_transaction_count(
                F.col("n_moving") + prior_nonzero_bookings
            ),
            "low_balance_streak": _low_balance_streak_length(streak_start, floor),
        }
    )
    spans = spans.drop("n_moving", "streak_start", "booking_date", "booking_id")
    return FlaggedHistory(
        spans.withColumns(_derived_flag_columns(rules)), history.scan, rules
    )


def find_low_balance_episodes(history: FlaggedHistory) -> DataFrame:
    """Return one row per contiguous period in which an account's balance was below the floor."""
    # The span in which the balance recovers still has the episode_no of the episode it ends.
    is_low = F.col("low_balance_flag")
    last_date = F.date_add("balance_date", F.col("n_rows") - 1)
    return (
        history.spans.where(F.col("episode_no") > 0)
        .groupBy("account_id", "episode_no")
        .agg(
            F.min("balance_date").alias("start_date"),
            F.max(F.when(is_low, last_date)).alias("end_date"),
            F.sum(F.when(is_low, F.col("n_rows"))).alias("n_rows"),
            F.min("end_of_day_balance").alias("lowest_balance"),
            (F.count("distress_step") > 0).alias("reached_target"),
            F.bool_and(is_low).alias("is_open"),
        )
    )


def run_stress_test(
    history: BalanceHistory,
    floors: Sequence[int],
    durations: Sequence[int],
    rules: DistressRules = DistressRules(),
) -> DataFrame:
    """Count distressed accounts and rows for every combination of floor and duration in one pass."""
    start_columns = {
        floor: f"streak_start_{index}" for index, floor in enumerate(floors)
    }
    spans = history.scan.accumulate(
        history.spans,
        sums={"n_moving": _nonzero_flow_flag()},
        maxima={
            start_columns[floor]: F.when(_is_streak_start(floor), F.col("row_no"))
            for floor in start_columns
        },
    ).withColumn("n_transactions", usage_transaction_count(F.col("n_moving")))

    became_primary = is_primary(
        F.col("n_transactions"), _seniority_days() + F.col("n_rows") - 1, rules
    )
    account_aggregates = [F.bool_or(became_primary).alias("is_primary")]
    scenarios = []
    for index, (floor, duration) in enumerate(product(floors, durations)):
        streak = _low_balance_streak_length(F.col(start_columns[floor]), floor)
        step = _offset_to_distress(streak, replace(rules, duration_rows=duration))
        n_rows_column = f"n_rows_{index}"
        first_date_column = f"first_date_{index}"
        account_aggregates += [
            F.sum(F.col("n_rows") - step).alias(n_rows_column),
            F.min(F.date_add("balance_date", step)).alias(first_date_column),
        ]
        scenarios.append(
            F.struct(
                F.lit(floor).alias("balance_floor"),
                F.lit(duration).alias("duration_rows"),
                F.count_if("is_primary").alias("n_primary"),
                F.count(n_rows_column).alias("n_distressed"),
                F.coalesce(F.sum(n_rows_column), F.lit(0)).alias("n_target_rows"),
                F.min(first_date_column).alias("first_distress_date"),
            )
        )
    account_stats = spans.groupBy("account_id").agg(*account_aggregates)
    return account_stats.agg(F.array(*scenarios).alias("scenarios")).select(
        F.inline("scenarios")
    )


def compute_account_states(
    bookings: DataFrame, rules: DistressRules = DistressRules()
) -> DataFrame:
    """Compute each account's current balance and status. Supports streaming DataFrames.

    ``bookings`` must be deduplicated and include ``account_creation_date``.
    """
    valid_bookings = bookings.where(
        F.col("booking_date") >= F.col("account_creation_date")
    )
    account_totals = valid_bookings.groupBy("account_id", "account_creation_date").agg(
        F.sum("flow").cast(MONEY_TYPE).alias("current_balance"),
        F.max("booking_date").alias("last_booking_date"),
        F.count_if(F.col("flow") != 0).alias("n_moving_bookings"),
    )
    n_transactions = usage_transaction_count(F.col("n_moving_bookings"))
    seniority = F.datediff("last_booking_date", "account_creation_date")
    return account_totals.withColumns(
        {
            "n_transactions": n_transactions,
            "is_primary": is_primary(n_transactions, seniority, rules),
            "low_balance_flag": F.col("current_balance") < rules.balance_floor,
        }
    )
