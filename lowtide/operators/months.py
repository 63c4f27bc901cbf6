"""Month-end account snapshots, with their features and next-month distress labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.operators.balance import clip
from lowtide.operators.distress import FlaggedHistory, is_primary
from lowtide.operators.matrix import FeatureMatrix
from lowtide.operators.rolling import compute_named_features, compute_period_features
from lowtide.session import fits_broadcast, get_small_group_rows
from lowtide.sources.scratch import stage


def get_month_end_states(history: FlaggedHistory) -> DataFrame:
    """Return each account's closing state for every month whose last day is in the history.

    ``distress_next_month`` is null if the history does not also cover the end of the next month.
    """
    month_end = F.col("month_end")
    span_end = _span_end_date()
    # Distress lasts until the end of a span, so only its last row in each month needs checking.
    in_distress = F.coalesce(
        F.date_add("balance_date", "distress_step") <= month_end, F.lit(False)
    )
    seniority_days = F.datediff(month_end, "account_creation_date")
    closing_columns = {
        "closing_balance": F.col("end_of_day_balance"),
        "is_primary": is_primary(
            F.col("n_transactions"), seniority_days, history.rules
        ),
        "in_distress": in_distress,
    }
    monthly_states = (
        history.spans.withColumn(
            "month_end", _explode_month_ends(F.col("balance_date"), span_end)
        )
        .groupBy("account_id", "month_end")
        .agg(
            *[
                F.max_by(value, "row_no").alias(name)
                for name, value in closing_columns.items()
            ],
            F.bool_or(in_distress).alias("any_distress"),
            F.max(span_end).alias("last_day"),
        )
        .where(F.col("last_day") >= month_end)
    )
    distress_next_month = F.lead("any_distress").over(
        Window.partitionBy("account_id").orderBy(month_end)
    )
    return monthly_states.select(
        "account_id",
        "month_end",
        *closing_columns,
        distress_next_month.alias("distress_next_month"),
    )


def compute_month_end_features(
    history: FlaggedHistory, states: DataFrame, names: Sequence[str]
) -> FeatureMatrix:
    """Compute the named features for each state over the ``history_days`` up to its ``month_end``.

    For nearly all accounts, rolling features are computed once for all months. Only accounts with
    too many rows for a single task are split by month first.
    """
    history_days = history.rules.history_days
    month_end = F.col("month_end")
    states, row_limit = stage(states), get_small_group_rows(states.sparkSession)
    crosses_limit = (F.col("row_no") <= row_limit) & (
        F.col("row_no") + F.col("n_rows") > row_limit
    )
    large_accounts = stage(history.spans.where(crosses_limit).select("account_id"))

    def split_by_account_size(df: DataFrame) -> list[DataFrame]:
        return [
            df.join(F.broadcast(large_accounts), "account_id", how)
            for how in ("anti", "semi")
        ]

    (small_spans, large_spans), (small_states, large_states) = map(
        split_by_account_size, (history.spans, states)
    )
    bounds = {"first_day": F.date_sub(month_end, history_days), "last_day": month_end}
    matrix = compute_period_features(
        small_spans, small_states.withColumns(bounds), names
    )
    features = matrix.frame.drop(*bounds)
    if not large_accounts.isEmpty():
        large_history = replace(history, spans=large_spans)
        features = features.unionByName(
            _compute_features_per_state(large_history, large_states, names).frame
        )
    return FeatureMatrix(features, matrix.names)


def _compute_features_per_state(
    history: FlaggedHistory, states: DataFrame, names: Sequence[str]
) -> FeatureMatrix:
    """Compute rolling features, treating each state as a separate account.

    This keeps every rolling window within the state's own lookback period.
    """
    history_days = history.rules.history_days
    month_end = F.col("month_end")
    states = stage(states.withColumn("state_no", F.monotonically_increasing_id()))
    state_keys = states.select("account_id", "month_end", "state_no")
    affected_month_ends = _explode_month_ends(
        F.col("balance_date"), F.date_add(_span_end_date(), history_days)
    )
    spans = history.spans.withColumn("month_end", affected_month_ends)
    if fits_broadcast(state_keys):
        spans = spans.join(F.broadcast(state_keys), ["account_id", "month_end"])
    else:
        spans = history.scan.join(spans, state_keys, ["month_end"])
    clipped_spans = clip(spans, F.date_sub(month_end, history_days), month_end)
    matrix = compute_named_features(
        clipped_spans.withColumn("account_id", F.col("state_no")), names
    )
    features = matrix.frame.withColumnRenamed("account_id", "state_no")
    return FeatureMatrix(
        states.join(features, "state_no").drop("state_no"), matrix.names
    )


def _span_end_date() -> Column:
    return F.date_add("balance_date", F.col("n_rows") - 1)


def _explode_month_ends(first_day: Column, last_day: Column) -> Column:
    months = F.sequence(
        F.trunc(first_day, "month"), last_day, F.expr("INTERVAL 1 MONTH")
    )
    return F.explode(F.transform(months, lambda month: F.last_day(month)))
