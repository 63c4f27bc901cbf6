"""Monitor a deployed model for feature drift and performance degradation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.operators.distress import FlaggedHistory
from lowtide.operators.matrix import FeatureMatrix
from lowtide.operators.metrics import SCORE_COLUMN, roc_auc, compute_roc_points
from lowtide.operators.scans import add_running_aggregates
from lowtide.sources.scratch import stage

SECONDS_PER_DAY = 86_400

# Additive smoothing applied to every bin count, so the logarithm is defined for empty bins.
PSI_PSEUDOCOUNT = 0.5


def compute_psi(
    baseline: FeatureMatrix, observed: FeatureMatrix, group_col: str, n_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and group of ``observed``.

    The result has ``n_instances``, ``n_missing`` and ``psi``. Bins are right-closed, with exact
    quantiles of the baseline as edges. Missing values get a separate bin. A PSI below 0.1 is
    usually interpreted as no drift.
    """
    # The broadcast has one row per feature, regardless of the number of accounts.
    edges = F.broadcast(stage(_compute_bin_edges(baseline, n_bins)))

    def compute_histograms(
        matrix: FeatureMatrix, output_col: str, *keys: str
    ) -> DataFrame:
        value = F.col("value")
        n_edges_below = F.zeroifnull(
            F.array_size(F.filter("edges", lambda edge: edge < value))
        )
        counts = [F.count_if(F.col("bin") == bin_no) for bin_no in range(n_bins + 1)]
        return (
            matrix.to_long()
            .join(edges, "position", "left")
            .withColumn("bin", F.when(value.isNull(), n_bins).otherwise(n_edges_below))
            .groupBy(*keys, "position")
            .agg(F.array(*counts).alias(output_col))
        )

    baseline_histograms = F.broadcast(compute_histograms(baseline, "expected"))
    joined = compute_histograms(observed, "found", group_col).join(
        baseline_histograms, "position", "left"
    )
    baseline_counts, observed_counts = (
        [F.zeroifnull(F.col(name)[bin_no]) for bin_no in range(n_bins + 1)]
        for name in ("expected", "found")
    )
    psi = sum(
        (actual - expected) * F.log(actual / expected)
        for expected, actual in zip(
            _smoothed_proportions(baseline_counts),
            _smoothed_proportions(observed_counts),
        )
    )
    return joined.select(
        group_col,
        observed.name_at(F.col("position")).alias("feature_name"),
        sum(observed_counts).alias("n_instances"),
        observed_counts[-1].alias("n_missing"),
        psi.alias("psi"),
    )


def backtest(
    predictions: DataFrame, history: FlaggedHistory, horizon_days: int, auc_goal: float
) -> DataFrame:
    """Measure per batch how well each account's latest score predicted distress within the horizon.

    An account is evaluated only if it was primary and not in distress at the end of the scoring
    day (UTC), and its history covers the whole horizon.
    """
    latest_score_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("latest.written_at") / SECONDS_PER_DAY)
    )
    latest_scores = stage(
        predictions.where(F.col(SCORE_COLUMN).between(0, 1))
        .groupBy("batch_name", "account_id")
        .agg(F.max(F.struct("written_at", "line_id", SCORE_COLUMN)).alias("latest"))
        .select(
            "batch_name",
            "account_id",
            f"latest.{SCORE_COLUMN}",
            latest_score_date.alias("scoring_day"),
        )
    )
    scoring_day = F.col("scoring_day")
    horizon_end = F.date_add("scoring_day", horizon_days)
    scoring_day_row_no = F.when(F.col("balance_date") == scoring_day, F.col("row_no"))
    was_eligible = F.max_by(F.col("is_primary") & ~F.col("target"), scoring_day_row_no)
    labelled_scores = stage(
        history.rows(
            latest_scores.withColumns({"t0": scoring_day, "t1": horizon_end}),
            number_streaks=False,
        )
        .groupBy(*latest_scores.columns)
        .agg(
            (was_eligible & (F.max("balance_date") == horizon_end)).alias("is_judged"),
            F.bool_or(F.col("target") & (F.col("balance_date") > scoring_day)).alias(
                "target"
            ),
        )
        .where("is_judged")
    )
    outcomes = labelled_scores.groupBy("batch_name").agg(
        F.count("*").alias("n_judged"),
        F.count_if("target").alias("n_distressed"),
        F.avg(SCORE_COLUMN).alias("mean_probability"),
    )
    return (
        latest_scores.groupBy("batch_name")
        .agg(F.count("*").alias("n_scored"))
        .join(outcomes, "batch_name", "left")
        .join(
            roc_auc(
                compute_roc_points(labelled_scores, ["batch_name"]), ["batch_name"]
            ),
            "batch_name",
            "left",
        )
        .fillna(0, ["n_judged", "n_distressed"])
        .withColumn("meets_goal", F.col("roc_auc") >= auc_goal)
    )


def _compute_bin_edges(matrix: FeatureMatrix, n_bins: int) -> DataFrame:
    """Compute the inner quantile edges of each feature that has non-null values.

    Edge ``k`` is the smallest value whose cumulative frequency reaches ``k / n_bins``.
    """
    value_counts = (
        matrix.to_long().dropna(subset="value").groupBy("position", "value").count()
    )
    n = F.col("count")
    ranked = add_running_aggregates(
        stage(value_counts), ["position"], ["value"], sums={"rank": n}, totals={"n": n}
    )
    edges = [
        F.min(F.when(F.col("rank") * n_bins >= F.col("n") * edge_no, F.col("value")))
        for edge_no in range(1, n_bins)
    ]
    return ranked.groupBy("position").agg(F.array(*edges).alias("edges"))


def _smoothed_proportions(counts: list[Column]) -> list[Column]:
    total = sum(counts) + PSI_PSEUDOCOUNT * len(counts)
    return [(count + PSI_PSEUDOCOUNT) / total for count in counts]
