"""Unsupervised feature selection filters. Each returns one row per feature with a ``kept`` flag."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.config import SelectionLimits
from lowtide.functions.feature_names import (
    RollingFeature,
    build_feature_grid,
    format_ratio_name,
)
from lowtide.operators.column_statistics import (
    column_statistics,
    build_feature_index,
    pairwise_correlations,
    compute_r_factor,
    compute_vif,
)
from lowtide.operators.matrix import FeatureMatrix
from lowtide.operators.ratios import select_low_kurtosis_pairs
from lowtide.operators.rolling import rolling_features
from lowtide.sources.scratch import collect_to_local_frame, create_local_frame

# Relative tolerance within which two variance inflation factors (VIFs) count as tied.
_VIF_TIE_TOLERANCE = 1e-9

# A filter returns ``feature_name`` and ``kept`` for every feature in a matrix.
Filter = Callable[[FeatureMatrix], DataFrame]


class SelectionResult(NamedTuple):
    """The selected features, and a mapping from each dropped feature to the filter that dropped it."""

    survivors: FeatureMatrix
    dropped_by: dict[str, str]


def _kept_flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).alias("kept")


def filter_by_missing_rate(stats_df: DataFrame, limit: float) -> DataFrame:
    """Keep features whose missing rate across accounts is below ``limit``."""
    missing_rate = F.try_divide("n_missing", F.col("n_missing") + F.col("n_values"))
    return stats_df.select(
        "feature_name",
        "n_missing",
        missing_rate.alias("missing_rate"),
        _kept_flag(missing_rate < limit),
    )


def filter_by_variation(stats_df: DataFrame, limit: float) -> DataFrame:
    """Keep features whose signed coefficient of variation exceeds ``limit``."""
    variation = F.try_divide("std_value", "mean_value")
    return stats_df.select(
        "feature_name",
        "mean_value",
        "std_value",
        variation.alias("variation"),
        _kept_flag(variation > limit),
    )


def filter_by_kurtosis(stats_df: DataFrame, limit: float) -> DataFrame:
    """Keep features whose excess kurtosis is below ``limit``."""
    return stats_df.select(
        "feature_name",
        "n_values",
        "excess_kurtosis",
        _kept_flag(F.col("excess_kurtosis") < limit),
    )


def by_correlation(matrix: FeatureMatrix, limit: float) -> DataFrame:
    """Drop features highly correlated with an earlier feature, even if that one is also dropped."""
    abs_correlation = F.abs("correlation")
    conflicts_df = (
        pairwise_correlations(matrix)
        .groupBy(F.col("b").alias("position"))
        .agg(
            F.max(abs_correlation).alias("max_abs_correlation"),
            F.count_if(abs_correlation > limit).cast("int").alias("n_conflicts"),
        )
    )
    # Safe to broadcast: at most one row per feature, regardless of the number of accounts.
    joined_df = build_feature_index(matrix).join(
        F.broadcast(conflicts_df), "position", "left"
    )
    return joined_df.fillna(0, ["n_conflicts"]).select(
        "feature_name",
        "max_abs_correlation",
        "n_conflicts",
        _kept_flag(F.col("n_conflicts") == 0),
    )


def by_vif(matrix: FeatureMatrix, limit: float) -> DataFrame:
    """Keep features whose VIF, computed after imputation, is below ``limit``."""
    vifs = compute_vif(compute_r_factor(matrix.imputed()))
    report_df = create_local_frame(
        matrix.frame.sparkSession,
        zip(matrix.names, vifs),
        "feature_name string, vif double",
    )
    return report_df.select("*", _kept_flag(F.col("vif") < limit))


def filter_by_stepwise_vif(matrix: FeatureMatrix, limit: float) -> DataFrame:
    """Repeatedly drop the feature with the highest VIF until all VIFs are below ``limit``.

    This retains one feature from each collinear group. The data is read only once, because every
    iteration uses columns of the same triangular R factor.
    """
    r_factor = compute_r_factor(matrix.imputed())
    remaining = list(range(len(matrix.names)))
    report_rows = []
    while remaining:
        vifs = dict(zip(remaining, compute_vif(r_factor[:, remaining])))
        filled_vifs = {
            idx: float("inf") if vif is None else vif for idx, vif in vifs.items()
        }
        max_vif = max(filled_vifs.values())
        if max_vif < limit:
            report_rows += [
                (matrix.names[idx], None, vif, True) for idx, vif in vifs.items()
            ]
            break
        drop_idx = max(
            idx
            for idx in remaining
            if filled_vifs[idx] >= max_vif * (1 - _VIF_TIE_TOLERANCE)
        )
        report_rows.append(
            (matrix.names[drop_idx], len(report_rows) + 1, vifs[drop_idx], False)
        )
        remaining.remove(drop_idx)
    schema = "feature_name string, dropped_in_round int, vif double, kept boolean"
    return create_local_frame(matrix.frame.sparkSession, report_rows, schema)


def build_univariate_filters(
    stats_df: DataFrame, limits: SelectionLimits
) -> dict[str, Filter]:
    """Build the missing rate, variation and kurtosis filters from per-column statistics."""
    return {
        "missing_rate": lambda _: filter_by_missing_rate(
            stats_df, limits.max_missing_rate
        ),
        "cov": lambda _: filter_by_variation(stats_df, limits.min_variation),
        "kurtosis": lambda _: filter_by_kurtosis(stats_df, limits.max_kurtosis),
    }


def build_redundancy_filters(limits: SelectionLimits) -> dict[str, Filter]:
    """Build the correlation and VIF filters, whose cost is quadratic in the number of features."""
    return {
        "pearson": partial(by_correlation, limit=limits.max_correlation),
        "vif": partial(by_vif, limit=limits.max_vif),
    }


def apply_filters(
    matrix: FeatureMatrix, filters: Mapping[str, Filter]
) -> SelectionResult:
    """Apply filters in order, each to the features kept by the previous ones."""
    selected_names, dropped_by = list(matrix.names), {}
    for filter_name, filter_fn in filters.items():
        if selected_names:
            report_df = filter_fn(matrix.select(selected_names))
            is_kept = dict(report_df.select("feature_name", "kept").collect())
            dropped_by.update(
                {name: filter_name for name in selected_names if not is_kept[name]}
            )
            selected_names = [name for name in selected_names if is_kept[name]]
    return SelectionResult(matrix.select(selected_names), dropped_by)


def run_statistical_selection(
    matrix: FeatureMatrix, limits: SelectionLimits = SelectionLimits()
) -> SelectionResult:
    """Apply the cheap univariate filters, materialize the result, then apply the redundancy filters."""
    stats_df = collect_to_local_frame(column_statistics(matrix))
    univariate_result = apply_filters(
        matrix, build_univariate_filters(stats_df, limits)
    )
    redundancy_result = apply_filters(
        univariate_result.survivors.staged(), build_redundancy_filters(limits)
    )
    return SelectionResult(
        redundancy_result.survivors,
        univariate_result.dropped_by | redundancy_result.dropped_by,
    )


def engineer_features(
    history_df: DataFrame,
    grid: Sequence[RollingFeature] | None = None,
    n_ratios: int = 1000,
    limits: SelectionLimits = SelectionLimits(),
) -> FeatureMatrix:
    """Compute rolling and ratio features from the training history, then filter and impute them.

    Column statistics are computed once per feature, and only ratios that pass the univariate
    filters are materialized.
    """
    base_matrix = rolling_features(
        history_df, build_feature_grid() if grid is None else grid
    )
    stats_df = collect_to_local_frame(column_statistics(base_matrix))
    pairs = select_low_kurtosis_pairs(stats_df, n_ratios)
    stats_df = stats_df.unionByName(
        collect_to_local_frame(column_statistics(base_matrix.ratios(pairs)))
    )
    univariate_result = apply_filters(
        base_matrix.with_ratios(pairs), build_univariate_filters(stats_df, limits)
    )
    selected_pairs = [
        pair
        for pair in pairs
        if format_ratio_name(*pair) not in univariate_result.dropped_by
    ]
    candidates = (
        base_matrix.with_ratios(selected_pairs)
        .select(univariate_result.survivors.names)
        .staged()
    )
    return apply_filters(
        candidates, build_redundancy_filters(limits)
    ).survivors.imputed()
