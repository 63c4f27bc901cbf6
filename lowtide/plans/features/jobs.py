"""Jobs that compute features from balance histories and run feature selection."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.config import SEED, ColumnMapping, DistressRules, SelectionLimits
from lowtide.functions.arrays import constant_array
from lowtide.functions.feature_names import (
    ARCHIVE_FEATURES,
    SERVING_FEATURES,
    FeatureGrid,
    build_feature_grid,
    parse_feature_name,
)
from lowtide.operators import incidents, model_log, ratios, rolling, selection
from lowtide.operators.column_statistics import column_statistics, pairwise_correlations
from lowtide.operators.matrix import FeatureMatrix
from lowtide.plans.portfolio import Portfolio
from lowtide.sources.inputs import read_input
from lowtide.sources.scratch import create_local_frame, use_all_cores
from lowtide.sources.workspace import Layer, Workspace, publish

log = logging.getLogger(__name__)


def read_archive(
    spark: SparkSession, source: str, names: Sequence[str] = ARCHIVE_FEATURES
) -> FeatureMatrix:
    """Read the archived training matrix with its ``target``, loading only the named features."""
    archive_df = read_input(spark, source, "feature_archive")
    return FeatureMatrix.from_columns(archive_df, names, keep=("account_id", "target"))


def rolling_feature_grid(
    spark: SparkSession,
    source: str,
    rules: DistressRules = DistressRules(),
    mapping: ColumnMapping = ColumnMapping(),
    grid: FeatureGrid = FeatureGrid(),
) -> DataFrame:
    """Return each training account's rolling-window features (1,344 by default) in long format."""
    portfolio = Portfolio.load(
        spark, source, rules, reread_history=True, mapping=mapping
    )
    matrix = rolling.rolling_features(portfolio.training_spans, grid.features)
    return matrix.to_long().select("account_id", "feature_name", "value")


def training_features(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    rules: DistressRules = DistressRules(),
    mapping: ColumnMapping = ColumnMapping(),
    grid: FeatureGrid = FeatureGrid(),
    n_ratios: int = 1000,
    limits: SelectionLimits = SelectionLimits(),
) -> DataFrame:
    """Publish the rolling and ratio features that pass selection, and return them in long format."""
    portfolio = Portfolio.load(
        spark, source, rules, reread_history=True, mapping=mapping
    )
    selected_matrix = selection.engineer_features(
        portfolio.training_spans, grid.features, n_ratios, limits
    )
    published_df = publish(
        selected_matrix.to_columns(), workspace, Layer.FEATURES, "training_features"
    )
    long_df = FeatureMatrix.from_columns(published_df, selected_matrix.names).to_long()
    return long_df.select("account_id", "feature_name", "value")


def past_incident_features(
    spark: SparkSession,
    source: str,
    rules: DistressRules = DistressRules(),
    mapping: ColumnMapping = ColumnMapping(),
) -> DataFrame:
    """Compute low-balance history features over each training account's observation window."""
    portfolio = Portfolio.load(
        spark, source, rules, reread_history=True, mapping=mapping
    )
    return incidents.compute_past_incident_features(portfolio.training_spans, rules)


def approx_median_features(
    spark: SparkSession, source: str, mapping: ColumnMapping = ColumnMapping()
) -> DataFrame:
    """Approximate the medians of rolling means over full histories of any length in a single pass."""
    features = build_feature_grid(statistics=["mean"], aggregations=["median"])
    history = Portfolio.load(spark, source, mapping=mapping).history
    return rolling.approximate_medians(history.spans, features)


def parse_valid_drivers(driver_names: Sequence[str | None]) -> dict[str, int]:
    """Map each valid driver name to the 1-based position of its first occurrence."""
    invalid_names = [name for name in driver_names if not parse_feature_name(name)]
    if invalid_names:
        log.warning("skipping malformed driver names: %s", invalid_names)
    return {
        name: driver_names.index(name) + 1
        for name in driver_names
        if name not in invalid_names
    }


def model_drivers(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    mapping: ColumnMapping = ColumnMapping(),
) -> DataFrame:
    """Compute only the latest model's driver features, over each account's full history."""
    workspace = workspace or Workspace.new(spark)
    logged_drivers = model_log.latest_drivers(read_input(spark, source, "model_runs"))
    workspace.write_document("latest_drivers", logged_drivers)
    drivers = parse_valid_drivers(workspace.read_document("latest_drivers"))
    history = Portfolio.load(spark, source, mapping=mapping).flagged
    matrix = rolling.compute_named_features(history.spans, list(drivers))
    driver_numbers = constant_array(drivers.values(), "int")
    return matrix.to_long().select(
        "account_id",
        F.col("feature_name").alias("driver"),
        driver_numbers[F.col("position")].alias("driver_no"),
        "value",
    )


def labelled_driver_matrix(
    spark: SparkSession,
    source: str,
    rules: DistressRules = DistressRules(),
    mapping: ColumnMapping = ColumnMapping(),
) -> DataFrame:
    """Compute the latest model's drivers on the current training sample, imputed and labelled."""
    drivers = parse_valid_drivers(
        model_log.latest_drivers(read_input(spark, source, "model_runs"))
    )
    portfolio = Portfolio.load(
        spark, source, rules, reread_history=True, mapping=mapping
    )
    return portfolio.training_matrix(list(drivers)).imputed().frame


def ratio_features_kurtosis(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    n_ratios: int = 1000,
) -> DataFrame:
    """Compute ratios of the lowest-kurtosis archive features.

    The ratio names are written to the ``ratio_names`` document.
    """
    archive = read_archive(spark, source)
    pairs = ratios.select_low_kurtosis_pairs(column_statistics(archive), n_ratios)
    ratio_matrix = archive.transform(use_all_cores).ratios(pairs)
    (workspace or Workspace.new(spark)).write_document(
        "ratio_names", ratio_matrix.names
    )
    return ratio_matrix.frame.select("account_id", F.col("features").alias("ratios"))


def ratio_features_random(
    spark: SparkSession, source: str, n_ratios: int = 50, seed: int = SEED
) -> DataFrame:
    """Compute ratios for a seeded random sample of archive feature pairs."""
    pairs = ratios.sample_random_pairs(ARCHIVE_FEATURES, n_ratios, seed)
    position = F.col("position")
    ratios_df = read_archive(spark, source).long_ratios(pairs)
    return ratios_df.select(
        "account_id",
        (position + 1).alias("pair_no"),
        constant_array([pair[0] for pair in pairs], "string")[position].alias(
            "numerator"
        ),
        constant_array([pair[1] for pair in pairs], "string")[position].alias(
            "denominator"
        ),
        "value",
    )


def ratio_features_all_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Compute ratios for all pairs of the twelve serving features."""
    serving_matrix = read_archive(spark, source, SERVING_FEATURES)
    ratios_df = serving_matrix.long_ratios(ratios.list_all_pairs(SERVING_FEATURES))
    return ratios_df.select("account_id", "feature_name", "value")


def impute_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the archive with all missing feature values imputed."""
    return read_archive(spark, source).imputed().to_columns()


def select_by_missing_rate(
    spark: SparkSession, source: str, limit: float = SelectionLimits.max_missing_rate
) -> DataFrame:
    """Report which archive features have a missing rate below ``limit``."""
    return selection.filter_by_missing_rate(
        column_statistics(read_archive(spark, source)), limit
    )


def select_by_variation(
    spark: SparkSession, source: str, limit: float = SelectionLimits.min_variation
) -> DataFrame:
    """Report which archive features have a signed coefficient of variation above ``limit``."""
    return selection.filter_by_variation(
        column_statistics(read_archive(spark, source)), limit
    )


def select_by_kurtosis(
    spark: SparkSession, source: str, limit: float = SelectionLimits.max_kurtosis
) -> DataFrame:
    """Report which archive features have an excess kurtosis below ``limit``."""
    return selection.filter_by_kurtosis(
        column_statistics(read_archive(spark, source)), limit
    )


def feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of archive features over accounts that have both values."""
    archive = read_archive(spark, source)
    return pairwise_correlations(archive).select(
        archive.name_at(F.col("a")).alias("feature_a"),
        archive.name_at(F.col("b")).alias("feature_b"),
        "n_rows",
        "correlation",
    )


def select_by_correlation(
    spark: SparkSession, source: str, limit: float = SelectionLimits.max_correlation
) -> DataFrame:
    """Report which archive features are not highly correlated with an earlier feature."""
    return selection.by_correlation(read_archive(spark, source), limit)


def select_by_vif(
    spark: SparkSession, source: str, limit: float = SelectionLimits.max_vif
) -> DataFrame:
    """Report which archive features have a variance inflation factor (VIF) below ``limit``."""
    return selection.by_vif(read_archive(spark, source), limit)


def stepwise_vif_elimination(
    spark: SparkSession, source: str, limit: float = SelectionLimits.max_vif
) -> DataFrame:
    """Remove collinear archive features one at a time."""
    return selection.filter_by_stepwise_vif(read_archive(spark, source), limit)


def statistical_selection(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    limits: SelectionLimits = SelectionLimits(),
) -> DataFrame:
    """Publish the archive features that pass all five filters.

    Returns one row per feature, naming the filter that dropped it, if any.
    """
    archive = read_archive(spark, source)
    selected_matrix, dropped_by = selection.run_statistical_selection(archive, limits)
    publish(
        selected_matrix.to_columns().drop("target"),
        workspace,
        Layer.FEATURES,
        "selected_features",
    )
    report_rows = [
        (name, dropped_by.get(name), name not in dropped_by) for name in archive.names
    ]
    return create_local_frame(
        spark, report_rows, "feature_name string, dropped_by string, kept boolean"
    )
