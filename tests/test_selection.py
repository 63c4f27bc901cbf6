"""Test ratio features and statistical filters against pandas and least-squares references."""

from __future__ import annotations

from itertools import islice, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lowtide.functions.feature_names import ARCHIVE_FEATURES, build_feature_grid
from lowtide.operators import ratios, selection
from lowtide.operators.column_statistics import (
    build_feature_index,
    pairwise_correlations,
)
from lowtide.plans.definitions import definition
from lowtide.plans.features import jobs
from lowtide.sources.workspace import Layer
from tests.helpers import make_feature_matrix, run_sql


def compute_vif(pdf: pd.DataFrame) -> pd.Series:
    """Compute each column's VIF by regressing it on the others; NaN if the residual is near zero."""
    pdf = pdf.fillna(-1)
    pdf = pdf / np.sqrt((pdf**2).sum()).replace(0, 1)
    vifs = {}
    for name, column in pdf.items():
        predictors = pdf.drop(columns=name).to_numpy()
        residual = (
            column - predictors @ np.linalg.lstsq(predictors, column, rcond=1e-12)[0]
        )
        vifs[name] = 1 / (residual @ residual) if residual @ residual > 1e-9 else np.nan
    return pd.Series(vifs, dtype=float)


def apply_reference_filters(pdf: pd.DataFrame) -> dict[str, str]:
    filters = {
        "missing_rate": lambda features: features.isna().mean() < 0.1,
        "cov": lambda features: features.std() / features.mean().replace(0, np.nan)
        > 0.8,
        "kurtosis": lambda features: features.kurt() < 3,
        "pearson": lambda features: ~np.triu(features.corr().abs() > 0.7, 1).any(
            axis=0
        ),
        "vif": lambda features: compute_vif(features) < 8,
    }
    dropped_by = {}
    for filter_name, filter_fn in filters.items():
        keep_mask = np.asarray(filter_fn(pdf), bool)
        dropped_by |= dict.fromkeys(pdf.columns[~keep_mask], filter_name)
        pdf = pdf.loc[:, keep_mask]
    return dropped_by


def load_archive_features(source: str) -> pd.DataFrame:
    archive_pdf = (
        run_sql(source, "FROM feature_archive").to_pandas().set_index("account_id")
    )
    return archive_pdf[list(ARCHIVE_FEATURES)].replace([np.inf, -np.inf], np.nan)


@pytest.fixture
def tangled() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(300, 4)), columns=["a", "b", "c", "d"])
    pdf["sum"] = pdf.a + 1000 * pdf.b
    pdf["zero"] = 0.0
    pdf["near c"] = pdf.c + rng.normal(0, 0.1, 300)
    pdf["huge.gaps"] = (rng.normal(size=300) * 1e18) * np.where(pdf.d > 1, np.nan, 1)
    return pdf


def test_vif_across_many_partitions_matches_reference(spark, tangled):
    matrix = make_feature_matrix(spark, tangled).transform(
        lambda df: df.repartition(35)
    )
    actual = selection.by_vif(matrix, 8).toPandas().set_index("feature_name")
    np.testing.assert_allclose(actual.vif, compute_vif(tangled), rtol=1e-8)
    assert list(actual.index[actual.kept]) == ["d", "huge.gaps"]


def test_stepwise_vif_drops_one_feature_per_collinear_group(spark, tangled):
    actual = selection.filter_by_stepwise_vif(
        make_feature_matrix(spark, tangled), 8
    ).toPandas()
    dropped_pdf = actual[~actual.kept].sort_values("dropped_in_round")
    max_vif_feature = compute_vif(tangled.drop(columns=["zero", "sum"])).idxmax()
    assert list(dropped_pdf.feature_name) == ["zero", "sum", max_vif_feature]
    np.testing.assert_allclose(
        actual[actual.kept].vif,
        compute_vif(tangled.drop(columns=dropped_pdf.feature_name)),
        rtol=1e-8,
    )


def test_archive_vif_matches_reference(spark, source, odd_source):
    for source_dir in (source, odd_source):
        actual = jobs.select_by_vif(spark, source_dir).toPandas()
        np.testing.assert_allclose(
            actual.vif, compute_vif(load_archive_features(source_dir)), rtol=1e-7
        )


def test_correlation_is_stable_for_near_constant_pairwise_complete_rows(spark):
    offsets = np.array([1.0, 2, 4, 3])
    pdf = pd.DataFrame({"x": np.r_[1e9 + offsets, np.zeros(20)]}).assign(
        y=pd.Series(offsets**2)
    )
    (pair,) = pairwise_correlations(make_feature_matrix(spark, pdf)).collect()
    assert pair.n_rows == 4
    assert pair.correlation == pytest.approx(np.corrcoef(offsets, offsets**2)[0, 1])


def test_statistical_selection_matches_reference_filters(spark, source, workspace):
    actual = jobs.statistical_selection(spark, source, workspace).collect()
    expected = apply_reference_filters(load_archive_features(source))
    assert {
        name: filter_name
        for name, filter_name, is_selected in actual
        if not is_selected
    } == expected
    selected_features = [name for name in ARCHIVE_FEATURES if name not in expected]
    stored_df = workspace.table(Layer.FEATURES, "selected_features").read()
    assert stored_df.columns == ["account_id", *selected_features]


def test_apply_filters_supports_custom_filter(spark, tangled):
    def filter_by_name_length(matrix):
        return build_feature_index(matrix).withColumn(
            "kept", F.length("feature_name") < 4
        )

    filters = {
        "name": filter_by_name_length,
        "vif": lambda matrix: selection.filter_by_stepwise_vif(matrix, 8),
    }
    selected, dropped_by = selection.apply_filters(
        make_feature_matrix(spark, tangled), filters
    )
    assert selected.names == ("a", "b", "c", "d")
    assert (dropped_by["zero"], dropped_by["sum"]) == ("name", "vif")


def test_training_features_match_reference_end_to_end(spark, source, workspace):
    grid_pdf = run_sql(source, definition("rolling_feature_grid")).to_pandas()
    pdf = grid_pdf.pivot(index="account_id", columns="feature_name", values="value")
    pdf = pdf[[feature.name for feature in build_feature_grid()]]
    pdf = pdf.mask(pdf.abs() < 1e-9, 0.0)
    ranked_features = pdf.kurt().round(6).sort_values(kind="stable").index
    pairs = islice(permutations(ranked_features, 2), 1000)
    ratios_pdf = pd.DataFrame(
        {f"{a}_ratio_{b}": pdf[a] / (pdf[b] + 2.0**-52) for a, b in pairs}
    )
    pdf = pdf.join(ratios_pdf)
    expected = pdf.drop(columns=list(apply_reference_filters(pdf))).fillna(-1)

    actual = jobs.training_features(spark, source, workspace).toPandas()
    actual = actual.pivot(index="account_id", columns="feature_name", values="value")
    profile = workspace.table(Layer.FEATURES, "training_features").profile()
    assert (
        profile.column_names == ["account_id", *expected] and len(expected.columns) > 5
    )
    np.testing.assert_allclose(actual[expected.columns], expected, rtol=1e-7, atol=1e-6)


def test_training_features_are_empty_for_empty_input(spark, empty_source):
    assert jobs.training_features(spark, empty_source).collect() == []


def test_random_pairs_are_sampled_from_all_pairs_without_replacement():
    assert sorted(ratios.sample_random_pairs("abcd", 12)) == ratios.list_all_pairs(
        "abcd"
    )
    assert ratios.sample_random_pairs(
        "abcdefg", 5, seed=1
    ) != ratios.sample_random_pairs("abcdefg", 5, seed=2)


def test_random_ratios_equal_numerator_over_denominator(spark, odd_source):
    archive_pdf = load_archive_features(odd_source)
    actual = jobs.ratio_features_random(spark, odd_source)
    pairs = (
        actual.toPandas().set_index("account_id").groupby(["numerator", "denominator"])
    )
    assert len(pairs) == 50
    for (numerator, denominator), group in pairs:
        expected = archive_pdf[numerator] / (archive_pdf[denominator] + 2.0**-52)
        np.testing.assert_allclose(
            group.value[archive_pdf.index], expected.where(np.isfinite)
        )
