"""Test rolling features against a reference that computes each window independently."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from lowtide.functions.feature_names import (
    STATISTICS,
    RollingFeature,
    build_feature_grid,
    parse_feature_name,
)
from lowtide.functions.window_math import SlidingWindows
from lowtide.operators import rolling
from lowtide.plans.features import jobs
from lowtide.session import SMALL_GROUP_ROWS_SETTING
from lowtide.sources.scratch import create_local_frame
from tests import helpers

BALANCE_COLUMN = "end_of_day_balance"
FEATURES = build_feature_grid([BALANCE_COLUMN], windows=(1, 2, 3, 4, 10, 37, 260))


def _generate_histories() -> dict[int, tuple[int, np.ndarray]]:
    """Return the first ``row_no`` and the balances in cents for each account."""
    rng = np.random.default_rng(3)
    return {
        1: (0, rng.integers(-(10**6), 10**6, 1500).cumsum()),
        2: (0, np.array([1234])),
        3: (0, np.full(700, 10)),
        4: (250, rng.integers(0, 3, 40) * 999),
        5: (0, 10**11 + rng.integers(0, 10**5, 60)),
        6: (0, rng.integers(0, 10**4, 260)),
        7: (9, rng.integers(0, 10**4, 11)),
    }


HISTORIES = _generate_histories()


@pytest.fixture
def history(spark):
    rows = [
        (account_id, row_no, Decimal(int(amount)) / 100)
        for account_id, (first_row_no, cents) in HISTORIES.items()
        for row_no, amount in enumerate(cents, first_row_no)
    ]
    return create_local_frame(
        spark,
        rows[::-1],
        f"account_id long, row_no long, {BALANCE_COLUMN} decimal(18,2)",
    )


def statistic(name: str, samples_pdf: pd.DataFrame) -> pd.Series:
    """Compute a row-wise statistic; where defined, constant rows get std/skew 0 and kurtosis -3."""
    values = getattr(samples_pdf, name)(axis=1)
    if name not in ("std", "skew", "kurt"):
        return values
    is_constant = samples_pdf.max(axis=1) - samples_pdf.min(axis=1) < 1e-12
    return values.mask(is_constant & values.notna(), -3.0 if name == "kurt" else 0.0)


def series(account_id: int, feature: RollingFeature) -> pd.Series:
    amounts = HISTORIES[account_id][1] / 100
    if len(amounts) < feature.window:
        return pd.Series([], dtype=float)
    windows_pdf = pd.DataFrame(sliding_window_view(amounts, feature.window).copy())
    return statistic(feature.statistic, windows_pdf).dropna()


def assert_features_match_reference(history_df) -> None:
    actual = dict(rolling.rolling_features(history_df, FEATURES).frame.collect())
    assert actual.keys() == HISTORIES.keys()
    for account_id, values in actual.items():
        expected = [
            statistic(
                feature.aggregation, series(account_id, feature).to_frame().T
            ).iloc[0]
            for feature in FEATURES
        ]
        np.testing.assert_allclose(
            np.array(values, float), expected, rtol=1e-9, atol=1e-6
        )


def test_single_block_accounts_match_reference(history):
    assert_features_match_reference(history)


def test_multi_block_accounts_match_reference(history, small_groups):
    assert_features_match_reference(history)


def test_approximate_medians_are_within_one_percent_rank_error(history):
    features = build_feature_grid([BALANCE_COLUMN], (10, 600), ["mean"], ["median"])
    actual = rolling.approximate_medians(history, features, block_rows=200).collect()
    assert len(actual) == len(features) * len(HISTORIES)
    for account_id, name, n_windows, value in actual:
        means = series(account_id, *parse_feature_name(name))
        assert n_windows == len(means) and (value is None) == means.empty
        if n_windows:
            assert (means < value - 1e-6).mean() <= 0.51 and (
                means > value + 1e-6
            ).mean() <= 0.51


def test_approximate_medians_are_independent_of_small_group_threshold(
    spark, odd_source
):
    baseline = jobs.approx_median_features(spark, odd_source).toArrow()
    with helpers.settings(spark, {SMALL_GROUP_ROWS_SETTING: "300"}):
        helpers.assert_same_rows(
            jobs.approx_median_features(spark, odd_source), baseline
        )
    assert baseline.num_rows == 24 * len(baseline["account_id"].unique())


@given(st.lists(st.integers(-(10**6), 10**6), min_size=4, max_size=40), st.data())
@settings(deadline=None, database=None, derandomize=True)
def test_merged_window_statistics_match_direct_computation(cents, data):
    amounts = np.array(cents) / 100
    sliding_windows = SlidingWindows(amounts, decimals=2)
    for n in data.draw(st.lists(st.integers(4, len(cents)), max_size=3)):
        windows_pdf = pd.DataFrame(sliding_window_view(amounts, n).copy())
        for name in STATISTICS:
            np.testing.assert_allclose(
                sliding_windows.statistic(name, n),
                statistic(name, windows_pdf),
                atol=1e-7,
            )


def test_grid_feature_names_round_trip():
    grid = build_feature_grid()
    assert len({feature.name for feature in grid}) == 1344
    assert all(parse_feature_name(feature.name) == (feature,) for feature in grid)


def test_rejects_malformed_feature_name(history):
    with pytest.raises(ValueError, match="malformed"):
        rolling.compute_named_features(
            history, ["f_f_salary__rolling_mean_10_days_max"]
        )


def test_model_drivers_logs_skipped_names_and_saves_driver_list(
    spark, odd_source, workspace, caplog
):
    jobs.model_drivers(spark, odd_source, workspace)
    assert "rolling_std_010_days" in caplog.text
    assert len(workspace.read_document("latest_drivers")) == 12


@pytest.mark.parametrize("n", [1, 9, 10])
@pytest.mark.parametrize(
    "values", [np.arange(60.0) // 4, np.tile([0, 0, 7.0, 0, 0, -3.0], 10)]
)
def test_medians_of_monotonic_and_sparse_series_skip_sorting(values, n, monkeypatch):
    monkeypatch.delattr("lowtide.functions.window_math._row_medians")
    expected = np.median(sliding_window_view(values, n), axis=1)
    np.testing.assert_array_equal(
        SlidingWindows(values).statistic("median", n), expected
    )
