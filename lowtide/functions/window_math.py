"""Vectorised sliding-window statistics, for use inside Spark tasks.

Spark evaluates a sliding frame by re-aggregating the whole frame for every row. This module
merges two shorter windows using the pairwise update formulas of Chan et al. (1979) and
Pébay (2008), which costs a few vector operations per window size and is numerically stable for
large balances with low variance.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

# Up to this size, sorting every window is faster than maintaining one sorted window.
_MAX_SORTED_WINDOW_SIZE = 256
_WINDOWS_PER_SORT = 1024

# Relative tolerance within which a series is treated as constant.
_ROUNDING_TOLERANCE = 1e-12

SUMMARY_FIELDS = ("n", "total", "m2", "m3", "low", "high", "median")


class _SingleRowWindows:
    """Statistics for windows of size 1, the base case for merging."""

    n = 1

    def __init__(self, values: np.ndarray):
        self.total = self.low = self.high = values
        self.m2 = self.m3 = self.m4 = np.zeros_like(values)


class _MergedWindows:
    """Statistics for windows formed by merging each ``first`` window with the next ``second`` one.

    ``m2`` to ``m4`` are sums of powers of deviations from the window mean. A model uses only a
    few statistics, so each one is computed lazily.
    """

    def __init__(
        self,
        first: _MergedWindows | _SingleRowWindows,
        second: _MergedWindows | _SingleRowWindows,
    ):
        self.first = first
        self.second = second
        self.n = first.n + second.n

    def _halves(self, stat_name: str) -> tuple[np.ndarray, np.ndarray]:
        first, second = self.first, self.second
        return (
            getattr(first, stat_name)[: -second.n],
            getattr(second, stat_name)[first.n :],
        )

    @cached_property
    def total(self) -> np.ndarray:
        return np.add(*self._halves("total"))

    @cached_property
    def low(self) -> np.ndarray:
        return np.minimum(*self._halves("low"))

    @cached_property
    def high(self) -> np.ndarray:
        return np.maximum(*self._halves("high"))

    @cached_property
    def _shift(self) -> np.ndarray:
        n_a, n_b, (total_a, total_b) = (
            self.first.n,
            self.second.n,
            self._halves("total"),
        )
        return (total_b * n_a - total_a * n_b) / (n_a * n_b * self.n)

    @cached_property
    def _between(self) -> np.ndarray:
        return self._shift * self._shift * (self.first.n * self.second.n * self.n)

    @cached_property
    def m2(self) -> np.ndarray:
        return np.add(*self._halves("m2")) + self._between

    @cached_property
    def m3(self) -> np.ndarray:
        n_a, n_b, (m2_a, m2_b) = self.first.n, self.second.n, self._halves("m2")
        correction = self._between * (n_a - n_b) + 3 * (n_a * m2_b - n_b * m2_a)
        return np.add(*self._halves("m3")) + self._shift * correction

    @cached_property
    def m4(self) -> np.ndarray:
        n_a = self.first.n
        n_b = self.second.n
        shift = self._shift
        (m2_a, m2_b), (m3_a, m3_b), (m4_a, m4_b) = map(self._halves, ("m2", "m3", "m4"))
        correction = self._between * (n_a**2 - n_a * n_b + n_b**2) + 6 * (
            n_a**2 * m2_b + n_b**2 * m2_a
        )
        return (
            m4_a
            + m4_b
            + shift * shift * correction
            + 4 * shift * (n_a * m3_b - n_b * m3_a)
        )


class SlidingWindows:
    """Rolling statistics over all full windows of one column.

    If ``decimals`` is set, values are scaled to whole units, such as cents, so that sums are exact.
    """

    def __init__(self, values: np.ndarray, decimals: int | None = None):
        self.unit = 10.0 ** (decimals or 0)
        self.values = values if decimals is None else np.rint(values * self.unit)
        self._known = {1: _SingleRowWindows(self.values)}

    def statistic(self, name: str, n: int) -> np.ndarray:
        """Compute the named statistic over rows ``i`` to ``i + n - 1`` for every ``i``."""
        if name == "median":
            return self._medians(n) / self.unit
        windows = self._windows(n)
        if name in ("min", "max", "sum"):
            return (
                getattr(windows, {"min": "low", "max": "high", "sum": "total"}[name])
                / self.unit
            )
        if name == "mean":
            return windows.total / (n * self.unit)
        is_constant = windows.low == windows.high
        m2 = np.where(is_constant, 1.0, windows.m2)
        if name == "std":
            return np.where(is_constant, 0.0, np.sqrt(m2 / (n - 1)) / self.unit)
        if name == "skew":
            return np.where(
                is_constant,
                0.0,
                windows.m3 / (m2 * np.sqrt(m2)) * (n * (n - 1) ** 0.5 / (n - 2)),
            )
        excess_kurtosis = n * windows.m4 / (m2 * m2) - 3
        return np.where(
            is_constant,
            -3.0,
            ((n + 1) * excess_kurtosis + 6) * ((n - 1) / ((n - 2) * (n - 3))),
        )

    def _windows(self, n: int) -> _MergedWindows | _SingleRowWindows:
        if n not in self._known:
            first_size = max(
                n // 2, *(cached_size for cached_size in self._known if cached_size < n)
            )
            self._known[n] = _MergedWindows(
                self._windows(first_size), self._windows(n - first_size)
            )
        return self._known[n]

    def _medians(self, n: int) -> np.ndarray:
        if n > _MAX_SORTED_WINDOW_SIZE:
            return pd.Series(self.values).rolling(n).median().to_numpy()[n - 1 :]
        windows = sliding_window_view(self.values, n)
        # Skip sorting where possible: counters are already sorted, and flow medians are usually zero.
        values, lower_mid = self.values, (n - 1) // 2
        is_sorted = _rolling_count(~(values[:-1] <= values[1:]), n - 1) == 0
        has_zero_median = (
            np.maximum(_rolling_count(values < 0, n), _rolling_count(~(values <= 0), n))
            <= lower_mid
        )
        medians = np.where(
            has_zero_median, 0.0, (windows[:, lower_mid] + windows[:, n // 2]) / 2
        )
        indices_to_sort = np.flatnonzero(~(is_sorted | has_zero_median))
        for start in range(0, len(indices_to_sort), _WINDOWS_PER_SORT):
            batch_indices = indices_to_sort[start : start + _WINDOWS_PER_SORT]
            medians[batch_indices] = _row_medians(windows[batch_indices])
        return medians


def _rolling_count(mask: np.ndarray, n: int) -> np.ndarray:
    """Count the true values in each window of size ``n``."""
    prefix_sums = np.append(0, np.cumsum(mask))
    return prefix_sums[n:] - prefix_sums[: len(prefix_sums) - n]


def _row_medians(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.array(rows, order="C")
    sorted_rows.sort()
    n = rows.shape[1]
    return (sorted_rows[:, (n - 1) // 2] + sorted_rows[:, n // 2]) / 2


def summarise_segments(
    series: np.ndarray, lengths: np.ndarray, median_mask: np.ndarray
) -> np.ndarray:
    """Compute ``SUMMARY_FIELDS`` for consecutive segments of each row, shaped (field, row, segment).

    ``lengths`` must be positive. Medians are 0 except in the rows selected by ``median_mask``.
    """
    offsets = np.cumsum(lengths) - lengths
    total = np.add.reduceat(series, offsets, axis=1)
    deviations = series - np.repeat(total / lengths, lengths, axis=1)
    squared_deviations = deviations * deviations
    medians = np.zeros_like(total)
    if median_mask.any():
        segments = np.split(series[median_mask], offsets[1:], axis=1)
        medians[median_mask] = np.transpose(
            [_row_medians(segment) for segment in segments]
        )
    return np.stack(
        [
            np.broadcast_to(lengths, total.shape),
            total,
            np.add.reduceat(squared_deviations, offsets, axis=1),
            np.add.reduceat(squared_deviations * deviations, offsets, axis=1),
            np.minimum.reduceat(series, offsets, axis=1),
            np.maximum.reduceat(series, offsets, axis=1),
            medians,
        ]
    )


def aggregate_summaries(summaries: np.ndarray) -> dict[str, np.ndarray]:
    """Derive aggregates from stacked ``SUMMARY_FIELDS``, with NaN where a series is too short."""
    n, total, m2, m3, low, high, median = summaries
    is_constant = high - low <= _ROUNDING_TOLERANCE * np.maximum(
        np.maximum(high, -low), 1.0
    )
    with np.errstate(all="ignore"):
        skew = n * np.sqrt(n - 1) * m3 / ((n - 2) * m2**1.5)
        values_and_min_counts = {
            "count": (n, 0),
            "sum": (total, 0),
            "mean": (total / n, 1),
            "min": (low, 1),
            "max": (high, 1),
            "median": (median, 1),
            "std": (np.where(is_constant, 0.0, np.sqrt(m2 / (n - 1))), 2),
            "skew": (np.where(is_constant, 0.0, skew), 3),
        }
    return {
        name: np.where(n >= min_count, values, np.nan)
        for name, (values, min_count) in values_and_min_counts.items()
    }
