"""Feature naming conventions.

``f_f_COLUMN__rolling_STAT_N_days_AGG`` is the rolling STAT over N consecutive balance rows of an
account, aggregated to one value with AGG. ``A_ratio_B`` is feature A divided by feature B. A
model's input features are also called its drivers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import product
from typing import NamedTuple

GRID_COLUMNS = ("daily_amount_inflow", "daily_amount_outflow", "end_of_day_balance")
FEATURE_COLUMNS = (*GRID_COLUMNS, "daily_amount_flow", "n_transactions")
GRID_WINDOWS = tuple(range(10, 81, 10))
AGGREGATIONS = ("mean", "min", "max", "sum", "std", "median", "skew")
STATISTICS = (*AGGREGATIONS, "kurt")

RATIO_SEPARATOR = "_ratio_"

# Matches a basic (non-ratio) feature name, capturing COLUMN, STAT, N and AGG.
BASIC_NAME_PATTERN = (
    f"f_f_({'|'.join(FEATURE_COLUMNS)})__rolling_({'|'.join(STATISTICS)})"
    f"_([1-9][0-9]{{0,3}})_days_({'|'.join(AGGREGATIONS)})"
)


class RollingFeature(NamedTuple):
    """Definition of a basic (non-ratio) rolling-window feature."""

    column: str
    window: int
    statistic: str
    aggregation: str

    @property
    def name(self) -> str:
        return f"f_f_{self.column}__rolling_{self.statistic}_{self.window}_days_{self.aggregation}"


def build_feature_grid(
    columns: Sequence[str] = GRID_COLUMNS,
    windows: Sequence[int] = GRID_WINDOWS,
    statistics: Sequence[str] = STATISTICS,
    aggregations: Sequence[str] = AGGREGATIONS,
) -> list[RollingFeature]:
    """Return the Cartesian product of the arguments, columns outermost; 1,344 features by default."""
    return [
        RollingFeature(*parts)
        for parts in product(columns, windows, statistics, aggregations)
    ]


@dataclass(frozen=True)
class FeatureGrid:
    """Job configuration holding the arguments of :func:`build_feature_grid`."""

    columns: Sequence[str] = GRID_COLUMNS
    windows: Sequence[int] = GRID_WINDOWS
    statistics: Sequence[str] = STATISTICS
    aggregations: Sequence[str] = AGGREGATIONS

    @property
    def features(self) -> list[RollingFeature]:
        return build_feature_grid(*astuple(self))


def format_ratio_name(numerator: str, denominator: str) -> str:
    return f"{numerator}{RATIO_SEPARATOR}{denominator}"


def parse_feature_name(name: str | None) -> tuple[RollingFeature, ...]:
    """Return one feature for a basic name, two for a ratio, and none for a malformed name."""
    matches = [
        re.fullmatch(BASIC_NAME_PATTERN, part)
        for part in (name or "").split(RATIO_SEPARATOR)
    ]
    if len(matches) > 2 or not all(matches):
        return ()
    return tuple(
        RollingFeature(match[1], int(match[3]), match[2], match[4]) for match in matches
    )


_ARCHIVE_GRID = build_feature_grid(
    GRID_COLUMNS, (10, 30, 50, 80), ("mean", "std"), ("max", "skew")
)

# Feature columns of the archived training matrix, in schema order.
ARCHIVE_FEATURES = tuple(
    feature.name
    for feature in [
        *_ARCHIVE_GRID,
        RollingFeature("daily_amount_inflow", 20, "min", "min"),
    ]
)

# Features included in scoring requests, in payload order.
SERVING_FEATURES = tuple(
    feature.name for feature in _ARCHIVE_GRID if feature.window == 10
)
