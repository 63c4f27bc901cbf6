"""Feature matrices: one row per account, with all feature values in one array column.

With thousands of separate columns, query planning and code generation would cost more than
processing the data. An array keeps query plans small regardless of the number of features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.config import MISSING_VALUE_FILL
from lowtide.functions.arrays import (
    constant_array,
    from_matrix,
    select_elements,
    with_computed_column,
)
from lowtide.functions.feature_names import format_ratio_name
from lowtide.functions.numeric import RATIO_EPSILON, finite, safe_ratio
from lowtide.sources.scratch import stage


class MissingFeatureError(LookupError):
    """Raised when a required feature is missing from the data."""


def _require_features(available: Sequence[str], required: Sequence[str]) -> None:
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingFeatureError(f"missing features: {', '.join(missing)}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame of feature arrays together with the feature names.

    ``frame`` has ``account_id``, a ``features`` array in the order of ``names``, and any
    additional columns. Missing values are null, never NaN or infinite.
    """

    frame: DataFrame
    names: tuple[str, ...]

    @classmethod
    def from_columns(
        cls, df: DataFrame, names: Sequence[str], keep: Sequence[str] = ("account_id",)
    ) -> FeatureMatrix:
        """Build a matrix from the named columns of a wide table, regardless of column order."""
        _require_features(df.columns, names)
        values = F.expr(
            f"array({', '.join(f'double({_quote_identifier(name)})' for name in names)})"
        )
        features = F.transform(values.cast("array<double>"), finite)
        return cls(df.select(*keep, features.alias("features")), tuple(names))

    @property
    def other_columns(self) -> list[str]:
        return [name for name in self.frame.columns if name != "features"]

    def positions(self, names: Sequence[str]) -> list[int]:
        _require_features(self.names, names)
        index_by_name = {name: index for index, name in enumerate(self.names)}
        return [index_by_name[name] for name in names]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> FeatureMatrix:
        """Apply a filter, join or other DataFrame step that leaves ``features`` unchanged."""
        return replace(self, frame=func(self.frame))

    def where(self, condition: Column) -> FeatureMatrix:
        return replace(self, frame=self.frame.where(condition))

    def staged(self) -> FeatureMatrix:
        return self.transform(stage)

    def labelled(self, labels: DataFrame) -> FeatureMatrix:
        """Inner-join the labels on ``account_id``, so that row order never affects the match."""
        return replace(self, frame=self.frame.join(labels, "account_id"))

    def select(self, names: Sequence[str]) -> FeatureMatrix:
        """Select the named features in the given order."""
        if tuple(names) == self.names:
            return self
        return self._with(
            select_elements(F.col("features"), self.positions(names)), names
        )

    def map_values(self, func: Callable[[Column], Column]) -> FeatureMatrix:
        return self._with(F.transform("features", func), self.names)

    def imputed(self, fill_value: float = MISSING_VALUE_FILL) -> FeatureMatrix:
        """Replace missing values with a constant."""
        return self.map_values(lambda value: F.coalesce(value, F.lit(fill_value)))

    def ratios(self, pairs: Sequence[tuple[str, str]]) -> FeatureMatrix:
        """Replace the existing features with one ratio per (numerator, denominator) pair."""
        return self._append_ratios(0, pairs)

    def with_ratios(self, pairs: Sequence[tuple[str, str]]) -> FeatureMatrix:
        """Append ratio features to the existing features."""
        return self._append_ratios(len(self.names), pairs)

    def long_ratios(self, pairs: Sequence[tuple[str, str]]) -> DataFrame:
        """Return :meth:`ratios` in :meth:`to_long` format without building the wide rows first."""
        position = F.col("position")
        features = F.col("features")
        numerator, denominator = (
            features[constant_array(self.positions(operand_names), "int")[position]]
            for operand_names in zip(*pairs)
        )
        ratio_names = constant_array(
            [format_ratio_name(*pair) for pair in pairs], "string"
        )
        exploded = self.frame.select(
            "*", F.posexplode(ratio_names).alias("position", "feature_name")
        )
        return exploded.withColumn("value", safe_ratio(numerator, denominator)).drop(
            "features"
        )

    def to_columns(self) -> DataFrame:
        """Return a wide table with one column per feature."""
        columns = [
            f"features[{index}] AS {_quote_identifier(name)}"
            for index, name in enumerate(self.names)
        ]
        return self.frame.selectExpr(
            *map(_quote_identifier, self.other_columns), *columns
        )

    def to_long(self) -> DataFrame:
        """Return a row per account and feature with ``position``, ``feature_name``, ``value``."""
        # posexplode_outer stops Spark from recomputing every array for an emptiness check.
        explode = F.posexplode_outer if self.names else F.posexplode
        exploded = self.frame.select(
            *self.other_columns, explode("features").alias("position", "value")
        )
        return exploded.withColumn("feature_name", self.name_at(F.col("position")))

    def name_at(self, position: Column) -> Column:
        return constant_array(self.names, "string")[position]

    def _append_ratios(
        self, n_retained: int, pairs: Sequence[tuple[str, str]]
    ) -> FeatureMatrix:
        numerator_indices, denominator_indices = (
            self.positions([pair[i] for pair in pairs]) for i in (0, 1)
        )

        # Spark interprets array lambdas, which is four times slower than this Arrow round trip.
        def compute_ratios(values: np.ndarray) -> pa.ListArray:
            with np.errstate(all="ignore"):
                ratios = values[:, numerator_indices] / (
                    values[:, denominator_indices] + RATIO_EPSILON
                )
            return from_matrix(np.hstack([values[:, :n_retained], ratios]))

        df = with_computed_column(
            self.frame, "features", "array<double>", compute_ratios
        )
        return FeatureMatrix(
            df,
            (*self.names[:n_retained], *(format_ratio_name(*pair) for pair in pairs)),
        )

    def _with(self, features: Column, names: Sequence[str]) -> FeatureMatrix:
        return FeatureMatrix(self.frame.withColumn("features", features), tuple(names))
