"""Column statistics for a feature matrix: moments, correlations and collinearity.

For each statistic, tasks reduce their accounts to a partial aggregate whose size depends only on
the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.functions.arrays import (
    constant_array,
    select_elements,
    to_list_array,
    to_matrix,
)
from lowtide.functions.numeric import finite, sample_kurtosis
from lowtide.operators.matrix import FeatureMatrix
from lowtide.sources.scratch import create_local_frame, stage

# Below this fraction of the sum of squares, a sum-based variance suffers catastrophic cancellation.
_MIN_RELIABLE_SPREAD = 1e-5

# Number of R factors merged per task in the tree reduction.
_MERGE_FAN_IN = 32

# A column is collinear if the other columns leave at most this fraction of it unexplained.
_COLLINEARITY_TOLERANCE = 1e-9

# Singular values of unit-norm columns below this threshold are treated as numerically zero.
_SINGULAR_VALUE_TOLERANCE = 1e-12

_PAIR_SUM_COLUMNS = ("n_rows", "sum_a", "sum_b", "squares_a", "squares_b", "products")


def build_feature_index(matrix: FeatureMatrix) -> DataFrame:
    """Return the ``position`` and ``feature_name`` of every feature."""
    schema = "position int, feature_name string"
    return create_local_frame(
        matrix.frame.sparkSession, enumerate(matrix.names), schema
    )


def column_statistics(matrix: FeatureMatrix) -> DataFrame:
    """Compute per-feature counts, mean, sample standard deviation and bias-adjusted excess kurtosis."""
    n = F.count("value")
    is_constant = F.min("value") == F.max("value")
    kurtosis = finite(sample_kurtosis(n, F.kurtosis("value")))
    stats = (
        matrix.to_long()
        .groupBy("position")
        .agg(
            n.alias("n_values"),
            (F.count("*") - n).alias("n_missing"),
            F.when(is_constant, F.min("value"))
            .otherwise(F.avg("value"))
            .alias("mean_value"),
            F.when(is_constant & (n >= 2), 0.0)
            .otherwise(F.stddev_samp("value"))
            .alias("std_value"),
            F.when(is_constant & (n >= 4), 0.0)
            .otherwise(kurtosis)
            .alias("excess_kurtosis"),
        )
    )
    # Safe to broadcast: there is one row per feature regardless of the number of accounts.
    feature_stats = build_feature_index(matrix).join(
        F.broadcast(stats), "position", "left"
    )
    return feature_stats.fillna(0, ["n_values", "n_missing"])


def pairwise_correlations(matrix: FeatureMatrix) -> DataFrame:
    """Compute the Pearson correlation of features ``a < b`` over the ``n_rows`` accounts with both.

    Each task sums cross products by matrix multiplication, which avoids a self-join and its
    shuffle. The coefficient is null if either feature is constant over those accounts.
    """
    sum_fields = ", ".join(f"{name} double" for name in _PAIR_SUM_COLUMNS)
    sums = (
        matrix.frame.select("features")
        .mapInArrow(
            partial(_compute_pair_sums, _approximate_feature_medians(matrix)),
            f"a int, b int, {sum_fields}",
        )
        .unionByName(_build_feature_pairs(matrix), allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
                for name in _PAIR_SUM_COLUMNS
            ]
        )
    )
    n, sum_a, sum_b, squares_a, squares_b, products = map(F.col, _PAIR_SUM_COLUMNS)
    centred_ss_a = squares_a - sum_a * F.try_divide(sum_a, n)
    centred_ss_b = squares_b - sum_b * F.try_divide(sum_b, n)
    co_moment = products - sum_a * F.try_divide(sum_b, n)
    is_stable = (centred_ss_a > _MIN_RELIABLE_SPREAD * squares_a) & (
        centred_ss_b > _MIN_RELIABLE_SPREAD * squares_b
    )
    coefficient = F.try_divide(co_moment, F.sqrt(centred_ss_a) * F.sqrt(centred_ss_b))
    pairs = stage(
        sums.select(
            "a",
            "b",
            n.cast("long"),
            F.when(is_stable, coefficient).alias("correlation"),
            ((n >= 2) & (squares_a > 0) & (squares_b > 0) & ~is_stable).alias(
                "in_doubt"
            ),
        )
    )
    unstable_pairs = pairs.where("in_doubt").select("a", "b").collect()
    pairs = pairs.where(~F.col("in_doubt")).drop("in_doubt")
    if unstable_pairs:
        pairs = pairs.unionByName(_compute_centred_correlations(matrix, unstable_pairs))
    coefficient = finite(F.col("correlation"))
    clamped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    return pairs.withColumn("correlation", clamped)


def _build_feature_pairs(matrix: FeatureMatrix) -> DataFrame:
    b_positions = (
        build_feature_index(matrix)
        .where(F.col("position") > 0)
        .select(F.col("position").alias("b"))
    )
    return b_positions.withColumn("a", F.explode(F.sequence(F.lit(0), F.col("b") - 1)))


def _approximate_feature_medians(matrix: FeatureMatrix) -> np.ndarray:
    """Approximate each feature's median. Centring on it keeps sums precise despite outliers."""
    medians = (
        matrix.to_long().groupBy("position").agg(F.percentile_approx("value", 0.5, 20))
    )
    median_by_position = dict(medians.collect())
    return np.array(
        [
            median_by_position.get(position) or 0.0
            for position in range(len(matrix.names))
        ]
    )


def _compute_pair_sums(
    typical: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = len(typical)
    counts, sums, squares, products = np.zeros((4, width, width))
    for batch in batches:
        values = to_matrix(batch["features"], width) - typical
        valid_mask = (~np.isnan(values)).astype(float)
        values = np.nan_to_num(values)
        counts += valid_mask.T @ valid_mask
        sums += values.T @ valid_mask
        squares += (values * values).T @ valid_mask
        products += values.T @ values
    a, b = (index.astype("int32") for index in np.nonzero(np.triu(counts, 1)))
    columns = [
        counts[a, b],
        sums[a, b],
        sums[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    ]
    yield pa.record_batch([a, b, *columns], names=["a", "b", *_PAIR_SUM_COLUMNS])


def _compute_centred_correlations(
    matrix: FeatureMatrix, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute correlations with a slower, numerically stable method based on running means.

    This is the fallback for pairs with near-zero variance over the rows where both are present.
    """
    a_positions, b_positions = zip(*pairs)
    pair_values = F.arrays_zip(
        constant_array(a_positions, "int").alias("a"),
        constant_array(b_positions, "int").alias("b"),
        select_elements(F.col("features"), a_positions).alias("x"),
        select_elements(F.col("features"), b_positions).alias("y"),
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return (
        matrix.frame.select(F.inline(pair_values))
        .dropna()
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(has_variance, coefficient).alias("correlation"),
        )
    )


def compute_r_factor(matrix: FeatureMatrix) -> np.ndarray:
    """Compute the R factor of a matrix without missing values by tree-reduced QR (TSQR).

    Least squares on the columns of R gives the same residuals as on the original columns, without
    squaring the condition number as a Gram matrix would (Demmel et al., 2012).
    """
    width = len(matrix.names)
    if not width:
        return np.empty((0, 0))
    reduce_rows = partial(_reduce_to_r_factor, width)
    rows = matrix.frame.select("features")
    n_partitions = rows.rdd.getNumPartitions()
    rows = rows.mapInArrow(reduce_rows, "features array<double>")
    while n_partitions > _MERGE_FAN_IN:
        n_partitions = math.ceil(n_partitions / _MERGE_FAN_IN)
        rows = rows.repartition(n_partitions).mapInArrow(
            reduce_rows, "features array<double>"
        )
    (r_factor,) = reduce_rows(rows.toArrow().to_batches())
    return to_matrix(r_factor["features"], width)


def _reduce_to_r_factor(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    r_factor = np.zeros((width, width))
    for batch in batches:
        r_factor = np.linalg.qr(
            np.vstack([r_factor, to_matrix(batch["features"], width)]), mode="r"
        )
    yield pa.record_batch({"features": to_list_array(r_factor.ravel(), width)})


def compute_vif(r_factor: np.ndarray) -> list[float | None]:
    """Compute uncentred variance inflation factors from an R factor or a subset of its columns.

    The result is None for a column that is all zero or a linear combination of the others.
    """
    if not r_factor.shape[1]:
        return []
    norms = np.linalg.norm(r_factor, axis=0)
    unit_columns = r_factor / np.where(norms > 0, norms, 1.0)
    _, singular_values, right_vectors = np.linalg.svd(unit_columns, full_matrices=False)
    terms = (
        right_vectors / np.maximum(singular_values, _SINGULAR_VALUE_TOLERANCE)[:, None]
    ) ** 2
    # A zero singular value marks only the columns that load on its singular vector as collinear.
    collinear_mask = terms.sum(axis=0) * _COLLINEARITY_TOLERANCE >= 1
    vifs = terms[singular_values > _SINGULAR_VALUE_TOLERANCE].sum(axis=0)
    return [
        None if is_collinear else max(float(vif), 1.0)
        for is_collinear, vif in zip(collinear_mask, vifs)
    ]
