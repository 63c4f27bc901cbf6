"""Platt scaling for converting a model's raw scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores are binned by asinh(score), giving narrow bins near 0 and wide bins far from it. Scores up
# to a million in magnitude fit in 7,500 bins, regardless of the row count.
BINS_PER_UNIT = 256
MAX_NEWTON_ITERATIONS = 50


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class Calibration:
    """A linear mapping from score to log-odds. The default treats the score as the log-odds."""

    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, score: Column) -> Column:
        return sigmoid(score * self.slope + self.intercept)


def fit_calibration(
    holdout_df: DataFrame, score: Column, is_positive: Column
) -> Calibration:
    """Fit Platt scaling on all rows of ``holdout_df``, which must be held out from training.

    Returns the default calibration unless both classes are present.
    """
    score_bin = F.round(F.asinh("score") * BINS_PER_UNIT)
    bin_counts = (
        holdout_df.select(score.alias("score"), is_positive.alias("is_positive"))
        .dropna()
        .groupBy(score_bin)
        .agg(F.count_if("is_positive"), F.count_if(~F.col("is_positive")))
        .collect()
    )
    bins, positives, negatives = np.array(sorted(bin_counts), float).reshape(-1, 3).T
    if not (positives.any() and negatives.any()):
        return Calibration()
    # Platt's target smoothing keeps the slope finite when the classes are perfectly separable.
    smoothed_positives = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    return Calibration(
        *_fit_platt_scaling(
            np.sinh(bins / BINS_PER_UNIT), smoothed_positives, positives + negatives
        )
    )


def _fit_platt_scaling(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> list[float]:
    """Fit slope and intercept by minimizing logistic loss with Newton's method and line search."""
    design_matrix, params = np.column_stack([scores, np.ones_like(scores)]), np.zeros(2)

    def logistic_loss(candidate: np.ndarray) -> float:
        log_odds = design_matrix @ candidate
        return totals @ np.logaddexp(0, log_odds) - positives @ log_odds

    for _ in range(MAX_NEWTON_ITERATIONS):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ params))
        hessian = (
            design_matrix.T * (totals * probabilities * (1 - probabilities))
        ) @ design_matrix
        newton_step = (
            np.linalg.pinv(hessian)
            @ design_matrix.T
            @ (positives - totals * probabilities)
        )
        params = min(
            (params + newton_step / 2**n_halvings for n_halvings in range(8)),
            key=logistic_loss,
        )
    return params.tolist()
