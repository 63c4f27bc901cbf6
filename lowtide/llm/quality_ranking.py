"""A Bradley-Terry quality classifier trained on preference pairs, with a quantile threshold.

A document's utility is linear in its text features, and the probability that it is preferred to
another is the sigmoid of their utility difference. The model is therefore fitted with MLlib's
logistic regression, without an intercept, on the feature differences of preference pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.config import SEED
from lowtide.llm.batches import apply_text_kernel
from lowtide.llm.calibration import sigmoid
from lowtide.llm.corpus import (
    bounded_sample,
    resolve_quality_labels,
    flatten_row_and_result,
)
from lowtide.llm.text_statistics import CHARACTER_GROUPS, COUNTS_SCHEMA, count_texts
from lowtide.sources.scratch import create_local_frame, stage

# Each ratio is a (numerator, denominator) pair of text count columns.
RATIO_FEATURES = (
    *((name, "word_chars") for name in (*CHARACTER_GROUPS, "n_words")),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
N_FEATURES = len(RATIO_FEATURES) + 1

# Quantiles are exact up to this utility bin width. Features are bounded, so the number of
# histogram bins is bounded too.
UTILITY_BIN_WIDTH = 1 / 128
PAIRS_PER_TASK = 25_000


@dataclass(frozen=True)
class RankerSettings:
    """Training settings. ``max_fit_pairs`` caps the preference pairs, and so the labelled rows.

    ``reject_share`` is the threshold quantile; None selects the one that best fits the labels.
    """

    max_fit_pairs: int = 50_000
    pairs_per_document: int = 5
    penalty: float = 1e-3
    iterations: int = 30
    reject_share: float | None = None


@dataclass(frozen=True)
class Ranker:
    """Feature weights, the utility threshold (``cut``), and the corpus fraction below it."""

    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    cut: float = 0.0
    reject_share: float = 0.0

    @property
    def utility(self) -> Column:
        return sum(
            F.col("features")[i] * weight for i, weight in enumerate(self.weights)
        )

    def classify(
        self, features_df: DataFrame, score_threshold: float = 0.7
    ) -> DataFrame:
        """Add ``utility``, ``score`` and ``predicted`` to rows with ``features``.

        The score is the probability of being preferred to a reference utility, chosen so that a
        document at ``cut`` scores ``score_threshold``. ``predicted`` is 1 at or above that score,
        so tied documents get the same prediction.
        """
        reference_utility = self.cut - math.log(score_threshold / (1 - score_threshold))
        return (
            features_df.withColumn("utility", self.utility)
            .withColumn("score", sigmoid(F.col("utility") - reference_utility))
            .withColumn("predicted", (F.col("score") >= score_threshold).cast("int"))
        )


def with_quality_features(documents: DataFrame) -> DataFrame:
    """Add or replace ``features``, computed only from the full ``text``.

    All features are 0 for a null or empty text.
    """
    counts = F.col("counts")
    # Add-one smoothing of the denominator avoids extreme ratios for very short texts.
    ratios = [
        counts[numerator] / (counts[denominator] + 1)
        for numerator, denominator in RATIO_FEATURES
    ]
    features = F.array(*ratios, F.log1p(counts["n_words"]))
    counts_df = documents.select(
        F.struct("*").alias("row"),
        apply_text_kernel(count_texts, COUNTS_SCHEMA).alias("counts"),
    )
    return flatten_row_and_result(
        counts_df.select("row", F.struct(features.alias("features")).alias("result"))
    )


def fit_ranker_from_labels(
    features_df: DataFrame,
    labels: DataFrame,
    settings: RankerSettings = RankerSettings(),
) -> Ranker:
    """Fit a ranker that prefers ``quality`` 1 to 0, and fit its threshold on ``features_df``.

    ``features_df`` has ``doc_id`` and ``features`` and is read several times. Null and conflicting
    labels are ignored. If either class is missing, all documents tie and all are accepted.
    """
    valid_labels = stage(
        resolve_quality_labels(labels).join(features_df, "doc_id", "left_semi")
    )
    ranker = fit_ranker(
        features_df, sample_preference_pairs(valid_labels, settings), settings
    )
    return fit_quantile_threshold(
        ranker, features_df, valid_labels, settings.reject_share
    )


def sample_preference_pairs(
    labels: DataFrame, settings: RankerSettings = RankerSettings()
) -> DataFrame:
    """Randomly pair a bounded sample of positive (``winner_id``) and negative (``loser_id``) ids."""
    max_per_class = max(settings.max_fit_pairs // settings.pairs_per_document, 1)
    ids_by_class = []
    for quality in (1, 0):
        ids = labels.where(F.col("quality") == quality).select("doc_id")
        sample = bounded_sample(ids, max_per_class, "doc_id")
        ids_by_class.append(sorted(row.doc_id for row in sample.collect()))
    rng, pairs = np.random.default_rng(SEED), set()
    for _ in range(settings.pairs_per_document if all(ids_by_class) else 0):
        shuffled_ids = (
            np.resize(rng.permutation(ids), max(map(len, ids_by_class)))
            for ids in ids_by_class
        )
        pairs.update(zip(*(ids.tolist() for ids in shuffled_ids)))
    return create_local_frame(
        labels.sparkSession, sorted(pairs), "winner_id bigint, loser_id bigint"
    )


def fit_ranker(
    features_df: DataFrame,
    pairs: DataFrame,
    settings: RankerSettings = RankerSettings(),
) -> Ranker:
    """Fit a ranker on any ``winner_id`` and ``loser_id`` pairs, such as annotator preferences.

    Duplicate pairs count once, and pairs with an unknown id are skipped. Features are averaged
    over rows of ``features_df`` that share an id.
    """
    sampled_pairs = bounded_sample(
        pairs, settings.max_fit_pairs, "winner_id", "loser_id"
    )
    pair_members = sampled_pairs.select(
        "winner_id",
        "loser_id",
        F.explode(F.array("winner_id", "loser_id")).alias("doc_id"),
    )

    def mean_feature(index: int, id_column: str) -> Column:
        return F.avg(
            F.when(F.col("doc_id") == F.col(id_column), F.col("features")[index])
        )

    feature_diff = F.array(
        *[
            mean_feature(i, "winner_id") - mean_feature(i, "loser_id")
            for i in range(N_FEATURES)
        ]
    )
    differences = stage(
        features_df.select("doc_id", "features")
        .join(F.broadcast(pair_members), "doc_id")
        .groupBy("winner_id", "loser_id")
        .agg(feature_diff.alias("lead"))
        .where(F.col("lead")[0].isNotNull())
        .select("lead")
        .repartition(math.ceil(settings.max_fit_pairs / PAIRS_PER_TASK))
    )
    if differences.isEmpty():
        return Ranker()
    # The negated difference with label 0 has the same loss, and provides the negative class.
    mirrored_diffs = F.posexplode(
        F.array(F.transform("lead", lambda value: -value), "lead")
    )
    examples = differences.select(mirrored_diffs.alias("label", "difference")).select(
        "label", array_to_vector(F.col("difference")).alias("features")
    )
    regression = LogisticRegression(
        fitIntercept=False, regParam=settings.penalty, maxIter=settings.iterations
    )
    return Ranker(tuple(regression.fit(examples).coefficients.toArray().tolist()))


def fit_quantile_threshold(
    ranker: Ranker,
    features_df: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
) -> Ranker:
    """Set the threshold so that at most ``reject_share`` of all documents fall below it.

    If ``reject_share`` is None, use the quantile that misclassifies the fewest ``labels``, taking
    the middle of the tied range. The highest-utility documents are never rejected.
    """
    quality = F.col("quality")
    histogram = (
        features_df.select(
            "doc_id", F.round(ranker.utility / UTILITY_BIN_WIDTH).alias("step")
        )
        .join(labels.select("doc_id", "quality"), "doc_id", "left")
        .groupBy("step")
        .agg(F.count("*"), F.count_if(quality == 1), F.count_if(quality == 0))
        .collect()
    )
    if not histogram:
        return ranker
    bins, *bin_counts = np.array(sorted(histogram), float).T
    total_below, positives_below, negatives_below = (
        np.cumsum(counts) - counts for counts in bin_counts
    )
    reject_shares = total_below / bin_counts[0].sum()
    if reject_share is None:
        errors = positives_below - negatives_below
        best_indices = np.flatnonzero(errors == errors.min())
        midpoint = (bins[max(best_indices[0] - 1, 0)] + bins[best_indices[-1]]) / 2
        first_accepted_index = best_indices[
            np.searchsorted(bins[best_indices], midpoint)
        ]
    else:
        first_accepted_index = np.flatnonzero(reject_shares <= reject_share)[-1]
    last_rejected_bin = (
        bins[first_accepted_index - 1] if first_accepted_index else bins[0] - 1
    )
    threshold = (last_rejected_bin + bins[first_accepted_index]) / 2 * UTILITY_BIN_WIDTH
    return replace(
        ranker,
        cut=float(threshold),
        reject_share=float(reject_shares[first_accepted_index]),
    )
