"""Fitting MLlib's tree ensembles on feature matrices, and scoring with them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.wrapper import JavaModel, _jvm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.concurrency import run_concurrently
from lowtide.config import SEED
from lowtide.operators.matrix import FeatureMatrix
from lowtide.operators.sampling import InsufficientDataError, Strata
from lowtide.sources.scratch import enable_checkpoints

# Default maximum number of labelled rows to fit a model on.
MAX_FIT_ROWS = 50_000

# Every partition shuffles statistics for every active tree node, so keep the partition count low.
_ROWS_PER_PARTITION = 10_000

_LEVELS_PER_CHECKPOINT = 12

# A large forest can be split into subforests of this many trees, each a separate MLlib fit.
TREES_PER_SUBFOREST = 50

# MLlib adds the partition index to the seed, so subforest seeds must be far apart.
_SEED_STEP = 1_000_003


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    The minimum leaf size is half of ``min_samples_split``. ``balanced`` gives both classes the
    same total weight. Training data above ``max_fit_rows`` labelled rows is reduced to a stratified
    sample of that size, which bounds the model that every executor must hold. All rows are scored.
    """

    n_estimators: int = 100
    max_depth: int = 10
    min_samples_split: int = 2
    balanced: bool = False
    max_fit_rows: int = MAX_FIT_ROWS
    seed: int = SEED

    @property
    def estimator(self) -> str:
        return "balanced_random_forest" if self.balanced else "random_forest"


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree hyperparameters; see :class:`ForestSettings` for ``max_fit_rows``."""

    n_estimators: int = 30
    max_depth: int = 3
    min_rows_per_leaf: int = 10
    learning_rate: float = 0.1
    max_fit_rows: int = 20 * MAX_FIT_ROWS
    seed: int = SEED


@dataclass(frozen=True)
class Classifier:
    """A fitted MLlib model, which scores inside the JVM, and the features that it expects."""

    feature_names: tuple[str, ...]
    model: PipelineModel

    def score(self, matrix: FeatureMatrix) -> DataFrame:
        """Add both class probabilities, and replace ``features`` with the imputed model inputs.

        Features are matched by name; a feature missing from the matrix raises an error.
        """
        imputed = matrix.select(self.feature_names).imputed().frame
        scored = self.model.transform(
            imputed.withColumn("vector", array_to_vector(F.col("features")))
        )
        positive_probability = vector_to_array(F.col("probability"))[1]
        return scored.select(
            *imputed.columns,
            (1 - positive_probability).alias("probability_negative"),
            positive_probability.alias("probability_positive"),
        )


def detach_training_summary(model: JavaModel) -> JavaModel:
    """Detach a model's training summary.

    The summary references the session and would be serialised with every scoring task, which
    fails in Spark 4.1 once the session has observed a metric.
    """
    model._java_obj.setSummary(model._new_java_obj("scala.Option.empty"))
    return model


class _LazyForestModel(RandomForestClassificationModel):
    """Wraps its trees in Python objects lazily, because wrapping takes longer than a small fit."""

    @property
    def trees(self):
        return super().trees


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model):
        return detach_training_summary(_LazyForestModel(java_model))


def _merge_forests(subforests: Sequence[_LazyForestModel]) -> _LazyForestModel:
    """Merge the trees of all subforests into a single standard MLlib forest."""
    first = subforests[0]
    package = "org.apache.spark.ml.classification"
    if len(subforests) == 1:
        return first
    trees = [tree for subforest in subforests for tree in subforest._java_obj.trees()]
    tree_class = getattr(_jvm(), f"{package}.DecisionTreeClassificationModel")
    constructor_args = (
        first._new_java_array(trees, tree_class),
        first.numFeatures,
        first.numClasses,
    )
    java_forest = getattr(_jvm(), f"{package}.RandomForestClassificationModel")(
        first.uid, *constructor_args
    )
    merged = first._copyValues(_LazyForestModel(java_forest)._resetUid(first.uid))._set(
        numTrees=len(trees)
    )
    merged._transfer_params_to_java()
    return merged


class TrainingSample:
    """A bounded sample of a matrix's labelled rows, cached inside a ``with`` block for many fits.

    Partitioning and row order depend only on the account ids, so a partition recomputed after
    executor loss is identical, as are its bootstrap samples.

    A fit's shuffle size is proportional to tree nodes times partitions, and both grow with the row
    count. ``n_concurrent_fits`` is the number of fits that run concurrently; the partition count
    of a single fit is divided among them.
    """

    def __init__(
        self, matrix: FeatureMatrix, max_rows: int, n_concurrent_fits: int = 1
    ):
        strata = Strata(matrix.frame)
        if not (strata.n_rows and matrix.names):
            message = f"{strata.n_rows} labelled rows, {len(matrix.names)} features"
            raise InsufficientDataError(message)
        enable_checkpoints(matrix.frame.sparkSession)
        self._n_rows = min(strata.n_rows, max_rows)
        n_partitions = math.ceil(
            self._n_rows / (_ROWS_PER_PARTITION * n_concurrent_fits)
        )
        negative_weight, positive_weight = strata.balancing_weights()
        # Column metadata saves MLlib one pass to count classes and another to count features.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        sampled = (
            matrix.imputed()
            .frame.where(strata.at_most(max_rows))
            .repartition(n_partitions, "account_id")
            .sortWithinPartitions("account_id")
            .select(
                F.col("target").cast("double").alias("label", metadata=label_metadata),
                F.when(F.col("target"), positive_weight)
                .otherwise(negative_weight)
                .alias("weight"),
                "features",
            )
        )
        self._matrix = FeatureMatrix(sampled, matrix.names)

    def __enter__(self) -> Self:
        self._matrix.frame.persist()
        return self

    def __exit__(self, *_) -> None:
        self._matrix.frame.unpersist()

    def vectors(self, feature_names: Sequence[str]) -> DataFrame:
        vector_metadata = {"ml_attr": {"num_attrs": len(feature_names)}}
        vector = array_to_vector(F.col("features")).alias(
            "vector", metadata=vector_metadata
        )
        return self._matrix.select(feature_names).frame.select(
            "label", "weight", vector
        )

    def groves(
        self, settings: ForestSettings, n_trees: int = TREES_PER_SUBFOREST
    ) -> list[ForestSettings]:
        """Split a forest's settings into independent subforests of at most ``n_trees`` trees.

        A forest with more trees starts with the same subforests. A small sample is not split,
        because its trees are small enough to train in a single fit.
        """
        if self._n_rows <= _ROWS_PER_PARTITION:
            return [settings]
        return [
            replace(
                settings,
                n_estimators=min(remaining, n_trees),
                seed=settings.seed + i * _SEED_STEP,
            )
            for i, remaining in enumerate(range(settings.n_estimators, 0, -n_trees))
        ]

    def fit_forest(
        self, feature_names: Sequence[str], settings: ForestSettings
    ) -> Classifier:
        estimator = _LazyForestClassifier(
            featuresCol="vector",
            numTrees=settings.n_estimators,
            maxDepth=settings.max_depth,
            minInstancesPerNode=max(settings.min_samples_split // 2, 1),
            featureSubsetStrategy="sqrt",
            seed=settings.seed,
            # Cache each row's node ids to avoid sending the partial trees with every task.
            cacheNodeIds=True,
            checkpointInterval=_LEVELS_PER_CHECKPOINT,
        )
        if settings.balanced:
            estimator.setWeightCol("weight")
        return Classifier(
            tuple(feature_names),
            PipelineModel([estimator.fit(self.vectors(feature_names))]),
        )

    def fit_in_groves(
        self,
        feature_names: Sequence[str],
        settings: ForestSettings,
        n_trees: int = TREES_PER_SUBFOREST,
    ) -> Classifier:
        """Fit subforests concurrently and merge them into one forest.

        Unlike adding partitions, this increases parallelism without increasing shuffle size.
        """
        spark = self._matrix.frame.sparkSession
        subforest_settings = self.groves(settings, n_trees)
        subforests = run_concurrently(
            spark,
            lambda params: self.fit_forest(feature_names, params),
            subforest_settings,
        )
        forest = _merge_forests([subforest.model.stages[0] for subforest in subforests])
        return Classifier(tuple(feature_names), PipelineModel([forest]))


def fit_forest(
    matrix: FeatureMatrix,
    settings: ForestSettings = ForestSettings(),
    trees_per_subforest: int | None = None,
) -> Classifier:
    """Fit a random forest on the labelled rows, optionally split into concurrent subforests."""
    n_trees = trees_per_subforest or settings.n_estimators
    n_subforests = math.ceil(settings.n_estimators / n_trees)
    with TrainingSample(matrix, settings.max_fit_rows, n_subforests) as sample:
        return sample.fit_in_groves(matrix.names, settings, n_trees)


def fit_boosted_trees(
    matrix: FeatureMatrix, settings: BoostingSettings = BoostingSettings()
) -> Classifier:
    """Fit gradient-boosted trees on the labelled rows."""
    estimator = GBTClassifier(
        featuresCol="vector",
        maxIter=settings.n_estimators,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )
    with TrainingSample(matrix, settings.max_fit_rows) as sample:
        model = estimator.fit(sample.vectors(matrix.names))
        return Classifier(matrix.names, PipelineModel([model]))
