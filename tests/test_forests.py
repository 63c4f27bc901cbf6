"""Tests for random forest training, scoring and score explanations."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from lowtide.models.classifiers import TrainingSample, ForestSettings, fit_forest
from lowtide.operators.matrix import FeatureMatrix, MissingFeatureError
from lowtide.session import SMALL_GROUP_ROWS_SETTING
from tests.helpers import assert_same_rows, make_feature_matrix, pairwise_auc, settings

SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=20, max_depth=5)


def accounts(n_rows: int, seed: int) -> pd.DataFrame:
    """Generate accounts whose distress label depends on ``x`` and the interaction ``y * z``."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(n_rows, 4)), columns=["x", "noise", "y", "z"])
    pdf["target"] = pdf.x + pdf.y * pdf.z + rng.normal(0, 0.5, n_rows) > 1
    return pdf.assign(noise=pdf.noise.mask(pdf.noise > 1.5))


@pytest.fixture(scope="module")
def train(spark):
    return make_feature_matrix(spark, accounts(3000, 1))


@pytest.fixture(scope="module")
def unseen(spark):
    return make_feature_matrix(spark, accounts(2000, 2))


@pytest.fixture(scope="module")
def forest(train):
    return fit_forest(train, SMALL_FOREST_SETTINGS)


def test_forest_generalizes_to_unseen_accounts(train, unseen):
    deep_forest = fit_forest(train, ForestSettings(n_estimators=40, max_depth=8))
    assert pairwise_auc(deep_forest.score(unseen).toPandas()) > 0.9


def test_performance_settings_do_not_change_forest_scores(spark, train, unseen, forest):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "3", SMALL_GROUP_ROWS_SETTING: "300"}
    ):
        refitted_forest = fit_forest(
            train.transform(lambda df: df.repartition(5)), SMALL_FOREST_SETTINGS
        )
    assert_same_rows(refitted_forest.score(unseen), forest.score(unseen), tolerance=0)


def test_training_sample_is_stratified(train):
    with TrainingSample(train, 500) as sample:
        labels = sample.vectors(train.names).select("label").toPandas().label
    assert (len(labels), labels.sum()) == (
        500,
        round(accounts(3000, 1).target.mean() * 500),
    )


def test_single_class_training_set_gives_constant_score(train, unseen):
    scores_pdf = (
        fit_forest(train.where("target"), SMALL_FOREST_SETTINGS)
        .score(unseen)
        .toPandas()
    )
    assert set(scores_pdf.probability_positive) == {1.0}


def test_features_are_matched_by_name(forest, unseen):
    reordered = unseen.select(unseen.names[::-1])
    assert forest.score(reordered).collect() == forest.score(unseen).collect()
    with pytest.raises(MissingFeatureError, match="noise"):
        forest.score(unseen.select(["x", "y", "z"]))


def test_staged_feature_subset_supports_scoring_and_ratios(forest, unseen):
    extended = unseen.with_ratios([("x", "y")]).staged()
    assert_same_rows(
        *(forest.score(matrix).drop("features") for matrix in (extended, unseen))
    )
    subset_ratios = extended.select(["y", "x"]).imputed().ratios([("x", "y")])
    assert_same_rows(subset_ratios.frame, unseen.ratios([("x", "y")]).frame)


@pytest.fixture(scope="module")
def long_matrix(spark):
    columns = (
        "id AS account_id",
        "id % 3 = 0 AS target",
        "array(double(id % 7)) AS features",
    )
    return FeatureMatrix(spark.range(0, 27_000, 1, 12).selectExpr(*columns), ("x",))
