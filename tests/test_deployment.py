"""Tests for champion model deployment, out-of-time validation and cross-layer jobs."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lowtide.functions.feature_names import SERVING_FEATURES, FeatureGrid
from lowtide.models.classifiers import fit_forest
from lowtide.plans.definitions import definition
from lowtide.plans.extracts.jobs import publish_primary_snapshot
from lowtide.plans.workflow.jobs import configured_training_matrix
from lowtide.sources.workspace import Layer, Workspace
from tests.helpers import assert_same_rows

DRIVERS = [
    SERVING_FEATURES[8],
    "no name",
    f"{SERVING_FEATURES[0]}_ratio_{SERVING_FEATURES[4]}",
]


def make_run_row(
    run_id: int, name: str, auc: float, drivers: list[str] | None = DRIVERS
) -> tuple:
    return run_id, name, auc, 0.5, datetime(2024, 1, run_id), "random_forest", drivers


def test_builds_training_matrix_from_primary_snapshot(spark, odd_source, workspace):
    publish_primary_snapshot(spark, odd_source, workspace, date(1996, 10, 1))
    grid = FeatureGrid(["n_transactions"], [5], ["max"], ["max"])
    training_workspace = Workspace.new(spark)
    matrix_df = configured_training_matrix(
        spark, workspace.path(Layer.PRIMARY), training_workspace, grid=grid
    )
    history_df = training_workspace.table(Layer.ELABORATION, "eod_balance").read()
    assert history_df.agg(F.max("balance_date")).first()[0] == date(1996, 9, 30)
    assert (
        matrix_df.count()
        == training_workspace.table(Layer.PROCESSING, "core_training").read().count()
        > 0
    )
