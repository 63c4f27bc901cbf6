"""Scheduler entry points for building the training set and running the full training cycle."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.config import AUC_GOAL, ColumnMapping, DistressRules, SelectionLimits
from lowtide.functions.feature_names import FeatureGrid
from lowtide.models.elimination import EliminationSettings, eliminate_features
from lowtide.models.registry import DEFAULT_MODEL_NAME, ModelRegistry
from lowtide.models.training import SearchSettings, TrainedModel, train_and_tune
from lowtide.operators.matrix import FeatureMatrix
from lowtide.operators.rolling import rolling_features
from lowtide.operators.sampling import InsufficientDataError, Strata
from lowtide.operators.selection import engineer_features
from lowtide.plans.extracts.jobs import clean_accounts, clean_transactions
from lowtide.plans.modelling.jobs import publish_drivers
from lowtide.plans.portfolio import find_cleaned_tables
from lowtide.plans.scoring.jobs import score_table
from lowtide.plans.workflow.stages import STAGE_TABLES, TrainingSetBuild
from lowtide.session import fits_broadcast
from lowtide.sources.scratch import scratch_scope, create_local_frame
from lowtide.sources.warehouse import Warehouse
from lowtide.sources.workspace import Layer, Workspace, publish

log = logging.getLogger(__name__)

# Alternative configuration: stricter distress thresholds, and cash withdrawals count as outflows.
STRICT_RULES = DistressRules(
    min_transactions=20,
    min_seniority_days=120,
    balance_floor=15000,
    duration_rows=30,
    history_days=180,
)
WITH_WITHDRAWALS = ColumnMapping(outflow_types=("outflow", "withdrawal"))
COMPACT_GRID = FeatureGrid(
    columns=("end_of_day_balance", "daily_amount_flow", "n_transactions"),
    windows=(7, 30, 90),
    statistics=("mean", "std", "min", "max", "sum"),
    aggregations=("mean", "std", "min", "max", "sum"),
)


@dataclass(frozen=True)
class CycleSettings:
    """Configuration for a training cycle."""

    rules: DistressRules = DistressRules()
    limits: SelectionLimits = SelectionLimits()
    elimination: EliminationSettings = EliminationSettings()
    search: SearchSettings = SearchSettings()
    auc_goal: float = AUC_GOAL
    model_name: str = DEFAULT_MODEL_NAME
    namespace: str | None = None
    mapping: ColumnMapping = ColumnMapping()
    grid: FeatureGrid = FeatureGrid()


class CycleOutcome(NamedTuple):
    """Result of one training cycle. The AUC is None if no model was trained."""

    balance_rows: int
    trained: bool
    training_accounts: int
    positive_accounts: int
    roc_auc_validation: float | None
    promoted: bool
    scored_accounts: int


def build_training_set(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    rules: DistressRules = DistressRules(),
    mapping: ColumnMapping = ColumnMapping(),
) -> DataFrame:
    """Build missing or stale stages; report each stage's size and the attempt that wrote it."""
    build = TrainingSetBuild(
        source, workspace or Workspace.new(spark), rules, mapping=mapping
    )
    with scratch_scope(spark):
        build.run()
    stage_stats = [
        table.read().agg(
            F.lit(name).alias("stage"),
            F.lit(table.notes()["attempt_no"]).alias("attempt_no"),
            F.count("*").alias("num_rows"),
            F.count_distinct("account_id").alias("num_accounts"),
        )
        for name, table in zip(STAGE_TABLES, map(build.table, STAGE_TABLES))
    ]
    return reduce(DataFrame.union, stage_stats)


def configured_training_matrix(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    rules: DistressRules = STRICT_RULES,
    mapping: ColumnMapping = WITH_WITHDRAWALS,
    grid: FeatureGrid = COMPACT_GRID,
) -> DataFrame:
    """Publish every stage, from cleaned tables to labelled features, with the given configuration.

    ``source`` is either a layer with cleaned tables, such as a primary snapshot, or a folder of
    raw extracts, which are first cleaned and written to the elaboration layer.
    """
    workspace = workspace or Workspace.new(spark)
    if not find_cleaned_tables(spark, source):
        clean_transactions(spark, source, workspace)
        clean_accounts(spark, source, workspace)
        source = workspace.path(Layer.ELABORATION)
    build = TrainingSetBuild(
        source, workspace, rules, reuse_earlier=False, mapping=mapping
    )
    with scratch_scope(spark):
        build.run()
        labels = build.table("training_core").read().join(build.windows, "account_id")
        if fits_broadcast(build.windows):
            labels = F.broadcast(labels)
        history = build.table("training_history")
        matrix = rolling_features(
            history.read(), grid.features, history.profile().num_rows
        )
        columns = ("account_id", "feature_name", "target", "t0", "t1", "value")
        feature_values = matrix.labelled(labels).to_long().select(*columns)
        return publish(feature_values, workspace, Layer.FEATURES, "training_matrix")


def run_cycle(
    source: str, workspace: Workspace, settings: CycleSettings = CycleSettings()
) -> CycleOutcome:
    """Rebuild balances, retrain if needed, promote a model that meets the AUC goal, and score."""
    workspace.create_layers()
    registry = ModelRegistry(workspace, settings.auc_goal)
    build = TrainingSetBuild(
        source, workspace, settings.rules, reuse_earlier=False, mapping=settings.mapping
    )
    auc, n_scored = None, 0

    with scratch_scope(workspace.spark):
        build.run(last_stage="balance_preprocessing")
        needs_training = registry.needs_training(settings.model_name)
        if needs_training:
            build.run()
            try:
                model = _train(build, settings)
            except InsufficientDataError as exc:
                log.warning("no model was trained: %s", exc)
            else:
                registry.record(settings.model_name, model)
                auc = model.roc_auc_validation
        promoted = auc is not None and auc >= settings.auc_goal

        if promoted or not needs_training:
            # Using the report also recovers a qualifying run that was interrupted before promotion.
            registry.promote(registry.report.read())
            features_df = workspace.table(Layer.FEATURES, "training_drivers").read()
            champion = registry.load_champion(settings.model_name)
            n_scored = score_table(champion, features_df, workspace).count()

    Warehouse.of(workspace, settings.namespace).register_layers(workspace)
    strata = Strata(build.table("training_core").read())
    n_rows = build.table("balance_preprocessing").profile().num_rows
    return CycleOutcome(
        n_rows,
        needs_training,
        strata.n_rows,
        strata.counts[True],
        auc,
        promoted,
        n_scored,
    )


def _train(build: TrainingSetBuild, settings: CycleSettings) -> TrainedModel:
    history = build.table("training_history").read()
    features = engineer_features(
        history, settings.grid.features, limits=settings.limits
    )
    features_df = publish(
        features.to_columns(), build.workspace, Layer.FEATURES, "training_features"
    )
    labels = build.table("training_core").read()
    matrix = (
        FeatureMatrix.from_columns(features_df, features.names)
        .labelled(labels)
        .staged()
    )
    selected_features = matrix.select(
        eliminate_features(matrix, settings.elimination).chosen.names
    )
    publish_drivers(selected_features, build.workspace)
    return train_and_tune(selected_features, settings.search)


def continuous_training_run(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    settings: CycleSettings = CycleSettings(),
    n_runs: int = 2,
) -> DataFrame:
    """Run consecutive cycles in one workspace, as a scheduler would; return one row per cycle."""
    workspace = workspace or Workspace.new(spark)
    outcomes = [
        (n, *run_cycle(source, workspace, settings)) for n in range(1, n_runs + 1)
    ]
    schema = (
        "run_no int, balance_rows bigint, trained boolean, training_accounts bigint, "
        "positive_accounts bigint, roc_auc_validation double, promoted boolean, "
        "scored_accounts bigint"
    )
    return create_local_frame(spark, outcomes, schema)


def training_cycle(
    spark: SparkSession,
    source: str,
    workspace: Workspace,
    settings: CycleSettings = CycleSettings(),
) -> DataFrame:
    """Run one scheduled cycle: rebuild balances, retrain and promote if needed, and score."""
    return continuous_training_run(spark, source, workspace, settings, n_runs=1).drop(
        "run_no"
    )
