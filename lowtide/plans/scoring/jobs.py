"""Jobs that score accounts and ingest the scoring service's results and requests."""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.config import ColumnMapping, DistressRules
from lowtide.functions.feature_names import SERVING_FEATURES
from lowtide.models.classifiers import Classifier, ForestSettings, fit_forest
from lowtide.models.registry import DEFAULT_MODEL_NAME, ModelRegistry
from lowtide.operators import scoring_lines
from lowtide.operators.matrix import FeatureMatrix
from lowtide.operators.scans import rank_descending
from lowtide.operators.scoring_lines import PROBABILITY_COLUMNS
from lowtide.plans.features.jobs import read_archive
from lowtide.plans.portfolio import Portfolio
from lowtide.sources import files
from lowtide.sources.inputs import input_path, read_input
from lowtide.sources.scratch import create_local_frame, stage
from lowtide.sources.shards import stream_shards
from lowtide.sources.workspace import Layer, Workspace, publish
from lowtide.streaming.deliveries import Inbox, MicroBatch, start_stream

SERVING_FOREST_SETTINGS = ForestSettings(n_estimators=50, max_depth=7)

PREDICTIONS_TABLE = (Layer.OUTPUT, "predictions")


def train_serving_model(
    spark: SparkSession,
    source: str,
    workspace: Workspace,
    model_name: str = DEFAULT_MODEL_NAME,
) -> None:
    """Train a random forest on the archive's serving features and save it as ``model_name``."""
    forest = fit_forest(
        read_archive(spark, source, SERVING_FEATURES), SERVING_FOREST_SETTINGS
    )
    ModelRegistry(workspace).save(model_name, forest)


def to_prediction_rows(results: DataFrame) -> DataFrame:
    """Convert scores with a ``batch_name`` to the predictions schema, with a shared timestamp."""
    line_id = (
        F.col("line_id") if "line_id" in results.columns else F.lit(None).cast("long")
    )
    now = F.current_timestamp().alias("scoring_datetime")
    return results.select(
        line_id.alias("line_id"), "batch_name", "account_id", *PROBABILITY_COLUMNS, now
    )


def score_table(
    classifier: Classifier, features_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Score a wide feature table as one batch, then append and return its predictions.

    The batch is also written as JSON Lines shards in the scoring service's format.
    """
    batch_name = f"batch-{time.time_ns()}"
    scored = stage(
        classifier.score(
            FeatureMatrix.from_columns(features_df, classifier.feature_names)
        )
    )
    shards_path = workspace.artifact_path("scoring", batch_name, "results")
    scoring_lines.format_results(scored).write.json(shards_path)
    results = scored.withColumn("batch_name", F.lit(batch_name))
    return workspace.table(*PREDICTIONS_TABLE).append(to_prediction_rows(results))


def batch_scoring(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train and save a model, reload it by name, and append its scores for the whole archive."""
    workspace = workspace or Workspace.new(spark)
    train_serving_model(spark, source, workspace)
    classifier = ModelRegistry(workspace).load(DEFAULT_MODEL_NAME)
    # Infer the schema: with an explicit one, a missing feature column would be read as nulls.
    features_df = spark.read.parquet(input_path(source, "feature_archive"))
    return score_table(classifier, features_df, workspace).select(
        "account_id", *PROBABILITY_COLUMNS
    )


def score_primary_accounts(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    rules: DistressRules = DistressRules(),
    mapping: ColumnMapping = ColumnMapping(),
) -> DataFrame:
    """Publish the current primary accounts, ranked by their probability of distress."""
    workspace = workspace or Workspace.new(spark)
    train_serving_model(spark, source, workspace)
    classifier = ModelRegistry(workspace).load(DEFAULT_MODEL_NAME)

    portfolio = Portfolio.load(
        spark, source, rules, reread_history=True, mapping=mapping
    )
    scored = classifier.score(portfolio.current_matrix(classifier.feature_names))
    scored = stage(scored.drop("probability_negative"))
    ranked = rank_descending(
        scored, [], "probability_positive", "account_id", "risk_rank"
    )
    return publish(ranked, workspace, Layer.SCORING, "primary_account_ranking")


def load_predictions(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Append valid result lines that are not yet loaded, and quarantine invalid ones.

    Returns all predictions loaded from result lines, including those from earlier runs.
    """
    workspace = workspace or Workspace.new(spark)
    lines = scoring_lines.filter_result_lines(
        read_input(spark, source, "scoring_lines")
    )
    # Keep the payload only for rejected lines, to minimize the deduplication shuffle.
    results = scoring_lines.parse_results(lines).withColumn(
        "payload", F.when(~F.col("is_valid"), F.col("payload"))
    )
    results = stage(results.distinct())
    rejected = results.where(~F.col("is_valid")).select(*lines.columns)
    workspace.table(Layer.OUTPUT, "rejected_results").append_new(rejected, ["line_id"])
    predictions = workspace.table(*PREDICTIONS_TABLE)
    predictions.append_new(to_prediction_rows(results.where("is_valid")), ["line_id"])
    return (
        predictions.read().where(F.col("line_id").isNotNull()).drop("scoring_datetime")
    )


def load_result_shards(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest the scoring service's JSON Lines shards and return all predictions loaded from them.

    ``source`` has one folder per batch, and shards must be written to it atomically. Each file
    is loaded exactly once, even if it arrives late. Invalid lines are quarantined.
    """
    workspace = workspace or Workspace.new(spark)
    predictions = workspace.table(*PREDICTIONS_TABLE)
    results = scoring_lines.parse_results(stream_shards(spark, source, "results"))

    def process_batch(batch: MicroBatch) -> None:
        rejected = batch.rows.where(~F.col("is_valid")).select("batch_name", "payload")
        batch.append(workspace.table(Layer.OUTPUT, "rejected_shard_lines"), rejected)
        batch.append(predictions, to_prediction_rows(batch.rows.where("is_valid")))

    stream_name = f"shards_{hashlib.sha1(files.join(source).encode()).hexdigest()[:12]}"
    start_stream(
        results, Inbox(source), workspace, stream_name, process_batch
    ).awaitTermination()
    if not predictions.exists():
        predictions.append(
            to_prediction_rows(create_local_frame(spark, [], results.schema.toDDL()))
        )
    batches = create_local_frame(
        spark, zip(files.list_names(spark, source)), "batch_name string"
    )
    source_predictions = predictions.read().join(batches, "batch_name", "left_semi")
    return source_predictions.select("batch_name", "account_id", *PROBABILITY_COLUMNS)


def risk_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank accounts by their latest distress probability, overall and within each district."""
    lines = scoring_lines.filter_result_lines(
        read_input(spark, source, "scoring_lines")
    )
    latest_scores = scoring_lines.get_latest_scores(
        scoring_lines.parse_results(lines).where("is_valid")
    )
    return scoring_lines.rank_accounts(
        latest_scores, read_input(spark, source, "bank_account")
    )


def align_scoring_requests(
    spark: SparkSession, source: str, workspace: Workspace | None = None
) -> DataFrame:
    """Validate request instances, align them to the model's features, and quarantine bad lines."""
    lines = scoring_lines.filter_request_lines(
        read_input(spark, source, "scoring_lines")
    )
    instances = stage(scoring_lines.align_requests(lines, SERVING_FEATURES).distinct())
    malformed = instances.where(F.col("instance_no").isNull()).select("line_id")
    publish(malformed, workspace, Layer.OUTPUT, "rejected_requests")
    return instances.where(F.col("instance_no").isNotNull())
