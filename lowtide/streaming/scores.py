"""Streaming queries that maintain tables from the scoring service's request and result lines."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lowtide.models.registry import DEFAULT_MODEL_NAME, ModelRegistry
from lowtide.operators import scoring_lines
from lowtide.operators.matrix import FeatureMatrix
from lowtide.sources.workspace import Layer, Workspace
from lowtide.streaming.deliveries import Inbox, MicroBatch, start_stream

LATEST_SCORES_TABLE = (Layer.OUTPUT, "latest_scores")
REJECTED_RESULTS_TABLE = (Layer.OUTPUT, "rejected_streamed_results")
RESPONSES_TABLE = (Layer.OUTPUT, "responses")
REJECTED_REQUESTS_TABLE = (Layer.OUTPUT, "rejected_streamed_requests")


def track_latest_scores(inbox: Inbox, workspace: Workspace) -> StreamingQuery:
    """Upsert each account's latest prediction; an older, late-arriving line only adds to the count.

    Scores are kept in Spark's state store, so a delivery only reads and writes the state of the
    accounts it contains.
    """
    lines = scoring_lines.filter_result_lines(
        inbox.read(workspace.spark, "scoring_lines")
    )
    results = scoring_lines.parse_results(lines)
    valid_df = (
        results.where("is_valid")
        .drop("payload", "file_name")
        .dropDuplicates(["line_id"])
    )
    invalid_df = (
        results.where("NOT is_valid").select(*lines.columns).dropDuplicates(["line_id"])
    )
    latest_scores = scoring_lines.get_latest_scores(valid_df)

    def process_batch(batch: MicroBatch) -> None:
        is_rejected = F.isnull("account_id")
        rejected_df = batch.rows.where(is_rejected)
        updated_df = batch.rows.where(~is_rejected)
        batch.append(
            workspace.table(*REJECTED_RESULTS_TABLE), rejected_df.select(*lines.columns)
        )
        batch.upsert(
            workspace.table(*LATEST_SCORES_TABLE),
            updated_df.select(*latest_scores.columns),
            ["account_id"],
        )

    combined_df = latest_scores.unionByName(invalid_df, allowMissingColumns=True)
    return start_stream(
        combined_df, inbox, workspace, "latest_scores", process_batch, "update"
    )


def score_requests(
    inbox: Inbox, workspace: Workspace, model_name: str = DEFAULT_MODEL_NAME
) -> StreamingQuery:
    """Score every valid instance of every request exactly once with the champion model.

    Invalid instances and unparseable lines (which have a null ``instance_no``) are written to the
    rejected requests table.
    """
    classifier = ModelRegistry(workspace).load_for_serving(model_name)
    key_columns = ("line_id", "instance_no")

    def process_batch(batch: MicroBatch) -> None:
        invalid_df = batch.rows.where(~F.col("is_valid")).select(*key_columns)
        batch.append(workspace.table(*REJECTED_REQUESTS_TABLE), invalid_df)
        features = FeatureMatrix(batch.rows.where("is_valid"), classifier.feature_names)
        responses = classifier.score(features).select(
            *key_columns, "account_id", *scoring_lines.PROBABILITY_COLUMNS
        )
        batch.append(workspace.table(*RESPONSES_TABLE), responses)

    lines = scoring_lines.filter_request_lines(
        inbox.read(workspace.spark, "scoring_lines")
    )
    instances = scoring_lines.align_requests(
        lines.dropDuplicates(["line_id"]), classifier.feature_names
    )
    return start_stream(instances, inbox, workspace, "responses", process_batch)
