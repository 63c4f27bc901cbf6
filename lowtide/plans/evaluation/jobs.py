"""Jobs that evaluate the stored scores of all training runs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.operators import metrics
from lowtide.operators.scans import rank_descending
from lowtide.sources.inputs import read_input
from lowtide.sources.scratch import stage

N_RISK_BUCKETS = 11

_RUN_KEYS = ["run_id"]
_RUN_FOLD_KEYS = ["run_id", "fold"]


def _read_scores(spark: SparkSession, source: str, *folds: str) -> DataFrame:
    return metrics.filter_valid_scores(
        read_input(spark, source, "model_scores"), *folds
    )


def roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the full ROC curve for each run and fold."""
    roc_df = metrics.compute_roc_points(
        _read_scores(spark, source, "train", "test"), _RUN_FOLD_KEYS
    )
    return roc_df.select(*_RUN_FOLD_KEYS, "threshold", "tp", "fp", "tpr", "fpr")


def optimal_cutoff(spark: SparkSession, source: str) -> DataFrame:
    """Find the decision threshold that maximizes Youden's J on each run's training scores."""
    return metrics.compute_youden_cutoffs(
        metrics.compute_roc_points(_read_scores(spark, source, "train"), _RUN_KEYS),
        _RUN_KEYS,
    )


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute each run's confusion matrix on the test set at its optimal cutoff."""
    return metrics.compute_confusion_matrix(
        _read_scores(spark, source, "test"), optimal_cutoff(spark, source), _RUN_KEYS
    )


def binary_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each run's test AUC, precision, recall and F-scores, and rank the runs by AUC."""
    train_df = _read_scores(spark, source, "train")
    test_df = _read_scores(spark, source, "test")
    metrics_df = stage(
        metrics.evaluate(train_df, test_df, _RUN_KEYS).drop(
            "cutoff", "tp", "fp", "tn", "fn"
        )
    )
    ranked_df = rank_descending(metrics_df, [], "roc_auc", "run_id", "auc_rank")
    return ranked_df.withColumn("auc_rank", F.col("auc_rank").cast("int"))


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute each run's per-class and average test precision, recall and F1 at a 0.5 cutoff."""
    return metrics.build_classification_report(
        _read_scores(spark, source, "test"), _RUN_KEYS
    )


def risk_buckets(
    spark: SparkSession, source: str, n_buckets: int = N_RISK_BUCKETS
) -> DataFrame:
    """Bin each run's test scores into exact quantile buckets and flag the high-risk ones."""
    cutoffs_df = optimal_cutoff(spark, source)
    return metrics.build_risk_buckets(
        _read_scores(spark, source, "test"), cutoffs_df, _RUN_KEYS, n_buckets
    )


def approx_risk_bucket_edges(
    spark: SparkSession, source: str, n_buckets: int = N_RISK_BUCKETS
) -> DataFrame:
    """Estimate each run's inner bucket edges from all of its scores, including unlabelled ones."""
    scores_df = read_input(spark, source, "model_scores").where(
        F.col(metrics.SCORE_COLUMN).between(0, 1)
    )
    return metrics.approximate_quantile_edges(scores_df, _RUN_KEYS, n_buckets)


def approx_roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute a low-cost approximate AUC for each run and fold, for monitoring."""
    return metrics.approximate_auc(
        _read_scores(spark, source, "train", "test"), _RUN_FOLD_KEYS
    )
