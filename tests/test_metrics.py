"""Test cutoffs against hand-computed values and approximate metrics against their error bounds."""

from __future__ import annotations

import pytest

from lowtide.operators import metrics
from lowtide.plans.evaluation import jobs
from lowtide.sources.scratch import create_local_frame
from tests.helpers import pairwise_auc, run_sql

SCORES_SCHEMA = "run_id int, probability_positive double, target boolean"
VALID_SCORES_CLAUSE = "FROM model_scores WHERE probability_positive BETWEEN 0 AND 1"


def test_tie_selects_highest_cutoff_and_scores_at_cutoff_are_predicted_negative(spark):
    rows = [(1, 0.9, True), (1, 0.7, False), (1, 0.5, True), (1, 0.1, False)]
    scores_df = create_local_frame(spark, rows, SCORES_SCHEMA)
    (actual,) = metrics.evaluate(scores_df, scores_df, ["run_id"]).collect()
    assert (actual.cutoff, actual.roc_auc) == (0.9, 0.75)
    assert (actual.tp, actual.fp, actual.tn, actual.fn, actual.f1) == (0, 0, 2, 2, 0.0)

    cutoffs_df = create_local_frame(
        spark, [(1, actual.cutoff)], "run_id int, cutoff double"
    )
    assert (
        metrics.compute_confusion_matrix(
            scores_df, cutoffs_df, ["run_id"], inclusive=True
        )
        .first()
        .tp
        == 1
    )


def test_approximate_auc_is_within_tolerance_for_each_run_and_fold(
    spark, source, odd_source
):
    for source_dir in (source, odd_source):
        scores = run_sql(
            source_dir,
            f"{VALID_SCORES_CLAUSE} AND target IS NOT NULL AND fold IN ('train', 'test')",
        )
        groups = dict(list(scores.to_pandas().groupby(["run_id", "fold"])))
        actual = jobs.approx_roc_auc(spark, source_dir).collect()
        assert len(actual) == len(groups)
        for run_id, fold, n_positive, n_negative, auc in actual:
            group = groups[run_id, fold]
            assert (n_positive, n_negative) == (
                group.target.sum(),
                (~group.target).sum(),
            )
            expected = pairwise_auc(group) if n_positive and n_negative else None
            assert auc == pytest.approx(expected, abs=0.002)


def test_approximate_auc_handles_tightly_clustered_scores(spark):
    scores_df = spark.range(200_000).selectExpr(
        "1 AS run_id",
        "id % 4 = 0 AS target",
        "0.5 + (pmod(hash(id), 5000) + if(target, 900, 0)) * 1e-13 AS probability_positive",
    )
    exact_auc = (
        metrics.roc_auc(metrics.compute_roc_points(scores_df, ["run_id"]), ["run_id"])
        .first()
        .roc_auc
    )
    approx_auc = metrics.approximate_auc(scores_df, ["run_id"]).first().roc_auc
    assert exact_auc > 0.6 and approx_auc == pytest.approx(exact_auc, abs=0.002)


def test_approximate_bucket_edges_are_observed_scores_within_rank_error(spark, source):
    scores_by_run = dict(
        list(
            run_sql(source, VALID_SCORES_CLAUSE)
            .to_pandas()
            .groupby("run_id")
            .probability_positive
        )
    )
    actual = jobs.approx_risk_bucket_edges(spark, source).collect()
    assert len(actual) == 10 * len(scores_by_run)
    for run_id, edge_no, n_scores, edge in actual:
        assert (
            n_scores == len(scores_by_run[run_id])
            and edge in scores_by_run[run_id].values
        )
        assert (scores_by_run[run_id] < edge).sum() <= (
            edge_no / 11 + 0.001
        ) * n_scores + 1
        assert (scores_by_run[run_id] <= edge).sum() >= (
            edge_no / 11 - 0.001
        ) * n_scores - 1
