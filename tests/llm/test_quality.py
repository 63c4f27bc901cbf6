"""Tests for the quality rules, the pairwise ranker and probability calibration."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lowtide.llm import jobs, quality_rules
from lowtide.llm.calibration import Calibration, fit_calibration
from lowtide.llm.corpus import read_table
from lowtide.llm.quality_ranking import (
    N_FEATURES,
    Ranker,
    RankerSettings,
    fit_quantile_threshold,
    with_quality_features,
    fit_ranker,
    fit_ranker_from_labels,
    sample_preference_pairs,
)
from lowtide.llm.quality_rules import (
    NgramSettings,
    apply_quality_rules,
    fit_ngram_classifier,
)
from lowtide.sources.scratch import stage
from tests.helpers import explain_plan
from tests.llm.brute_force import base_counts
from tests.llm.odd_rows import create_labelled_corpus, create_edge_case_documents, table


@pytest.fixture(scope="module")
def corpus(spark):
    return create_labelled_corpus(spark)


@pytest.fixture(scope="module")
def classifier(corpus):
    """Fit the classifier after running an Observation, as in a session that publishes tables."""
    corpus[0].observe(Observation(), F.count("*")).collect()
    return fit_ngram_classifier(*corpus, NgramSettings(hash_bits=14, max_fit_rows=120))


def test_counts_match_brute_force_on_edge_cases(spark, classifier):
    documents = create_edge_case_documents(spark, "KEPT", "n_words", "margin")
    scored_df = apply_quality_rules(documents, classifier)
    rows = scored_df.collect()
    assert len(rows) == documents.count() and len(set(scored_df.columns)) == len(
        scored_df.columns
    )
    for row in rows:
        assert base_counts(row.text).items() <= row.asDict().items()
        assert row.kept == (not row.base_failed and row.quality_probability >= 0.5)
        assert row["result"] == row["a.b"] == "mine"


def test_rules_filter_unseen_documents_in_single_pass(corpus, classifier):
    accepted_df = apply_quality_rules(corpus[0], classifier).where("kept")
    assert {row.doc_id for row in accepted_df.collect()} == {
        n for n in range(300) if n % 5
    }
    assert explain_plan(accepted_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in explain_plan(accepted_df)


def test_working_set_size_does_not_change_optimum(corpus, monkeypatch):
    ngram_settings = NgramSettings(hash_bits=7, penalty=0.05, iterations=100)
    margins = []
    for n_buckets in (128, 48):
        monkeypatch.setattr(quality_rules, "BUCKETS_PER_STEP", n_buckets)
        scored_df = apply_quality_rules(
            corpus[0], fit_ngram_classifier(*corpus, ngram_settings)
        )
        margins.append(scored_df.orderBy("doc_id").toPandas().margin)
    np.testing.assert_allclose(*margins, atol=0.02)


def test_only_base_rules_apply_without_both_classes(spark, corpus):
    documents, labels = corpus
    for input_df, train_labels in (
        (documents, labels.where("quality = 1")),
        (documents.limit(0), labels),
    ):
        scored_pdf = apply_quality_rules(
            input_df, fit_ngram_classifier(input_df, train_labels)
        ).toPandas()
        assert len(scored_pdf) == input_df.count() and scored_pdf.kept.all()


def test_quality_rules_job_agrees_with_labels(spark, source):
    scored_df = jobs.quality_rules(spark, source).join(
        read_table(spark, source, "documents"), "doc_id"
    )
    rows = scored_df.join(
        read_table(spark, source, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == 1000
    assert all(base_counts(row.text).items() <= row.asDict().items() for row in rows)
    eval_rows = [row for row in rows if row.quality is not None and not row.base_failed]
    assert np.mean([row.kept == row.quality for row in eval_rows]) > 0.98


def test_calibration_recovers_true_log_odds(spark):
    scores_df = spark.range(100_000).withColumn("score", F.randn(1))
    is_positive = F.rand(2) < Calibration(3.0, -1.0).probability(F.col("score"))
    calibration = fit_calibration(scores_df, F.col("score"), is_positive)
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (3, -1), abs=0.08
    )
    assert fit_calibration(scores_df, F.col("score"), F.lit(True)) == Calibration()


def test_ranker_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, N_FEATURES))
    weights = np.linspace(-1, 1, N_FEATURES)
    pairs = rng.integers(0, 500, (20_000, 2))
    first_wins = (
        features[pairs[:, 0]] - features[pairs[:, 1]]
    ) @ weights > rng.logistic(size=20_000)
    pairs = np.where(first_wins[:, None], pairs, pairs[:, ::-1]).tolist() + [
        (None, 1),
        (1, 999),
    ]
    ranker = fit_ranker(
        table(spark, enumerate(features), "doc_id bigint, features array<double>"),
        table(spark, pairs, "winner_id bigint, loser_id bigint"),
    )
    np.testing.assert_allclose(ranker.weights, weights, atol=0.12)


def test_ranker_classifies_unseen_documents_and_scores_edge_cases(spark, corpus):
    features_df = stage(with_quality_features(corpus[0]))
    ranker = fit_ranker_from_labels(features_df, corpus[1])
    assert ranker.reject_share == pytest.approx(0.2)
    assert all(
        row.predicted == (row.doc_id % 5 > 0)
        for row in ranker.classify(features_df).collect()
    )

    documents = create_edge_case_documents(
        spark, "features", "counts", "score", "utility"
    )
    rows = ranker.classify(with_quality_features(documents)).collect()
    assert len(rows) == documents.count() and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert {row.counts for row in rows} == {"mine"}


def test_quantile_threshold_caps_reject_share_and_never_splits_ties(spark):
    values = [1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    features_df = table(
        spark, enumerate(zip(values)), "doc_id bigint, features array<double>"
    )
    empty_labels = table(spark, [], "labels")
    for reject_share, n_rejected in ((0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1, 9)):
        ranker = fit_quantile_threshold(
            Ranker((1.0,)), features_df, empty_labels, reject_share
        )
        assert ranker.classify(features_df).where("predicted = 0").count() == n_rejected


def test_preference_pairs_are_capped_and_prefer_high_quality_documents(spark):
    labels = table(spark, [(n, n % 2, 0) for n in range(1000)], "labels")
    pairs = sample_preference_pairs(labels, RankerSettings(max_fit_pairs=200)).collect()
    assert 150 < len(pairs) <= 200 and {
        (winner_id % 2, loser_id % 2) for winner_id, loser_id in pairs
    } == {(1, 0)}


def test_ranker_accepts_all_documents_without_preference_pairs(corpus):
    documents, labels = corpus
    for input_df, train_labels in (
        (documents, labels.limit(0)),
        (documents.limit(0), labels),
    ):
        ranked_pdf = (
            fit_ranker_from_labels(with_quality_features(input_df), train_labels)
            .classify(with_quality_features(input_df))
            .toPandas()
        )
        assert len(ranked_pdf) == input_df.count() and ranked_pdf.predicted.all()


def test_ranking_job_predicts_held_out_labels(spark, source):
    ranked_df = jobs.quality_classifier(spark, source)
    result_pdf = ranked_df.join(
        read_table(spark, source, "labels"), "doc_id", "left"
    ).toPandas()
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (
        len(result_pdf) == 1000
        and (result_pdf.predicted == (result_pdf.score >= 0.7)).all()
    )
    held_out_pdf = result_pdf[result_pdf.held_out & result_pdf.quality.notna()]
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.96
