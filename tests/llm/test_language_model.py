"""Test the class bigram model against reference formulas and a language with known word classes."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from lowtide.llm import jobs
from lowtide.llm.corpus import read_table
from lowtide.llm.language_model import (
    END,
    N_SPECIAL_TOKENS,
    UNLISTED,
    ClassModelSettings,
    fit_class_model,
    score_texts,
)
from lowtide.llm.word_classes import log_likelihood, compute_move_gains
from tests.helpers import assert_same_rows
from tests.llm.brute_force import split_lowercase_words
from tests.llm.odd_rows import create_edge_case_documents, create_texts_df

SMALL_MODEL_SETTINGS = ClassModelSettings(
    n_classes=4, min_count=2, sweeps=2, broadcast_words=200
)


def tokenize(text: str | None) -> list[str | None]:
    return [*split_lowercase_words(text), None]


def get_word_classes(model) -> dict[str | None, int]:
    listed_classes = dict(
        zip(model.listed_words.to_pylist(), model.classes[N_SPECIAL_TOKENS:])
    )
    other_classes = {row.word: row["class"] for row in model.other_words.collect()}
    return listed_classes | other_classes | {None: END}


def compute_unigram_stats(text: str | None, token_counts: Counter) -> tuple:
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
    score = sum(
        math.log10((token_counts[token] + 0.1) / smoothed_total)
        for token in tokenize(text)
    )
    return (
        len(tokenize(text)),
        sum(token in token_counts for token in tokenize(text)),
        score,
    )


@pytest.fixture(scope="module")
def documents(spark):
    return create_edge_case_documents(spark, "word", "score", "row_no")


@pytest.fixture(scope="module")
def model(documents):
    return fit_class_model(
        documents.where("doc_id IS DISTINCT FROM 8"), SMALL_MODEL_SETTINGS
    )


def test_scores_match_class_bigram_formula(documents, model):
    rows = documents.collect()
    train_tokens = [
        token for row in rows if row.doc_id != 8 for token in tokenize(row.text)
    ]
    class_by_word = get_word_classes(model)
    token_counts = Counter(train_tokens)
    class_totals = Counter({UNLISTED: 0.1})
    for token, count in token_counts.items():
        class_totals[class_by_word.get(token, UNLISTED)] += count + 0.1
    pair_counts = Counter(
        pairwise(class_by_word.get(token, UNLISTED) for token in [None, *train_tokens])
    )
    assert pair_counts == {
        pair: count for pair, count in np.ndenumerate(model.class_pairs) if count
    }
    transitions = model.transitions
    np.testing.assert_allclose(transitions.sum(axis=1), 1)

    def compute_expected_score(text: str | None) -> float:
        class_ids = [
            class_by_word.get(token, UNLISTED) for token in [None, *tokenize(text)]
        ]
        steps = zip(pairwise(class_ids), tokenize(text))
        return sum(
            math.log10(
                transitions[pair] * (token_counts[token] + 0.1) / class_totals[pair[1]]
            )
            for pair, token in steps
        )

    actual = score_texts(documents, model).select(
        "n_tokens", "n_known", "base_score", "score"
    )
    expected = [
        (
            *compute_unigram_stats(row.text, token_counts),
            compute_expected_score(row.text),
        )
        for row in rows
    ]
    np.testing.assert_allclose(sorted(actual.collect()), sorted(expected))


def test_scores_are_independent_of_broadcast_size(documents, model):
    train_df = documents.where("doc_id IS DISTINCT FROM 8").repartition(3)
    large_broadcast_model = fit_class_model(
        train_df, replace(SMALL_MODEL_SETTINGS, broadcast_words=10**6)
    )
    assert (
        model.other_words.count() > 500
        and large_broadcast_model.other_words.count() == 1
    )
    assert_same_rows(
        score_texts(documents, large_broadcast_model), score_texts(documents, model)
    )


def test_clusters_every_word_in_large_vocabulary(spark):
    text = " ".join(f"word{i}" for i in range(21_000))
    fitted_model = fit_class_model(
        create_texts_df(spark, [text] * 10), ClassModelSettings(sweeps=1)
    )
    assert (
        sum(
            class_id >= N_SPECIAL_TOKENS
            for class_id in get_word_classes(fitted_model).values()
        )
        == 21_000
    )
    assert (
        fitted_model.class_pairs[N_SPECIAL_TOKENS:, N_SPECIAL_TOKENS:].sum()
        == 10 * 20_999
    )


@pytest.mark.parametrize("broadcast_words", [0, 200])
def test_clustering_eligibility_depends_only_on_word_frequency(spark, broadcast_words):
    long_word = "x" * 100
    corpus = create_texts_df(spark, [f"a {long_word} {long_word} b", "b once a"])
    fitted_model = fit_class_model(
        corpus, replace(SMALL_MODEL_SETTINGS, broadcast_words=broadcast_words)
    )
    assert fitted_model.class_pairs[UNLISTED].sum() == 1
    clustered_words = {
        word
        for word, class_id in get_word_classes(fitted_model).items()
        if class_id >= N_SPECIAL_TOKENS
    }
    assert clustered_words == {"a", "b", long_word}


def test_empty_training_set_makes_all_tokens_unknown(documents):
    empty_model = fit_class_model(documents.limit(0))
    rows = score_texts(documents, empty_model).collect()
    assert {(row.n_known, row.base_score) for row in rows} == {(0, 0)}
    assert all(-math.inf < row.score < 0 for row in rows)
    assert score_texts(documents.limit(0), empty_model).isEmpty()


def test_move_gain_equals_change_in_log_likelihood():
    rng = np.random.default_rng(0)
    bigrams = rng.integers(0, 9, (12, 12)).astype(float)
    classes = rng.integers(0, 4, 12)

    def count_pairs_after_moving_first_word(target_class: int) -> np.ndarray:
        membership = np.eye(4)[[target_class, *classes[1:]]]
        return membership.T @ bigrams @ membership

    other_membership = np.eye(4)[classes[1:]]
    current_pairs = count_pairs_after_moving_first_word(classes[0])
    gains = compute_move_gains(
        current_pairs,
        classes[0],
        bigrams[1:, 0] @ other_membership,
        bigrams[0, 1:] @ other_membership,
        bigrams[0, 0],
    )
    new_log_likelihoods = [
        log_likelihood(count_pairs_after_moving_first_word(target_class))
        for target_class in range(4)
    ]
    np.testing.assert_allclose(
        gains, new_log_likelihoods - log_likelihood(current_pairs), atol=1e-9
    )


def test_model_learns_parts_of_speech_and_word_order(spark):
    rng = random.Random(0)
    pos_tags = ("article", "noun", "verb")
    sentences = [
        " ".join(f"{tag}{rng.randrange(8)}" for tag in pos_tags * 2) for _ in range(300)
    ]
    fitted_model = fit_class_model(
        create_texts_df(spark, sentences), ClassModelSettings(n_classes=6)
    )
    assignments = zip(
        fitted_model.classes[N_SPECIAL_TOKENS:], fitted_model.listed_words.to_pylist()
    )
    class_tag_pairs = {(class_id, word[:-1]) for class_id, word in assignments}
    assert len(class_tag_pairs) == len(dict(class_tag_pairs))
    unseen_df = create_texts_df(spark, ["article1 noun2 verb3", "verb3 noun2 article1"])
    grammatical, ungrammatical = (
        score_texts(unseen_df, fitted_model).orderBy("doc_id").collect()
    )
    assert grammatical.base_score == pytest.approx(ungrammatical.base_score)
    assert grammatical.score > grammatical.base_score > ungrammatical.score


def test_scoring_job_beats_unigram_baseline_on_held_out_documents(spark, source):
    documents = {
        row.doc_id: row.text for row in read_table(spark, source, "documents").collect()
    }
    held_out_ids = {
        doc_id for doc_id in documents if zlib.crc32(b"%d" % doc_id) % 10 == 0
    }
    token_counts = Counter(
        token
        for doc_id in documents.keys() - held_out_ids
        for token in tokenize(documents[doc_id])
    )
    scores = jobs.class_lm_scoring(spark, source).toPandas()
    assert set(scores.doc_id[scores.held_out]) == held_out_ids
    assert set(scores.train_tokens) == {token_counts.total()}
    expected = [
        compute_unigram_stats(documents[doc_id], token_counts)
        for doc_id in scores.doc_id
    ]
    np.testing.assert_allclose(scores[["n_tokens", "n_known", "base_score"]], expected)
    assert len(scores) == len(documents)
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9
