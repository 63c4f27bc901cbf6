"""Tests for URL filter rules and character n-gram models. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from lowtide.llm import jobs
from lowtide.llm.definitions import URL_RULE_MATCHES_SQL
from lowtide.llm.url_filter import (
    UrlModelSettings,
    filter_urls,
    fit_url_model,
    match_rules,
    score_urls,
)
from lowtide.operators.lookups import BROADCAST_KEYS_SETTING
from tests.helpers import assert_same_rows, settings
from tests.llm.brute_force import LOWER_ASCII
from tests.llm.odd_rows import run_duckdb_query, table, add_conflicting_columns

WORDS_BY_VERDICT = {
    "allow": ("news", "wiki", "library", "science"),
    "block": ("casino", "pills", "bets", "win"),
}
NGRAM_ORDER = 3


def generate_labelled_urls(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (
            f"http://{'-'.join(rng.sample(words, 2))}.example/{rng.randrange(10**4)}",
            verdict,
        )
        for verdict, words in [*WORDS_BY_VERDICT.items()] * 100
    ]


def extract_ngrams(url: str | None) -> list[str]:
    padded = "\x02" * NGRAM_ORDER + (url or "").translate(LOWER_ASCII) + "\x03"
    return [
        padded[start : start + NGRAM_ORDER + 1]
        for start in range(len(padded) - NGRAM_ORDER)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1),
        *generate_labelled_urls(1)[:9],
        ("http://unjudged", None),
    ]
    return fit_url_model(
        table(spark, rows, "url string, verdict string"),
        UrlModelSettings(NGRAM_ORDER, 3),
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.ORG/en/12?x=/#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
        "http://example.org?q=/es/": ("example.org", "", None),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/"),
        "http://Ätelecom/de/\nx": ("Ätelecom", "/de/\nx", None),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
    }
    pages = add_conflicting_columns(
        table(spark, zip(expected), "url string"), "host", "rule"
    )
    actual = match_rules(pages, jobs.URL_RULES).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in actual} == expected
    assert all(row.verdict == jobs.URL_RULES.get(row.rule) for row in actual)
    assert match_rules(pages, {}).where("rule IS NOT NULL").isEmpty()


def test_log_ratios_match_reference_ngram_models(spark, model):
    next_char_counts = defaultdict(Counter)
    for url, verdict in set(generate_labelled_urls(1)):
        if int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), signed=True) % 5:
            for ngram, start in (
                (ngram, start)
                for ngram in extract_ngrams(url)
                for start in range(NGRAM_ORDER + 1)
            ):
                next_char_counts[verdict, ngram[start:-1]][ngram[-1]] += 1
    alphabet_size = (
        len(next_char_counts["allow", ""] | next_char_counts["block", ""]) + 1
    )

    def estimate_probability(verdict: str, ngram: str) -> float:
        counts = next_char_counts[verdict, ngram[:-1]]
        backoff_prob = (
            estimate_probability(verdict, ngram[1:]) if ngram[1:] else 1 / alphabet_size
        )
        smoothed_prob = (counts[ngram[-1]] + len(counts) * backoff_prob) / (
            counts.total() + len(counts) or 1
        )
        return smoothed_prob if counts.total() >= 3 else backoff_prob

    urls = [
        None,
        "",
        "",
        "HTTP://Casino.example/😀😀",
        "http://wiki.example/" + "ab" * 20_000,
    ]
    pages = add_conflicting_columns(
        table(spark, zip(urls), "url string"), "gram", "log_ratio"
    )
    with settings(spark, {BROADCAST_KEYS_SETTING: "2"}):
        actual = score_urls(pages, model).collect()
    assert Counter(row.url for row in actual) == Counter(urls)
    for row in actual:
        log_ratios = [
            math.log(
                estimate_probability("block", ngram)
                / estimate_probability("allow", ngram)
            )
            for ngram in extract_ngrams(row.url)
        ]
        assert (
            row.log_ratio == pytest.approx(np.mean(log_ratios)) and row.gram == "mine"
        )


def test_model_classifies_unseen_urls_unless_rule_matches(spark, model):
    pages = table(spark, generate_labelled_urls(2), "url string, wanted string")
    rows = filter_urls(pages, {"example/1": "allow"}, model).collect()
    assert all(row.verdict == ("allow" if row.rule else row.wanted) for row in rows)
    assert (
        np.mean([abs(row.block_probability - (row.wanted == "block")) for row in rows])
        < 0.1
    )


@pytest.mark.parametrize("rows", [[], generate_labelled_urls(1)[1::2]])
def test_model_allows_all_urls_without_both_classes(spark, rows):
    pages = table(spark, rows, "url string, verdict string")
    result_df = filter_urls(pages, {}, fit_url_model(pages)).select(
        "verdict", "block_probability"
    )
    assert result_df.collect() == [("allow", 0.5)] * len(rows)


def test_job_rule_matches_agree_with_reference_sql(spark, source):
    result_df = jobs.url_filter(spark, source)
    expected = run_duckdb_query(source, "pages", URL_RULE_MATCHES_SQL)
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert {row.verdict for row in result_df.where("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
