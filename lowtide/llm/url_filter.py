"""URL filtering: host and path rules first, then a ratio of two character language models.

One variable-order Markov model is trained on allowed URLs and one on blocked URLs. Each predicts
a character from the longest context that meets a minimum count, with Witten-Bell smoothing
towards shorter contexts. A URL's score is its per-character log-likelihood ratio, calibrated on
held-out URLs. The n-gram counts stay in a DataFrame, so they need not fit in memory.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.functions.arrays import constant_array
from lowtide.llm.calibration import Calibration, fit_calibration
from lowtide.llm.corpus import flatten_row_and_result, sanitize_text
from lowtide.operators.lookups import look_up
from lowtide.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
START, END = "\x02", "\x03"
CALIBRATION_FOLDS = 5
# Counts per string and verdict: occurrences as an n-gram, occurrences as a context, and the
# number of distinct characters that followed it.
COUNT_TYPES = ("seen", "followed", "variety")


@dataclass(frozen=True)
class UrlModelSettings:
    """Maximum context length, and the minimum number of occurrences for a context to be used."""

    max_order: int = 5
    min_context_count: int = 3


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL model.

    ``counts`` holds each string's ``COUNT_TYPES`` for both verdicts, and its total count ``n``.
    """

    counts: DataFrame
    alphabet_size: int
    settings: UrlModelSettings
    calibration: Calibration = Calibration()


def match_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its matching ``rule``, and the rule's ``verdict``.

    ``rules`` maps patterns like ``example.org/en/`` to allow or block. A rule matches its host and
    all subdomains by path prefix. The longest rule takes precedence, with ties broken by the
    longer host. If no rule matches, ``rule`` and ``verdict`` are null. Host and path are empty if
    the URL is null or has no ``://``.
    """
    if set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is '{ALLOW}' or '{BLOCK}'")
    parsed_rules = [
        {"rule": rule, "host": host.lower(), "path": slash + path, "verdict": verdict}
        for rule, verdict in rules.items()
        for host, slash, path in [rule.partition("/")]
    ]
    parsed_rules.sort(key=lambda rule: (-len(rule["rule"]), -len(rule["host"])))
    rules_array = constant_array(
        parsed_rules, "struct<rule:string, host:string, path:string, verdict:string>"
    )

    def matches_url(rule: Column) -> Column:
        url_host, rule_host = (
            F.concat(F.lit("."), host) for host in (F.col("host"), rule["host"])
        )
        return url_host.endswith(rule_host) & F.col("path").startswith(rule["path"])

    host, path = (
        F.regexp_extract(sanitize_text("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("rule", F.get(F.filter(rules_array, matches_url), 0))
        .withColumns({"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")})
    )


def fit_url_model(
    examples: DataFrame, settings: UrlModelSettings = UrlModelSettings()
) -> UrlModel:
    """Fit the model on labelled rows, deduplicated by ``url`` and ``verdict``.

    A fifth of the URLs is held out for calibration. Unless the training split contains both
    verdicts, the model is neutral: every URL gets log ratio 0 and probability 0.5.
    """
    labelled = examples.where(F.col("verdict").isin(ALLOW, BLOCK))
    labelled = stage(
        labelled.select(_normalize_url().alias("url"), "verdict").distinct()
    )
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    counts = stage(_count_ngrams(labelled.where(~is_held_out), settings.max_order))
    n_characters, *verdict_totals = (
        counts.where(F.length("string") == 1)
        .agg(F.count("*"), F.sum(f"seen_{ALLOW}"), F.sum(f"seen_{BLOCK}"))
        .first()
    )
    # The start token is never predicted, so its slot in the alphabet covers unseen characters.
    model = UrlModel(counts, n_characters, settings)
    if not all(verdict_totals):
        return replace(model, counts=counts.limit(0), alphabet_size=1)
    held_out = labelled.where(is_held_out).withColumn(
        "key", F.struct(F.md5("url"), "verdict")
    )
    is_blocked = F.col("key.verdict") == BLOCK
    calibration = fit_calibration(
        _compute_url_log_ratios(held_out, model), F.col("log_ratio"), is_blocked
    )
    return replace(model, calibration=calibration)


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add each full ``url``'s ``log_ratio``, in nats per character, and ``block_probability``.

    The log ratio is positive if the URL is more likely under the blocked-URL model. Scoring is
    case-insensitive, a null URL is treated as empty, and duplicate URLs are scored once. Input
    columns with the output names are overwritten.
    """
    join_key = F.unhex(F.md5(_normalize_url())).alias("key")
    urls = pages.groupBy(_normalize_url().alias("url")).agg(F.count("*").alias("n"))
    urls = stage(urls.select("url", F.struct(join_key, "n").alias("key")))
    log_ratios = stage(
        _compute_url_log_ratios(urls, model).select("key.*", "log_ratio")
    )
    log_ratio = F.zeroifnull("log_ratio")
    result = F.struct(
        log_ratio.alias("log_ratio"),
        model.calibration.probability(log_ratio).alias("block_probability"),
    )
    joined = look_up(
        pages.select(F.struct("*").alias("row"), join_key),
        log_ratios,
        "key",
        "n",
        "left",
    )
    return flatten_row_and_result(joined.select("row", result.alias("result")))


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add a ``verdict`` to every row from its matching rule, falling back to the model.

    The columns of :func:`match_rules` and :func:`score_urls` are added too. The model blocks a URL
    only if its probability is strictly greater than ``block_threshold``.
    """
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    with_rules = match_rules(score_urls(pages, model), rules)
    return with_rules.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _normalize_url() -> Column:
    return F.translate(
        sanitize_text("url"), string.ascii_uppercase, string.ascii_lowercase
    )


def _explode_ngrams(order: int) -> Column:
    """Explode the padded ``url`` into overlapping n-grams of ``order + 1`` characters."""
    padded = F.concat(F.lit(START * order), "url", F.lit(END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    )


def _ngram_suffix(order: int) -> Column:
    """Return an n-gram's last character together with the ``order`` characters before it."""
    return F.substring("gram", -order - 1, order + 1)


def _ngram_context(order: int) -> Column:
    return F.substring("gram", -order - 1, order)


def _count_ngrams(labelled: DataFrame, max_order: int) -> DataFrame:
    """Count the highest-order n-grams in the URLs, and roll them up into the lower orders."""
    suffixes = F.explode(F.array(*map(_ngram_suffix, range(max_order + 1))))
    stack_expr = """stack(2, gram, n, 0L, 0L, left(gram, length(gram) - 1), 0L, n, 1L)
               AS (string, seen, followed, variety)"""
    count_aggs = [
        F.sum(
            F.when(F.col("verdict") == verdict, F.col(count_type)).otherwise(0)
        ).alias(name)
        for name, count_type, verdict in _count_column_specs()
    ]
    return (
        labelled.select("verdict", _explode_ngrams(max_order).alias("gram"))
        .groupBy("verdict", "gram")
        .count()
        .select("verdict", "count", suffixes.alias("gram"))
        .groupBy("verdict", "gram")
        .agg(F.sum("count").alias("n"))
        .selectExpr("verdict", "n", stack_expr)
        .groupBy("string")
        .agg(F.sum("n").alias("n"), *count_aggs)
    )


def _count_column_specs() -> list[tuple[str, str, str]]:
    return [
        (f"{count_type}_{verdict}", count_type, verdict)
        for verdict in (ALLOW, BLOCK)
        for count_type in COUNT_TYPES
    ]


def _compute_url_log_ratios(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return the ``log_ratio`` per ``key``, given rows with a unique ``key`` and a ``url``."""
    ngrams = urls.select("key", _explode_ngrams(model.settings.max_order).alias("gram"))
    log_ratios = stage(
        _with_ngram_log_ratios(stage(ngrams.groupBy("gram").count()), model)
    )
    scored = look_up(ngrams, log_ratios, "gram", "count")
    return scored.groupBy("key").agg(F.avg("ratio").alias("log_ratio"))


def _with_ngram_log_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``ratio``, the block/allow log-likelihood ratio of each distinct n-gram's last character."""
    orders = range(model.settings.max_order + 1)
    lookup_keys = F.explode(
        F.array_distinct(
            F.array(*map(_ngram_suffix, orders), *map(_ngram_context, orders))
        )
    )
    counts_struct = F.struct(*[name for name, _, _ in _count_column_specs()])
    probabilities = (
        look_up(ngrams.withColumn("string", lookup_keys), model.counts, "string", "n")
        .groupBy("gram", "count")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("string", counts_struct))).alias(
                "known"
            )
        )
        .withColumns(
            {verdict: F.lit(1 / model.alphabet_size) for verdict in (ALLOW, BLOCK)}
        )
    )

    def smooth_probability(verdict: str, order: int) -> Column:
        suffix, context = (
            F.try_element_at("known", key_fn(order))
            for key_fn in (_ngram_suffix, _ngram_context)
        )
        context_count = context[f"followed_{verdict}"]
        n_successors = context[f"variety_{verdict}"]
        smoothed_count = F.zeroifnull(suffix[f"seen_{verdict}"]) + n_successors * F.col(
            verdict
        )
        meets_min_count = context_count >= max(model.settings.min_context_count, 1)
        return F.when(
            meets_min_count, smoothed_count / (context_count + n_successors)
        ).otherwise(F.col(verdict))

    for order in orders:
        probabilities = probabilities.withColumns(
            {verdict: smooth_probability(verdict, order) for verdict in (ALLOW, BLOCK)}
        )
    return probabilities.select(
        "gram", "count", F.log(F.col(BLOCK) / F.col(ALLOW)).alias("ratio")
    )
