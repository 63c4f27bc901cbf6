"""Classify candidate spans with gradient-boosted trees and redact those identified as PII.

The trees are fitted with MLlib, and their nodes are converted to an array literal that SQL
functions traverse. Candidates are therefore scored within their text's row, which avoids a shuffle
to join texts back to their spans.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.config import SEED
from lowtide.functions.arrays import constant_array, let
from lowtide.llm.calibration import Calibration, fit_calibration
from lowtide.llm.corpus import bounded_sample, flatten_row_and_result, sanitize_text
from lowtide.llm.pii.candidates import PII_KINDS, candidates
from lowtide.llm.pii.offsets import (
    chunk_text,
    slice_chunked_text,
    prefix_scan,
    element_or_zero,
)
from lowtide.sources.scratch import stage

CALIBRATION_FOLDS = 5
# Leaf nodes set only ``value``; internal nodes set only the other fields.
TREE_NODE_SCHEMA = (
    "struct<feature: int, threshold: double, low: int, high: int, value: double>"
)

# Minimum calibrated probability for redacting a span. For cards and credentials, a false negative
# costs about twice as much as a false positive, so those kinds use a threshold of 1/3.
DEFAULT_THRESHOLD = 1 / 2
THRESHOLDS_BY_KIND = dict.fromkeys(("card", "iban", "ssn", "secret"), 1 / 3)


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``max_fit_rows`` caps the labelled candidates used for training."""

    n_trees: int = 10
    max_depth: int = 12
    step_size: float = 0.5
    max_fit_rows: int = 200_000


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble stored as flattened nodes and the index of each tree's root.

    An empty model selects no spans beyond those marked ``is_certain``.
    """

    nodes: tuple[dict, ...] = ()
    roots: tuple[int, ...] = ()
    calibration: Calibration = Calibration()

    def margin(self, features: Column) -> Column:
        """Return the raw margin for a feature array: the sum of its leaf values over all trees."""
        if not self.roots:
            return F.lit(-math.inf)
        levels = F.sequence(F.lit(0), F.lit(max(node["depth"] for node in self.nodes)))

        def sum_leaf_values(nodes: Column) -> Column:
            def descend(node_index: Column, _: Column) -> Column:
                node = nodes[node_index]
                is_low = features[node["feature"]] <= node["threshold"]
                return F.when(is_low, node["low"]).otherwise(
                    F.coalesce(node["high"], node_index)
                )

            def add_tree_score(acc: Column, root: Column) -> Column:
                return acc + nodes[F.aggregate(levels, root, descend)]["value"]

            return F.aggregate(
                constant_array(self.roots, "int"), F.lit(0.0), add_tree_score
            )

        return let(constant_array(self.nodes, TREE_NODE_SCHEMA), sum_leaf_values)


def fit_span_model(
    examples: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> SpanModel:
    """Fit a model on rows of ``text`` and PII ``spans`` with ``kind``, ``start`` and ``end``.

    A candidate is labelled positive if it exactly matches an annotated span. Null ``spans`` are
    treated as empty. One fifth of the texts is held out for calibration. Returns an empty model
    unless the training sample has both positive and negative candidates.
    """

    def matches_candidate(span: Column) -> Column:
        candidate = F.col("candidate")
        same_kind, same_start, same_end = (
            span[field] == candidate[field] for field in ("kind", "start", "end")
        )
        return same_kind & same_start & same_end

    texts = stage(examples.select(sanitize_text().alias("text"), "spans"))
    labelled = stage(
        texts.select(
            "*", F.explode(candidates(F.col("text"))).alias("candidate")
        ).select(
            F.xxhash64("text").alias("text_hash"),
            "candidate",
            F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
            .cast("int")
            .alias("label"),
        )
    )
    is_holdout = F.pmod("text_hash", F.lit(CALIBRATION_FOLDS)) == 0
    sample = bounded_sample(
        labelled.where(~is_holdout), settings.max_fit_rows, *labelled.columns
    )
    if sample.select("label").distinct().count() < 2:
        return SpanModel()
    gbt_model = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        minInstancesPerNode=5,
        seed=SEED,
    ).fit(
        sample.select(
            "label", array_to_vector(F.col("candidate.features")).alias("features")
        )
    )
    model = parse_trees(gbt_model)
    margin = model.margin(F.col("candidate.features"))
    calibration = fit_calibration(
        labelled.where(is_holdout), margin, F.col("label") == 1
    )
    return replace(model, calibration=calibration)


def parse_trees(gbt_model: GBTClassificationModel) -> SpanModel:
    """Parse each tree's MLlib debug string, scaling its leaf values by the tree's weight."""
    nodes = []

    def parse_node(lines: Iterator[str], weight: float, depth: int = 0) -> int:
        line = next(lines)
        if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
            low, high = (parse_node(lines, weight, depth + 1) for _ in range(2))
            node = {
                "feature": int(split[1]),
                "threshold": float(split[2]),
                "low": low,
                "high": high,
            }
        else:
            node = {"value": weight * float(line.split()[-1])}
        nodes.append(node | {"depth": depth})
        return len(nodes) - 1

    roots = [
        parse_node(iter(re.findall("(?:If|Predict:) .*", tree.toDebugString)), weight)
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    ]
    return SpanModel(tuple(nodes), tuple(roots))


def redact_personal_data(
    documents: DataFrame,
    model: SpanModel,
    thresholds: Mapping[str, float] = THRESHOLDS_BY_KIND,
) -> DataFrame:
    """Add the PII ``spans`` detected in each full ``text`` and a ``redacted`` copy of the text.

    Spans have ``kind``, ``start``, ``end``, ``is_certain`` and ``probability``. They are sorted by
    position and use zero-based, end-exclusive code point offsets. Spans marked ``is_certain``
    (well-formed emails, IPv4 addresses, card numbers and international phone numbers) are always
    kept. Other spans must meet their kind's threshold and not be nested in another span; for
    identical offsets, the most probable span is kept. Each run of overlapping spans is replaced
    with a single tag such as ``[EMAIL]``.

    Rows are processed independently, including duplicates. A null text has no spans and stays null.
    Existing ``spans`` and ``redacted`` columns are overwritten.
    """
    text = F.col("text")
    with_spans = (
        documents.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
        .withColumn("candidates", candidates(text))
        .select(
            "row",
            "text",
            _drop_nested_spans(_select_spans(model, thresholds)).alias("spans"),
        )
    )
    redacted = F.when(F.size("spans") > 0, _redact_spans(text, F.col("spans")))
    result = F.struct("spans", F.coalesce(redacted, "row.text").alias("redacted"))
    return flatten_row_and_result(with_spans.select("row", result.alias("result")))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, in ``PII_KINDS`` order, then by start."""

    def filter_by_kind(kind: Column) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    ordered = F.flatten(F.transform(F.lit(list(PII_KINDS)), filter_by_kind))
    entries = F.transform(
        ordered, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def _select_spans(model: SpanModel, thresholds: Mapping[str, float]) -> Column:
    """Return the candidates to redact, sorted by start offset and then by descending length."""

    def score_with_sort_key(candidate: Column) -> Column:
        margin = model.margin(candidate["features"])
        start = candidate["start"]
        end = candidate["end"]
        is_certain = candidate["is_certain"]
        probability = F.when(is_certain, 1.0).otherwise(
            model.calibration.probability(margin)
        )
        span = candidate.dropFields("features").withField("probability", probability)
        return F.struct(start, -end, ~is_certain, -probability, span.alias("span"))

    def is_selected(span: Column) -> Column:
        kind_thresholds = [
            F.when(span["kind"] == kind, cutoff) for kind, cutoff in thresholds.items()
        ]
        threshold = F.coalesce(*kind_thresholds, F.lit(DEFAULT_THRESHOLD))
        return span["is_certain"] | (span["probability"] >= threshold)

    return F.filter(
        F.sort_array(F.transform("candidates", score_with_sort_key))["span"],
        is_selected,
    )


def _drop_nested_spans(selected_spans: Column) -> Column:
    def drop_nested(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span["is_certain"]
                | (span["end"] > element_or_zero(max_ends, i - 1)),
            ),
        )

    return let(selected_spans, drop_nested)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(bindings: Column) -> Column:
        chunks = bindings["chunks"]
        max_ends = bindings["reach"]

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            previous_end = element_or_zero(max_ends, i - 1)
            tag = F.format_string("[%S]", span["kind"])
            gap = slice_chunked_text(chunks, previous_end, span["start"])
            return F.when(span["start"] >= previous_end, F.concat(gap, tag))

        suffix = F.substr(text, F.array_max(max_ends) + 1)
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_tag), ""), suffix
        )

    max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.struct(chunk_text(text).alias("chunks"), max_ends.alias("reach")),
        build_redacted_text,
    )
