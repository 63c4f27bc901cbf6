"""Quality rules: fixed limits on length and repetition, and a calibrated n-gram classifier.

Word and character n-grams are hashed into one weight vector, which MLlib's logistic regression
fits on a bounded sample of labelled documents. A text's score is linear in its n-gram frequencies,
so scoring a corpus takes one pass in Arrow batches and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lowtide.llm.batches import (
    build_list_array,
    apply_text_kernel,
    segment_offsets,
    segment_sums,
    split_words,
)
from lowtide.llm.calibration import Calibration, fit_calibration
from lowtide.llm.corpus import (
    bounded_sample,
    resolve_quality_labels,
    with_struct_fields,
)
from lowtide.llm.text_statistics import COUNTS_SCHEMA, count_texts
from lowtide.models.classifiers import detach_training_summary
from lowtide.sources.scratch import new_scratch_path, stage

CALIBRATION_FOLDS = 5
FIT_ROWS_PER_TASK = 2_000
BUCKETS_PER_STEP = 16_384
# The odd number nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B9)
# The Parquet schema of an MLlib vector; type 0 is sparse.
STORED_VECTOR_SCHEMA = (
    "type tinyint, size int, indices array<int>, values array<double>"
)


@dataclass(frozen=True)
class NgramSettings:
    """Hashing and training settings. ``max_fit_rows`` caps the number of training documents."""

    word_order: int = 2
    character_order: int = 3
    hash_bits: int = 17
    max_fit_rows: int = 10_000
    penalty: float = 0.01
    l1_share: float = 0.5
    iterations: int = 40


@dataclass(frozen=True)
class QualityLimits:
    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramClassifier:
    settings: NgramSettings
    weights: np.ndarray
    intercept: float = 0.0
    calibration: Calibration = Calibration()


def fit_ngram_classifier(
    documents: DataFrame, labels: DataFrame, settings: NgramSettings = NgramSettings()
) -> NgramClassifier:
    """Train a classifier to predict ``labels.quality`` from ``text``, joining on ``doc_id``.

    A fifth of all labelled documents is held out to calibrate the probabilities. Null and
    conflicting labels are ignored. If either class is missing, every text gets probability 0.5.
    """
    texts = documents.select("doc_id", "text")
    valid_labels = stage(
        resolve_quality_labels(labels).join(texts, "doc_id", "left_semi")
    )
    is_holdout = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0
    train_labels = bounded_sample(
        valid_labels.where(~is_holdout), settings.max_fit_rows, "doc_id"
    )
    if train_labels.select("quality").distinct().count() < 2:
        return NgramClassifier(settings, np.zeros(1 << settings.hash_bits))

    n_partitions = math.ceil(settings.max_fit_rows / FIT_ROWS_PER_TASK)
    examples = (
        texts.join(F.broadcast(train_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
        .repartition(n_partitions)
    )
    vectors = _with_vectors(examples, settings).coalesce(n_partitions)
    weights, intercept = _fit_weights(vectors, settings)

    # Score before the join to avoid shuffling the text.
    margin = apply_text_kernel(
        partial(_compute_margins, settings, weights, intercept), "margin double"
    )["margin"]
    holdout_df = (
        texts.where(is_holdout)
        .select("doc_id", margin.alias("margin"))
        .join(valid_labels, "doc_id")
    )
    calibration = fit_calibration(holdout_df, F.col("margin"), F.col("quality") == 1)
    return NgramClassifier(settings, weights, intercept, calibration)


def apply_quality_rules(
    documents: DataFrame,
    classifier: NgramClassifier,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Add the count columns, classifier scores and a ``kept`` flag for each ``text``.

    ``base_failed`` marks texts that are too short or too repetitive. The others are kept if their
    ``quality_probability``, the calibrated ``margin``, is at least ``limits.min_probability``.
    Every row, including duplicates, is evaluated independently on its full text. A null text is
    treated as empty and fails. Input columns with the same name as an added one are replaced.
    """
    compute_margins = partial(
        _compute_margins, classifier.settings, classifier.weights, classifier.intercept
    )
    metrics = apply_text_kernel(
        lambda texts: count_texts(texts) | compute_margins(texts),
        f"{COUNTS_SCHEMA}, margin double",
    )
    probability = classifier.calibration.probability(F.col("margin"))
    base_failed = _fails_base_rules(limits)
    return with_struct_fields(documents, metrics).withColumns(
        {
            "quality_probability": probability,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= limits.min_probability),
        }
    )


def _fails_base_rules(limits: QualityLimits) -> Column:
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    return (n_words < limits.min_words) | is_repetitive


def _fit_weights(
    examples: DataFrame, settings: NgramSettings
) -> tuple[np.ndarray, float]:
    """Fit on a growing active set of buckets until no other bucket violates the KKT conditions.

    This reaches the optimum over all buckets (Friedman et al., 2010) while limiting MLlib's dense
    vectors, many of which are copied and sent on every iteration, to the size of the active set.
    """
    regression = LogisticRegression(
        featuresCol="working",
        labelCol="quality",
        regParam=settings.penalty,
        elasticNetParam=settings.l1_share,
        maxIter=settings.iterations,
    )
    n_rows, positive_rate = examples.agg(F.count("*"), F.avg("quality")).first()
    weights = np.zeros(1 << settings.hash_bits)
    intercept = math.log(positive_rate / (1 - positive_rate))
    active_set = []
    scored_df = examples.withColumn("expected", F.lit(positive_rate))
    while len(
        violations := np.setdiff1d(
            _find_kkt_violations(scored_df, n_rows, settings), active_set, True
        )
    ):
        active_set = sorted([*active_set, *violations[:BUCKETS_PER_STEP].tolist()])
        slicer = VectorSlicer(
            inputCol="features", outputCol="working", indices=active_set
        )
        sliced_df = slicer.transform(examples)
        model = detach_training_summary(regression.fit(sliced_df))
        weights[active_set], intercept = model.coefficients.toArray(), model.intercept
        probability = vector_to_array(F.col("probability"))[1]
        scored_df = model.transform(sliced_df).withColumn("expected", probability)
    return weights, intercept


def _find_kkt_violations(
    scored_df: DataFrame, n_rows: int, settings: NgramSettings
) -> np.ndarray:
    """Return buckets whose absolute standardised gradient exceeds the L1 penalty, largest first."""
    vector = F.unwrap_udt("features")
    value = F.col("values")
    entries = F.inline(
        F.arrays_zip(*(vector[name].alias(name) for name in ("indices", "values")))
    )
    scaled_stddev = F.sqrt(F.sum(value * value) * n_rows - F.sum(value) ** 2)
    abs_gradient = F.abs(
        F.try_divide(
            F.sum(value * (F.col("quality") - F.col("expected"))), scaled_stddev
        )
    )
    gradients = (
        scored_df.select("quality", "expected", entries)
        .groupBy("indices")
        .agg(abs_gradient.alias("pull"))
    )
    violations = gradients.where(
        F.col("pull") > settings.penalty * settings.l1_share
    ).toArrow()
    return violations.sort_by([("pull", "descending"), ("indices", "ascending")])[
        "indices"
    ].to_numpy()


def _with_vectors(examples: DataFrame, settings: NgramSettings) -> DataFrame:
    """Write each example's n-gram frequencies to Parquet and read them back as MLlib vectors."""
    spark = examples.sparkSession
    path = new_scratch_path(spark)
    vector = apply_text_kernel(
        partial(_compute_ngram_frequencies, settings), STORED_VECTOR_SCHEMA
    )
    examples.select("quality", vector.alias("features")).write.parquet(path)
    schema = StructType().add("quality", "integer").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)


def _hash_ngrams(
    settings: NgramSettings, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened hash buckets and per-text counts for each n-gram type and order."""
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    tokenizations = (
        (code_points, pc.utf8_length(texts).to_numpy(), settings.character_order),
        (*_hash_words(texts), settings.word_order),
    )
    for tokens, lengths, max_order in tokenizations:
        hashes = np.zeros_like(tokens)
        starts = segment_offsets(lengths)[lengths > 0]
        for order in range(1, max_order + 1):
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[starts] = 0
            hashes = (
                (prefix_hashes ^ (prefix_hashes >> 15)) + tokens + (order << 24)
            ) * HASH_MULTIPLIER
            yield hashes >> (32 - settings.hash_bits), lengths


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text word counts.

    Consecutive repeats of a word hash to 0, so repetition is learned once rather than per word.
    """
    words = split_words(texts)
    encoded = pc.dictionary_encode(words.values.cast(pa.binary()))
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.uint32)[
        encoded.indices
    ]
    hashes[1:][(np.diff(hashes) == 0) & (np.diff(words.owners) == 0)] = 0
    return hashes, words.counts


def _compute_margins(
    settings: NgramSettings, weights: np.ndarray, intercept: float, texts: pa.Array
):
    margins = np.full(len(texts), intercept)
    for buckets, lengths in _hash_ngrams(settings, texts):
        margins += segment_sums(weights[buckets], lengths, np.float64) / np.maximum(
            lengths, 1
        )
    return {"margin": margins}


def _compute_ngram_frequencies(settings: NgramSettings, texts: pa.Array):
    """Build sparse vectors in which the frequencies of each n-gram type and order sum to 1."""
    n_buckets = 1 << settings.hash_bits
    keys = []
    frequencies = []
    for buckets, lengths in _hash_ngrams(settings, texts):
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        unique_keys, counts = np.unique(
            text_indices * n_buckets + buckets, return_counts=True
        )
        keys.append(unique_keys)
        frequencies.append(counts / lengths[unique_keys // n_buckets])
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    nonzero_counts = np.bincount(unique_keys // n_buckets, minlength=len(texts))
    return {
        "type": np.zeros(len(texts), np.int8),
        "size": np.full(len(texts), n_buckets, np.int32),
        "indices": build_list_array(
            (unique_keys % n_buckets).astype(np.int32), nonzero_counts
        ),
        "values": build_list_array(
            np.bincount(inverse, np.concatenate(frequencies)).astype(float),
            nonzero_counts,
        ),
    }
