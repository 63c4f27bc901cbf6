"""Jobs that run each corpus operator on a full table from a source directory."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.llm.bpe import Vocabulary, decode_ids, encode_texts
from lowtide.llm.chat import RepairCosts, format_conversations
from lowtide.llm.corpus import assign_fold, read_table, estimate_token_count
from lowtide.llm.language_model import ClassModelSettings, fit_class_model, score_texts
from lowtide.llm.packing import PackingSettings, pack_documents
from lowtide.llm.pii.examples import generate_seed_examples
from lowtide.llm.pii.redaction import (
    BoostingSettings,
    fit_span_model,
    format_spans,
    redact_personal_data,
)
from lowtide.llm.quality_ranking import (
    RankerSettings,
    with_quality_features,
    fit_ranker_from_labels,
)
from lowtide.llm.quality_rules import (
    NgramSettings,
    QualityLimits,
    apply_quality_rules,
    fit_ngram_classifier,
)
from lowtide.llm.search import SearchSettings, quantize, search_top_k
from lowtide.llm.simhash import SimHashSettings, group_fingerprints, with_fingerprints
from lowtide.llm.url_filter import (
    UrlModelSettings,
    filter_urls,
    fit_url_model,
    match_rules,
)
from lowtide.sources.scratch import stage, use_all_cores

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def best_fit_packing(
    spark: SparkSession, source: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack training sequences with at most one document per source and near-duplicate cluster."""
    documents = use_all_cores(read_table(spark, source, "documents"))
    token_counts_df = documents.select(
        "doc_id", "source", "text", estimate_token_count().alias("n_tokens")
    )
    clustered_df = group_fingerprints(with_fingerprints(token_counts_df).drop("text"))
    return pack_documents(
        clustered_df.withColumnRenamed("component_id", "cluster_id"), settings
    )


def class_lm_scoring(
    spark: SparkSession,
    source: str,
    settings: ClassModelSettings = ClassModelSettings(),
) -> DataFrame:
    """Score all documents with a class-based bigram model trained on 90% of them."""
    documents = _read_texts(spark, source)
    is_held_out = assign_fold(10) == 0
    model = fit_class_model(documents.where(~is_held_out), settings)
    return score_texts(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_classifier(
    spark: SparkSession, source: str, settings: RankerSettings = RankerSettings()
) -> DataFrame:
    """Rank all documents by quality with a model trained on the labels of 75% of them."""
    features_df = stage(with_quality_features(_read_texts(spark, source)).drop("text"))
    is_held_out = assign_fold(4) == 2
    train_labels = read_table(spark, source, "labels").where(~is_held_out)
    ranked_df = fit_ranker_from_labels(features_df, train_labels, settings).classify(
        features_df
    )
    return ranked_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "utility"
    )


def chat_formatting(
    spark: SparkSession, source: str, costs: RepairCosts = RepairCosts()
) -> DataFrame:
    """Render all conversations as ChatML after a minimum-cost repair of their role sequences."""
    return format_conversations(read_table(spark, source, "conversations"), costs)


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Encode and decode all documents, returning SHA-256 digests of the ids and decoded text."""
    vocabulary = Vocabulary.load(tokenizer)
    digest = F.arrow_udf(_digest_ids, "n_tokens bigint, ids_sha256 string")("ids")
    encoded_df = encode_texts(_read_texts(spark, source), vocabulary).withColumn(
        "digest", digest
    )
    decoded_df = decode_ids(encoded_df, vocabulary)
    return decoded_df.select(
        "doc_id", "digest.*", F.sha2("text", 256).alias("decoded_sha256")
    )


def exact_top_k(
    spark: SparkSession,
    source: str,
    query_every: int = 50,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the top-k neighbours of each embedding whose id is divisible by ``query_every``."""
    vectors = quantize(read_table(spark, source, "embeddings"))
    return search_top_k(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, settings
    )


def personal_data(
    spark: SparkSession, source: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Detect PII spans in all documents, with counts and a digest of the ``is_certain`` spans."""
    model = fit_span_model(generate_seed_examples(spark), settings)
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    certain_spans = F.filter("spans", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return redact_personal_data(documents, model).select(
        "doc_id",
        *[
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_rules(
    spark: SparkSession,
    source: str,
    limits: QualityLimits = QualityLimits(),
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Evaluate all documents with length and repetition rules and a classifier fit on the labels."""
    documents = _read_texts(spark, source)
    classifier = fit_ngram_classifier(
        documents, read_table(spark, source, "labels"), settings
    )
    return apply_quality_rules(documents, classifier, limits).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def url_filter(
    spark: SparkSession,
    source: str,
    rules: Mapping[str, str] = URL_RULES,
    settings: UrlModelSettings = UrlModelSettings(),
) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-matched URLs."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    model = fit_url_model(match_rules(pages, rules), settings)
    return filter_urls(pages, rules, model).select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def simhash_near_dedup(
    spark: SparkSession, source: str, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    fingerprints = with_fingerprints(_read_texts(spark, source), settings).drop("text")
    return group_fingerprints(fingerprints, settings).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return use_all_cores(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def _digest_ids(id_lists: pa.Array) -> pa.Array:
    digests = [
        hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
        for ids in id_lists
    ]
    fields = [id_lists.value_lengths().cast(pa.int64()), pa.array(digests)]
    return pa.StructArray.from_arrays(fields, ["n_tokens", "ids_sha256"])
