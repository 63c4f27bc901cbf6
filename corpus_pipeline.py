"""Pipeline that filters, deduplicates, redacts and packs raw documents into a training sequence plan.

Each stage takes the output of the previous stage and the source directory. The two quality
stages train on the source's raw documents and labels, which still include the negative examples,
so a stage never rejects more rows just because its input is already clean.

All stages except the last return the five columns of ``documents`` and ignore any others. Every
column is nullable, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.llm.corpus import read_table, estimate_token_count, sanitize_text
from lowtide.llm.packing import pack_documents
from lowtide.llm.pii.examples import generate_seed_examples
from lowtide.llm.pii.redaction import fit_span_model, redact_personal_data
from lowtide.llm.quality_ranking import with_quality_features, fit_ranker_from_labels
from lowtide.llm.quality_rules import apply_quality_rules, fit_ngram_classifier
from lowtide.llm.simhash import drop_near_duplicates
from lowtide.sources.scratch import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts and those the n-gram classifier rejects.

    Duplicate rows are either all kept or all dropped.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_ngram_classifier(corpus, labels)
    flagged_df = apply_quality_rules(docs.select(DOCUMENT_COLUMNS), classifier)
    return flagged_df.where("kept").select(DOCUMENT_COLUMNS)


def filter_by_rank(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that rank below the quality threshold, a quantile of the raw corpus.

    Null text is ranked as an empty string. Identical texts are either all kept or all dropped.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    features_df = stage(
        with_quality_features(corpus.select("doc_id", "text")).drop("text")
    )
    ranked_df = fit_ranker_from_labels(features_df, labels).classify(
        with_quality_features(docs.select(DOCUMENT_COLUMNS))
    )
    return ranked_df.where("predicted = 1").select(DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash group; null and blank texts share a group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Rows without PII are unchanged."""
    model = fit_span_model(generate_seed_examples(spark))
    redacted_df = redact_personal_data(docs.select(DOCUMENT_COLUMNS), model)
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    updated_df = redacted_df.withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    )
    return updated_df.select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing plan, one row per document chunk; null text yields only an end token.

    Near duplicates have already been removed, but redaction can make texts identical, so
    documents are clustered by text hash. Duplicate rows are packed once.
    """
    cluster_id = F.xxhash64(sanitize_text()).alias("cluster_id")
    n_tokens = estimate_token_count().alias("n_tokens")
    return pack_documents(docs.select("doc_id", "source", cluster_id, n_tokens))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_rank),
    ("simhash_near_dedup", deduplicate),
    ("personal_data", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
