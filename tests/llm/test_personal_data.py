"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from lowtide.llm import jobs
from lowtide.llm.corpus import read_table
from lowtide.llm.pii.examples import generate_seed_examples
from lowtide.llm.pii.redaction import (
    SpanModel,
    fit_span_model,
    format_spans,
    parse_trees,
    redact_personal_data,
)
from lowtide.sources.scratch import stage
from tests.helpers import explain_plan
from tests.llm.brute_force import find_high_confidence_pii_spans
from tests.llm.odd_rows import create_edge_case_documents, create_texts_df

TEXT_FRAGMENTS = (
    *"  ..-@+(_a😀\n7",
    "jo@ex.org",
    "10.0.0255.1",
    "1.2.3.256",
    "4111 1111-1111 1111",
    "4111111111111112",
    "+49 (30) 1234-567",
    "x" * 600,
)


def listed(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_seed_examples(spark))


def test_high_confidence_spans_match_reference_and_are_always_redacted(spark, model):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(600)
    ]
    certain_spans = format_spans(
        F.filter("spans", lambda span: span["is_certain"])
    ).alias("certain")
    for row in (
        redact_personal_data(create_texts_df(spark, texts), model)
        .select("*", certain_spans)
        .collect()
    ):
        assert row.certain == listed(find_high_confidence_pii_spans(row.text))
        expected, offset = "", 0
        for span in row.spans:
            expected += f"{row.text[offset : span.start]}[{span.kind.upper()}]" * (
                span.start >= offset
            )
            offset = max(offset, span.end)
        assert row.redacted == expected + row.text[offset:]


def test_span_model_uses_format_and_context(spark, model):
    expected_redactions = {
        "Mail anna [at] example [dot] com today": "Mail [EMAIL] today",
        "bob99 at example dot org": "[EMAIL]",
        "Call me on 2025550143.": "Call me on [PHONE].",
        "ring (202) 555-0143 now": "ring [PHONE] now",
        "from 2001:db8:85a3::8a2:7334 again": "from [IP] again",
        "card 4111111111111112": "card [CARD]",
        "my SSN is 000-12-3456": "my SSN is [SSN]",
        "pay to DE00 1234 5678 9012 3456 78": "pay to [IBAN]",
        f'token = "{"a1b2c3d4" * 5}"': 'token = "[SECRET]"',
        "+1 (202) 555-0143 198.151.100.177": "[PHONE] [IP]",
    }
    non_pii_texts = [
        "order 2025550143 shipped",
        "tracking number 4111111111111112",
        f"commit {'a1b2c3d4' * 5}",
        "on 2021-03-14 at 12:30:45, version 2.0.",
        "ISBN 978-3-16-148410-0",
    ]
    redacted_df = redact_personal_data(
        create_texts_df(spark, [*expected_redactions, *non_pii_texts]), model
    )
    assert dict(
        redacted_df.select("text", "redacted").collect()
    ) == expected_redactions | {text: text for text in non_pii_texts}


def test_high_recall_and_low_false_positive_rate_on_held_out_examples(spark, model):
    held_out_df = stage(
        generate_seed_examples(spark, 2000, seed=1).withColumnRenamed(
            "spans", "annotated"
        )
    )
    redacted_df = redact_personal_data(held_out_df, model)
    span_counts = redacted_df.select(
        F.size("annotated").alias("wanted"), F.size("spans").alias("n")
    ).toPandas()
    assert (span_counts.n[span_counts.wanted > 0] > 0).mean() > 0.97
    assert (span_counts.n[span_counts.wanted == 0] > 0).mean() < 0.03


def test_redaction_preserves_edge_case_rows_without_udfs_or_shuffles(spark, model):
    documents = create_edge_case_documents(
        spark, "spans", "candidates", "candidate", "margins"
    )
    redacted_df = redact_personal_data(documents, model)
    rows = redacted_df.collect()
    assert len(rows) == documents.count() and {row.candidates for row in rows} == {
        "mine"
    }
    assert all(row.redacted == row.text and row.spans == [] for row in rows)
    assert not any(
        operator in explain_plan(redacted_df)
        for operator in ("Python", "Arrow", "Pandas", "Exchange", "UDF")
    )
    assert redact_personal_data(documents.limit(0), model).isEmpty()


def test_handles_very_long_tokens_and_many_spans(spark, model):
    long_texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "x@" + "b." * 100_000 + "c",
        "é jo@ex.org" * 3000,
    ]
    rows = (
        redact_personal_data(create_texts_df(spark, long_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.redacted for row in rows] == [
        *long_texts[:2],
        "[EMAIL]",
        "é [EMAIL]" + " [EMAIL]" * 2999,
    ]


def test_untrained_model_redacts_only_high_confidence_spans(spark):
    untrained_model = fit_span_model(generate_seed_examples(spark, 0))
    row = redact_personal_data(
        create_texts_df(spark, ["jo@ex.org or (202) 555-0143"]), untrained_model
    ).first()
    assert (
        untrained_model == SpanModel() and row.redacted == "[EMAIL] or (202) 555-0143"
    )


def test_sql_tree_margins_match_mllib(spark):
    train_df = stage(
        spark.range(500, numPartitions=1).select(
            F.array(F.randn(1), F.randn(2)).alias("x")
        )
    )
    train_df = train_df.select(
        (F.col("x")[0] * F.col("x")[1] > 1e-5).cast("int").alias("label"),
        array_to_vector(F.col("x")).alias("features"),
        "x",
    )
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(train_df)
    error = F.abs(
        parse_trees(gbt_model).margin(F.col("x"))
        - vector_to_array(F.col("rawPrediction"))[1]
    )
    assert gbt_model.transform(train_df).agg(F.max(error)).first()[0] < 1e-12


def test_job_counts_and_hashes_high_confidence_spans(spark, source):
    result_df = jobs.personal_data(spark, source).join(
        read_table(spark, source, "documents"), "doc_id"
    )
    rows = result_df.collect()
    assert len(rows) == 1000
    for row in rows:
        spans = find_high_confidence_pii_spans(row.text)
        assert row.base_sha256 == hashlib.sha256(listed(spans).encode()).hexdigest()
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        assert {listed([span]) for span in spans} <= set(row.spans.split(","))
        assert "secret" in row.spans or 'token = "' not in row.text
