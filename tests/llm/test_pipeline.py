"""Tests for the corpus pipeline on a fully synthetic corpus with known edge cases."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from lowtide.llm.corpus import read_table
from lowtide.sources.inputs import input_path
from lowtide.sources.scratch import stage
from tests.llm.brute_force import split_words
from tests.llm.odd_rows import (
    generate_corrupted_text,
    generate_prose,
    table,
    add_conflicting_columns,
)
from tests.llm.test_packing import assert_valid_plan

LONG = generate_prose(1000, 20_000)
PRIVATE = generate_prose(1001) + " write to jo@example.org " + generate_prose(1002)
TEXTS = {
    n: generate_prose(n) if n % 5 else generate_corrupted_text(n) for n in range(200)
} | {
    200: generate_prose(1),
    201: LONG,
    202: LONG + " again",
    203: PRIVATE,
    204: None,
    205: "",
    206: "too short",
}
CLEAN_DOC_IDS = {n for n in range(200) if n % 5}


def write_source(spark, directory: Path, texts: dict[int, str | None]) -> str:
    documents = [
        (n, text, None, f"s{n % 40}" if n % 7 else None, None)
        for n, text in texts.items()
    ]
    labels = [
        (n, int(n in CLEAN_DOC_IDS or n == 201), 0)
        for n in texts
        if n < 150 or n == 201
    ]
    for name, rows in (("documents", documents + documents[:3]), ("labels", labels)):
        table(spark, rows, name).write.parquet(input_path(str(directory), name))
    return str(directory)


def test_each_stage_runs_independently(spark, tmp_path):
    source = write_source(spark, tmp_path, TEXTS)
    raw_df = read_table(spark, source, "documents")
    input_df = add_conflicting_columns(raw_df, "kept", "predicted", "spans", "n_tokens")
    results = {
        name: stage(transform(spark, input_df, source))
        for name, transform in corpus_pipeline.STAGES
    }
    plan = results.pop("best_fit_packing").toPandas()
    assert_valid_plan(
        plan, {n: len(split_words(text)) + 1 for n, text in TEXTS.items()}, 1024
    )
    assert all(result.dtypes == raw_df.dtypes for result in results.values())

    ids_by_stage = {
        name: sorted(row.doc_id for row in result.collect())
        for name, result in results.items()
    }
    assert set(ids_by_stage["quality_rules"]) == CLEAN_DOC_IDS | {200, 201, 202, 203}
    assert set(ids_by_stage["quality_classifier"]) - {
        204,
        205,
        206,
    } == CLEAN_DOC_IDS | {200, 201, 202, 203}
    assert ids_by_stage["simhash_near_dedup"] == sorted(TEXTS.keys() - {200, 202, 205})
    (redacted_row,) = results["personal_data"].exceptAll(raw_df).collect()
    assert redacted_row.text == PRIVATE.replace("jo@example.org", "[EMAIL]")
    assert (
        redacted_row.n_chars == len(redacted_row.text)
        and len(ids_by_stage["personal_data"]) == raw_df.count()
    )


def test_pipeline_packs_deduplicated_high_quality_documents(spark, tmp_path):
    plan = corpus_pipeline.run(spark, write_source(spark, tmp_path, TEXTS)).toPandas()
    assert_valid_plan(
        plan,
        {n: len(split_words(TEXTS[n])) + 1 for n in CLEAN_DOC_IDS | {201, 203}},
        1024,
    )


def test_empty_corpus_produces_empty_plan(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_source(spark, tmp_path, {})).isEmpty()
