"""Small edge-case tables for the corpus tests. All content is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.llm.corpus import SCHEMAS
from lowtide.sources.inputs import input_path
from lowtide.sources.scratch import create_local_frame, stage

SYLLABLES = ("ba", "to", "ri", "mul", "en", "sha", "lo", "vé", "qui", "dor")


def generate_prose(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def generate_corrupted_text(seed: int) -> str:
    """Generate prose with one of three kinds of corruption, selected by the seed."""
    words = generate_prose(seed).split()
    variants = (" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper())
    return variants[seed % 3]


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    " two\tWORDS ",
    "ÄÖ İ Straße\u00a0kept\u2003whole \x1f 😀😀 é́ \x00",
    "same line\nsame line\n\n \n \nsame line\r\nother # * $ % & | < >",
    "ha " * 40,
    "a b c d e f g h x a b c d e f g h y a b c d e f g",
    "x" * 300_000,
    generate_prose(1, 120_000),
    generate_prose(2),
    generate_prose(2),
    None,
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Stage rows as a multi-file table so expressions are evaluated in tasks, not by the optimiser."""
    return stage(
        create_local_frame(spark, rows, SCHEMAS.get(schema, schema)).repartition(2)
    )


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def create_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    """Create documents with edge-case texts, a duplicate row, a duplicate ID and a null ID.

    Extra columns are added to test for column name collisions.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (11, generate_prose(2)),
        (11, generate_prose(3)),
        (None, generate_prose(4)),
    ]
    return add_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string"), *conflicting_columns
    )


def add_conflicting_columns(df: DataFrame, *conflicting_columns: str) -> DataFrame:
    column_names = ("row", "result", "key", "n", "a.b", *conflicting_columns)
    return df.select("*", *[F.lit("mine").alias(name) for name in column_names])


def create_labelled_corpus(
    spark: SparkSession, n_rows: int = 300
) -> tuple[DataFrame, DataFrame]:
    """Create documents and their labels, with every fifth document corrupted.

    Labels cover the first two thirds of the documents and include some edge-case rows.
    """
    documents = create_texts_df(
        spark,
        (
            generate_prose(doc_id) if doc_id % 5 else generate_corrupted_text(doc_id)
            for doc_id in range(n_rows)
        ),
    )
    labels = [(doc_id, int(doc_id % 5 > 0), 0) for doc_id in range(n_rows * 2 // 3)]
    edge_case_labels = [
        labels[1],
        (2, 0, 0),
        (3, None, None),
        (None, 1, 0),
        (10**6, 0, 0),
        (4, 7, 0),
    ]
    return documents, table(spark, labels + edge_case_labels, "labels")


def run_duckdb_query(source: str, table_name: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(input_path(source, table_name)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()
