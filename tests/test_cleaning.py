"""Tests for date code parsing, lowercasing and ingestion of delimited extracts."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from lowtide.functions.codes import unicode_lower
from lowtide.functions.dates import parse_date_code
from lowtide.operators.cleaning import EXTRACT_SPECS
from lowtide.plans.definitions import definition
from lowtide.plans.extracts import jobs
from lowtide.sources.delimited import read_delimited, write_delimited
from lowtide.sources.inputs import EXTRACT_SCHEMAS, read_input
from lowtide.sources.workspace import Layer
from tests import odd_bank
from tests.helpers import assert_same_rows, run_sql, settings


def test_parse_date_code_accepts_exactly_the_valid_yymmdd_codes(spark):
    codes_df = spark.range(1_000_000).select(F.lpad("id", 6, "0").alias("code"))
    parsed = (
        codes_df.withColumn("day", parse_date_code(F.col("code")))
        .dropna()
        .toArrow()
        .to_pydict()
    )
    century_dates = [date(1969, 1, 1) + timedelta(days) for days in range(36525)]
    assert sorted(parsed["day"]) == century_dates
    assert parsed["day"] == [
        datetime.strptime(code, "%y%m%d").date() for code in parsed["code"]
    ]


def test_lowercasing_follows_unicode_rules(spark):
    lowercased_df = spark.range(1).select(unicode_lower(F.lit("ŽĎÁR TITLE ΟΔΟΣ ")))
    assert lowercased_df.first()[0] == "žďár title οδος "


def test_ingestion_preserves_values_and_is_idempotent(
    spark, odd_source, workspace, tmp_path
):
    extracts_dir = tmp_path / "extracts"
    for name in EXTRACT_SPECS:
        write_delimited(
            read_input(spark, odd_source, name), str(extracts_dir / f"{name}.asc"), ";"
        )
    first_report = jobs.ingest_extracts(spark, str(extracts_dir), workspace).collect()
    assert (
        jobs.ingest_extracts(spark, str(extracts_dir), workspace).collect()
        == first_report
    )

    for name, n_read, n_written, n_null_dates in first_report:
        rows = odd_bank.tables()[name]
        spec = EXTRACT_SPECS[name]
        assert (n_read, n_written) == (len(rows), len(set(rows)))
        loaded_df = read_delimited(
            spark, str(extracts_dir / f"{name}.asc"), EXTRACT_SCHEMAS[name], ";"
        )
        assert_same_rows(loaded_df, read_input(spark, odd_source, name))
        expected = run_sql(odd_source, definition(f"clean_{spec.table}"))
        assert_same_rows(
            workspace.table(Layer.ELABORATION, spec.table).read(), expected
        )
        assert n_null_dates == (
            expected[spec.date_column].null_count if spec.date_column else 0
        )

    output_files = Path(workspace.root).rglob("*.parquet")
    columns = {name for path in output_files for name in pq.read_schema(path).names}
    assert "client_id" in columns and "birth_number" not in columns


def test_read_delimited_fails_on_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "clients.csv").write_text("district_id;birth_number;client_id\n1;;2\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_delimited(
            spark, str(tmp_path), EXTRACT_SCHEMAS["bank_client"], ";"
        ).collect()


def test_read_delimited_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "cards.csv").write_bytes(b'"id";"kind"\r\n1;"two\nlines"\r\n2;gold\r\n')
    cards_df = read_delimited(spark, str(tmp_path), "id int, kind string", ";")
    assert [tuple(card) for card in cards_df.collect()] == [
        (1, "two\nlines"),
        (2, "gold"),
    ]


def test_dates_round_trip_through_text_files_in_any_time_zone(spark, odd_source):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        actual = jobs.reload_elaboration_layer(spark, odd_source)
        assert_same_rows(
            actual, run_sql(odd_source, definition("reload_elaboration_layer"))
        )


def test_joint_account_check_logs_pass_or_fail(spark, odd_source, empty_source, caplog):
    with caplog.at_level(logging.INFO, "lowtide"):
        assert jobs.joint_account_check(spark, empty_source).isEmpty()
        assert not jobs.joint_account_check(spark, odd_source).isEmpty()
    assert "passed" in caplog.messages[0] and "failed" in caplog.messages[1]
