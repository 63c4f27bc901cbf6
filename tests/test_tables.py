"""Tests for layer tables, catalog registration and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lowtide.operators import cleaning
from lowtide.plans.definitions import definition
from lowtide.plans.warehouse import jobs
from lowtide.sources import files, scratch, tables
from lowtide.sources.delimited import write_delimited
from lowtide.sources.inputs import read_input
from lowtide.sources.scratch import create_local_frame
from lowtide.sources.tables import SchemaMismatchError
from lowtide.sources.warehouse import (
    DailyTable,
    PartitionFilterRequiredError,
    Warehouse,
    run_stored_query,
)
from lowtide.sources.workspace import Layer
from tests.helpers import assert_same_rows, explain_plan, run_sql


@pytest.fixture
def table(workspace):
    return workspace.table(Layer.PRIMARY, "notes")


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_frame(spark, records, "id bigint, note string")


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_failed_write_leaves_previous_version_readable(spark, table, rows):
    table.replace(rows((1, "old")))
    failing_expr = F.when(F.col("id") < 7, "new").otherwise(F.raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(8).withColumn("note", failing_expr))
    assert collect_sorted(table.read()) == [(1, "old")]

    table.replace(rows((2, "new")))
    assert collect_sorted(table.read()) == [(2, "new")]
    assert table.obsolete_folders() == [table.folder(1), table.folder(2)]


def test_append_matches_columns_by_name_and_enforces_schema(table, rows):
    table.append(rows((1, "a")))
    table.append(rows((2, "b")).select("note", "id"))
    base_df = rows((3, "c"))
    for df in (
        base_df.drop("id"),
        base_df.withColumn("id", F.lit("3")),
        base_df.toDF("id", "x"),
    ):
        with pytest.raises(SchemaMismatchError):
            table.append(df)
    table.append_new(rows((2, "again"), (3, None)), ["id"])
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (3, None)]
    assert table.obsolete_folders() == []


def test_upsert_updates_deletes_and_compacts(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_KEYED_FOLDERS", 3)
    expected = {}
    changes = [
        {1: "a", 2: "b", 9: None},
        {2: None, 3: "c"},
        {2: "back", 3: "d"},
        {1: None},
        {},
    ]
    for change in changes:
        table.upsert(rows(*change.items()), ["id"], delete=F.isnull("note"))
        expected = {key: note for key, note in (expected | change).items() if note}
        assert collect_sorted(table.read()) == sorted(expected.items())
    assert table.profile().live_versions == [4, 5]


def test_reading_missing_table_or_document_raises(table, workspace):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(FileNotFoundError):
        workspace.read_document("features")
    workspace.write_document("features", ["a"])
    workspace.write_document("features", ["ž", None])
    assert workspace.read_document("features") == ["ž", None]


def test_layers_register_in_place_and_drop_preserves_files(workspace, table, rows):
    write_delimited(rows((0, "raw")), workspace.path(Layer.RAW, "notes.csv"))
    write_delimited(rows((5, "text")), workspace.path(Layer.RAW, "memo.csv"))
    rows((6, "half")).write.parquet(
        workspace.table(Layer.FEATURES, "unfinished").folder(1)
    )
    table.append(rows((1, "a")))
    rows((7, "half")).write.parquet(table.folder(2))
    table.append(rows((2, "b")))

    warehouse = Warehouse.of(workspace)
    for _ in range(2):
        assert warehouse.register_layers(workspace) == {
            "memo": Layer.RAW,
            "notes": Layer.PRIMARY,
        }
    assert collect_sorted(warehouse.table("notes")) == [(1, "a"), (2, "b")]
    assert collect_sorted(warehouse.table("memo")) == [(5, "text")]

    paths_before = sorted(Path(workspace.root).glob("0*/**/*"))
    warehouse.drop_table("memo")
    assert warehouse.table_names() == ["notes"]
    warehouse.drop()
    assert not workspace.spark.catalog.databaseExists(warehouse.namespace)
    assert sorted(Path(workspace.root).glob("0*/**/*")) == paths_before


def test_registering_keyed_table_exposes_latest_rows_without_writing_files(
    workspace, table, rows
):
    table.upsert(rows((1, "a"), (2, "b"), (3, "gone")), ["id"])
    table.upsert(rows((2, "c"), (3, None)), ["id"], delete=F.isnull("note"))
    warehouse = Warehouse.of(workspace)
    paths_before = sorted(Path(table.path).rglob("*"))
    for _ in range(2):
        warehouse.register_layers(workspace)
    assert collect_sorted(warehouse.table("notes")) == [(1, "a"), (2, "c")]
    assert warehouse.table_names() == ["notes"]
    assert sorted(
        Path(table.path).rglob("*")
    ) == paths_before and table.profile().key == ["id"]

    table.upsert(rows((1, "d")), ["id"])
    assert (
        collect_sorted(table.read()) == [(1, "d"), (2, "c")]
        and table.profile().num_rows == 1
    )
    warehouse.drop()


def test_raw_file_and_appended_table_totals_match_reference_sql(
    spark, odd_source, tmp_path
):
    raw_df = read_input(spark, odd_source, "bank_trans")
    write_delimited(raw_df, str(tmp_path / "raw"))
    by_purpose_sql = """
        SELECT k_symbol, count(*) AS n_rows, count(amount) AS n_amounts,
            coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount
        FROM bank_trans GROUP BY ALL"""
    totals_df = jobs.raw_purpose_totals(spark, str(tmp_path / "raw"))
    assert_same_rows(totals_df, run_sql(odd_source, by_purpose_sql))

    by_type_sql = """
        SELECT transaction_type, count(*) AS n_rows,
            count(*) FILTER ((transaction_date < '1997-01-01') IS NOT TRUE) AS n_appended,
            coalesce(sum(transaction_amount), 0)::DECIMAL(18, 2) AS total_amount,
            min(transaction_date) AS first_date, max(transaction_date) AS last_date
        FROM clean_transactions GROUP BY ALL"""
    totals_df = jobs.transaction_type_totals(cleaning.transactions(raw_df))
    assert_same_rows(
        totals_df, run_sql(odd_source, definition("clean_transactions", by_type_sql))
    )


def test_exported_layers_are_profiled_from_their_files(spark, small_source):
    table_specs = {
        "accounts": (
            "03_primary",
            "clean_accounts",
            "account_creation_date < '1997-01-01'",
        ),
        "eod_balance": ("02_elaboration", "eod_balance", "true"),
        "incidents": ("03_primary", "first_incidents", "true"),
        "transactions": ("01_raw", "clean_transactions", "true"),
    }
    expected = []
    for name, (layer, relation, condition) in table_specs.items():
        data = run_sql(
            small_source, definition(relation, f"FROM {relation} WHERE {condition}")
        )
        expected.append((name, layer, *data.shape, sorted(data.column_names)))
    assert collect_sorted(jobs.register_layer_tables(spark, small_source)) == expected


def test_daily_table_requires_partition_filter(spark, workspace, table):
    schema = "day date, id bigint"
    records = [(date(2021, 3, day), day) for day in (1, 2, 3)]
    daily_table = DailyTable(Warehouse.of(workspace), "notes", table, schema, "day")
    for _ in range(2):
        daily_table.replace(create_local_frame(spark, records, schema))
    with pytest.raises(PartitionFilterRequiredError):
        daily_table.read()
    with pytest.raises(ValueError, match="only be replaced"):
        table.append(create_local_frame(spark, records, schema))
    filtered_df = daily_table.read(first_day=date(2021, 3, 2))
    assert collect_sorted(filtered_df.select("day", "id")) == records[1:]
    assert "2021-03-02" in explain_plan(filtered_df).partition("PartitionFilters")[2]


def test_stored_query_parameters_prevent_sql_injection(spark, rows):
    query = "SELECT id FROM {notes} WHERE note = :note"
    notes_df = rows((1, "a"), (2, "' OR ''='"))
    assert collect_sorted(
        run_stored_query(spark, query, {"notes": notes_df}, note="' OR ''='")
    ) == [(2,)]


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, rows):
    with scratch.scratch_scope(spark):
        path, *_ = scratch.stage(rows((1, "a"))).inputFiles()
        assert spark.conf.get(scratch.CHECKPOINT_DIR_SETTING) in path and files.exists(
            spark, path
        )
    assert not files.exists(spark, path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
