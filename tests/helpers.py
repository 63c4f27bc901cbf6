"""Test helpers for computing reference results and comparing them with Spark output."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lowtide.operators.matrix import FeatureMatrix
from lowtide.sources.inputs import SCHEMAS, input_path


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle write record count of each stage run."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    counts = []
    sc.addJobTag(job_tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    counts += [
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    ]


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def make_feature_matrix(spark: SparkSession, pandas_df: pd.DataFrame) -> FeatureMatrix:
    """Build a matrix with the index as ``account_id`` and all columns but ``target`` as features."""
    df = spark.createDataFrame(
        pa.table(pandas_df.rename_axis("account_id").reset_index())
    )
    feature_names = [name for name in pandas_df if name != "target"]
    return FeatureMatrix.from_columns(
        df, feature_names, df.drop(*feature_names).columns
    )


def pairwise_auc(scores: pd.DataFrame) -> float:
    """Compute ROC AUC by comparing every positive row with every negative row."""
    probabilities = scores.probability_positive.to_numpy()
    is_positive = scores.target.to_numpy(bool)
    return (
        float(
            np.sign(
                probabilities[is_positive, None] - probabilities[~is_positive]
            ).mean()
            + 1
        )
        / 2
    )


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the tables present in the source directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if Path(input_path(source, name)).exists():
                connection.read_parquet(input_path(source, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _is_inexact(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_columns = [
        field.name for field in table.schema if not _is_inexact(field.type)
    ]
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    return table.sort_by(
        [(name, "ascending") for name in exact_columns + float_columns]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order; floats may differ by ``tolerance``."""
    actual, expected = (
        _sort_rows(data if isinstance(data, pa.Table) else data.toArrow())
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col) == pc.list_value_length(
                expected_col
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        assert (
            actual_col.is_null() == expected_col.is_null()
        ), f"{name} is null in other rows"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=tolerance, err_msg=name
            )
        elif actual_col != expected_col:
            mismatch_index = pc.index(
                pc.not_equal(actual_col, expected_col), True
            ).as_py()
            mismatched_rows = [
                data.slice(mismatch_index, 1).to_pylist() for data in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs: {mismatched_rows[0]} != {mismatched_rows[1]}"
            )
