"""Helpers for handling large arrays as Spark expressions and NumPy matrices."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal as a single expression, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Without this, the optimizer may inline ``value`` into a lambda and compute it per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def select_elements(array: Column, indices: Iterable[int]) -> Column:
    """Select the array elements at the given zero-based indices."""
    index_array = constant_array(indices, "int")
    return let(
        array, lambda values: F.transform(index_array, lambda index: values[index])
    )


def to_matrix(lists: pa.ListArray, width: int = -1) -> np.ndarray:
    """Convert equal-length lists to a matrix, with NaN for null. Empty input requires ``width``."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def to_list_array(values: pa.Array | np.ndarray, n_rows: int) -> pa.ListArray:
    """Split a flat array into ``n_rows`` equal-length lists."""
    width = len(values) // n_rows if n_rows else 0
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to lists, replacing non-finite values with null."""
    values = matrix.ravel()
    return to_list_array(pa.array(values, mask=~np.isfinite(values)), len(matrix))


def with_computed_column(
    df: DataFrame,
    name: str,
    data_type: str,
    compute: Callable[[np.ndarray], np.ndarray | pa.Array],
    batches_per_call: int = 1,
) -> DataFrame:
    """Add or replace a column computed with NumPy from batches of the ``features`` column.

    Uses ``mapInArrow`` because Spark 4.1 fails on a scalar UDF whose argument has nested lambdas.
    """
    schema = df.withColumn(name, F.lit(None).cast(data_type)).schema

    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(batches, batches_per_call):
            batch = pa.concat_batches(group) if len(group) > 1 else group[0]
            columns = dict(zip(batch.column_names, batch.columns))
            yield pa.record_batch(
                columns | {name: compute(to_matrix(batch["features"]))}
            )

    return df.mapInArrow(add_column, schema)
