"""Helpers for running NumPy and Arrow kernels over whole texts in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lowtide.llm.corpus import sanitize_text

# Kernels use a few dozen bytes of memory per byte of text. Blocks of this size fit in CPU cache.
BLOCK_BYTES = 1 << 19
# Counting and word lookup kernels amortize their per-call overhead over a whole batch.
BATCH_BYTES = 1 << 23
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


class TextSplits(NamedTuple):
    """Flattened words or lines in order, the parent text index of each, and the count per text."""

    values: pa.Array
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TextSplits:
    """Split texts into words on ASCII whitespace."""
    lists = pc.ascii_split_whitespace(texts)
    return _flatten_non_empty(lists, lists.flatten())


def split_lines(texts: pa.Array) -> TextSplits:
    """Split texts into lines, dropping blank lines."""
    lists = pc.split_pattern(texts, "\n")
    return _flatten_non_empty(lists, pc.ascii_trim_whitespace(lists.flatten()))


def _flatten_non_empty(lists: pa.ListArray, trimmed_values: pa.Array) -> TextSplits:
    is_non_empty = pc.greater(pc.binary_length(trimmed_values), 0)
    parent_indices = pc.list_parent_indices(lists).filter(is_non_empty).to_numpy()
    counts = np.bincount(parent_indices, minlength=len(lists))
    return TextSplits(lists.flatten().filter(is_non_empty), parent_indices, counts)


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as integer codes below ``len(values)``, with -1 for null."""
    return (
        pc.dictionary_encode(values).indices.fill_null(-1).to_numpy().astype(np.int64)
    )


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum consecutive segments of ``values``; empty segments sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    is_non_empty = lengths > 0
    sums[is_non_empty] = np.add.reduceat(
        values, segment_offsets(lengths)[is_non_empty], dtype=dtype
    )
    return sums


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def concat_bytes(values: pa.Array) -> bytes:
    """Concatenate all string or binary values into one bytes object."""
    return pc.binary_join(
        build_list_array(values.cast(pa.binary()), [len(values)]), b""
    )[0].as_py()


def iter_block_slices(
    values: pa.Array, block_size: int, length_fn: Callable = pc.binary_length
) -> Iterator[slice]:
    """Yield slices whose total length exceeds ``block_size`` by at most that of their last value."""
    block_ids = segment_offsets(length_fn(values).fill_null(0).to_numpy()) // block_size
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def release_memory() -> None:
    """Return unused Arrow and C allocator memory to the OS, as workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batch_size() -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit."""
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def apply_text_kernel(
    kernel: Kernel, schema_ddl: str, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply ``kernel`` to ``text`` and return a struct column. Only the text is sent to Python."""
    limit_arrow_batch_size()
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def compute(texts: pa.Array) -> pa.Array:
        results = (
            kernel(texts[block]) for block in iter_block_slices(texts, block_bytes)
        )
        return pa.concat_batches(
            pa.record_batch(result, arrow_schema) for result in results
        ).to_struct_array()

    # Nondeterministic so that a filter on the result does not make the optimizer run the UDF twice.
    return F.arrow_udf(compute, return_type).asNondeterministic()(sanitize_text())


def map_text_batches(
    documents: DataFrame, kernel: Kernel, schema_ddl: str
) -> DataFrame:
    """Apply ``kernel`` to each batch of texts and return its output rows, such as partial counts."""
    limit_arrow_batch_size()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(kernel(batch["text"]), arrow_schema) for batch in batches
        )

    return documents.select(sanitize_text().alias("text")).mapInArrow(
        compute, schema_ddl
    )
