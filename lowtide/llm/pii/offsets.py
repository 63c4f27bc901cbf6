"""Column expressions for working with text offsets in near-linear time in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 512


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers with a Hillis-Steele scan."""
    n_steps = F.length(F.bin(F.size(values)))

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, element_or_zero(acc, i - stride))
        )

    return F.aggregate(F.sequence(F.lit(0), n_steps - 1), values, scan_step)


def element_or_zero(values: Column, index: Column) -> Column:
    """Return the array element at a zero-based index, or 0 if the index is out of bounds."""
    return F.coalesce(F.get(values, index), F.lit(0))


def chunk_text(text: Column) -> Column:
    """Split a text into fixed-size chunks, because Spark scans from the start to find an offset."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)


def slice_chunked_text(chunks: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a chunked text, by zero-based code point offsets."""
    first_chunk, last_chunk = (
        (offset / CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    joined_chunks = F.array_join(
        F.transform(F.sequence(first_chunk, last_chunk), lambda i: F.get(chunks, i)), ""
    )
    return F.substr(joined_chunks, start - first_chunk * CHUNK_CHARS + 1, end - start)
