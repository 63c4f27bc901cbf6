"""Serialize sparse counts to compressed bytes so that one Spark row can hold thousands of them."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Parallel arrays of keys and their counts, both non-negative.
Counts = tuple[np.ndarray, np.ndarray]

# Header fields: number of keys, bytes per key delta, bytes per count.
_HEADER_FORMAT = "<qBB"


def pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the keys and compress them with their counts. The keys must be sorted."""
    deltas = downcast_unsigned(np.diff(keys, prepend=0))
    counts = downcast_unsigned(counts)
    header = struct.pack(_HEADER_FORMAT, len(keys), deltas.itemsize, counts.itemsize)
    return header + pa.compress(
        deltas.tobytes() + counts.tobytes(), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> Counts:
    n_keys, delta_bytes, count_bytes = struct.unpack_from(_HEADER_FORMAT, packed)
    body = packed[struct.calcsize(_HEADER_FORMAT) :]
    data = pa.decompress(body, n_keys * (delta_bytes + count_bytes), "zstd")
    deltas = np.frombuffer(data, f"u{delta_bytes}", n_keys)
    counts = np.frombuffer(data, f"u{count_bytes}", n_keys, deltas.nbytes)
    return deltas.astype(np.int64).cumsum(), counts.astype(np.int64)


def pack_counts_by_group(
    groups: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> Iterator[tuple]:
    """Yield each non-empty group with its packed counts. The keys must be sorted."""
    order = np.argsort(downcast_unsigned(groups), kind="stable")
    sizes = np.bincount(groups)
    ends = np.cumsum(sizes)
    for group in np.flatnonzero(sizes).tolist():
        indices = order[ends[group] - sizes[group] : ends[group]]
        yield group, pack(keys[indices], counts[indices])


def merge_counts(partial_counts: Iterable[Counts]) -> Counts:
    """Sum one or more partial counts by key, returning the sorted distinct keys and totals."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
