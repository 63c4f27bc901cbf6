"""Stateful deduplication of a booking stream, regardless of how late duplicates arrive.

``dropDuplicates`` reads and writes one state entry per booking. Here each entry holds all IDs for
one shard of a date bucket, so a micro-batch accesses few entries, and only those for its own dates.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Changing either value invalidates existing checkpoints.
_DAYS_PER_STATE_KEY = 64
_N_SHARDS = 16

_STATE_KEYS = ["period", "shard"]

# Each merge sorts all IDs in a state entry, so amortize it over many Arrow batches.
_BATCHES_PER_MERGE = 50


def deduplicate_booking_stream(bookings: DataFrame) -> DataFrame:
    """Keep the first occurrence of each signed booking. Duplicates share the same ID and date."""
    # Encode as integers: pandas would turn dates and decimals into objects, and nullable IDs into floats.
    encoded = bookings.selectExpr(
        f"nvl2(trans_id, unix_date(booking_date) div {_DAYS_PER_STATE_KEY}, 0) AS period",
        f"nvl2(trans_id, pmod(xxhash64(trans_id), {_N_SHARDS}), -1) AS shard",
        "coalesce(account_id, 0) AS account_id",
        "coalesce(trans_id, 0) AS trans_id",
        "account_id IS NOT NULL AS has_account",
        "trans_id IS NOT NULL AS has_id",
        "unix_date(booking_date) AS day",
        "bigint(flow * 100) AS cents",
    )
    deduplicated = encoded.groupBy(*_STATE_KEYS).applyInPandasWithState(
        _filter_unseen_bookings,
        encoded.drop(*_STATE_KEYS).schema,
        "gaps binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated.select(
        F.when(F.col("has_account"), F.col("account_id")).alias("account_id"),
        F.date_from_unix_date("day").alias("booking_date"),
        F.when(F.col("has_id"), F.col("trans_id")).alias("trans_id"),
        F.expr("cents * 0.01").cast(bookings.schema["flow"].dataType).alias("flow"),
    )


def _filter_unseen_bookings(
    _: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield bookings with unseen IDs. The state holds the sorted IDs, delta-encoded and compressed."""
    seen_ids = np.frombuffer(
        zlib.decompress(state.get[0]) if state.exists else b"", "<i8"
    ).cumsum()
    for pdf in map(pd.concat, batched(parts, _BATCHES_PER_MERGE)):
        n_seen = len(seen_ids)
        seen_ids, first_indices = np.unique(
            np.append(seen_ids, pdf["trans_id"].to_numpy()), return_index=True
        )
        yield pdf.drop(columns=_STATE_KEYS).take(
            first_indices[first_indices >= n_seen] - n_seen
        )
    state.update(
        (zlib.compress(np.diff(seen_ids, prepend=0).astype("<i8").tobytes(), 1),)
    )
