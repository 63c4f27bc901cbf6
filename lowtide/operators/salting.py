"""Salted joins that distribute a hot key, such as a collection account, across many tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.session import get_shuffle_partitions, get_small_group_rows
from lowtide.sources.scratch import create_local_frame

# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 4

_N_SALTS, _SALT = "_n_salts", "_salt"


@dataclass(frozen=True)
class SaltingPlan:
    """Salt counts for the hot keys of a skewed join.

    ``busy`` maps each hot key to its number of salts, or is None if no key needs salting. It holds
    at most one key per shuffle partition, which bounds the broadcast size and leaves no unsalted
    key with more than one partition's share of the rows. It affects performance only, not results.
    """

    key: str
    busy: DataFrame | None = None

    @classmethod
    def fit(cls, df: DataFrame, key: str) -> SaltingPlan:
        """Detect hot keys in one pass over the key column."""
        return cls.from_counts(df.groupBy(key).count(), key, "count")

    @classmethod
    def from_counts(
        cls, key_counts: DataFrame, key: str, count_col: str
    ) -> SaltingPlan:
        """Build a plan from precomputed row counts, with one row per key."""
        spark = key_counts.sparkSession
        n_rows = F.col(count_col)
        n_partitions = get_shuffle_partitions(spark)
        skew_threshold = get_small_group_rows(spark)
        hot_keys = (
            key_counts.select(key, count_col)
            .where(n_rows > skew_threshold)
            .orderBy(n_rows.desc())
        )
        salt_counts = [
            (
                key_value,
                SALTS_PER_PARTITION
                * min(math.ceil(row_count / skew_threshold), n_partitions),
            )
            for key_value, row_count in hot_keys.take(n_partitions)
        ]
        schema = f"{key} {dict(key_counts.dtypes)[key]}, {_N_SALTS} int"
        return cls(
            key, create_local_frame(spark, salt_counts, schema) if salt_counts else None
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join a batch or streaming DataFrame to ``lookup_df`` on the key, salting hot keys.

        ``salt_by`` names the column hashed to pick the salt; it should vary within a key.
        """
        if self.busy is None:
            return df.join(lookup_df, self.key, how)
        n_salts = F.coalesce(_N_SALTS, F.lit(1))
        salt_exprs = (
            F.pmod(F.hash(salt_by), n_salts),
            F.explode(F.sequence(F.lit(0), n_salts - 1)),
        )
        df, lookup_df = (
            side.join(F.broadcast(self.busy), self.key, "left")
            .withColumn(_SALT, salt_expr)
            .drop(_N_SALTS)
            for side, salt_expr in zip((df, lookup_df), salt_exprs)
        )
        return df.join(lookup_df, [self.key, _SALT], how).drop(_SALT)
