"""Skew-tolerant running aggregates over ordered groups of any size.

A window function sorts each group in one task, which fails on the collection account that holds
a third of all bookings, or on a ranking of the whole portfolio. :class:`OrderedScan`
range-partitions such skewed groups into slices, runs the window per slice, and carries each
slice's totals into the following ones. Slice boundaries come from a sample, but they only affect
load balancing: results are exact for any boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lowtide.config import SEED
from lowtide.session import (
    fits_broadcast,
    get_rows_per_task,
    get_shuffle_partitions,
    get_small_group_rows,
    spread,
)
from lowtide.sources.scratch import collect_to_local_frame, stage

# A group is skewed when it exceeds one shuffle partition's share of the rows. A slice is a quarter
# of that share, capped at the rows per task. This gives at most about four slices per shuffle
# partition or one per task, which bounds everything this module collects or broadcasts.
SLICES_PER_SHARE = 4
SAMPLES_PER_SLICE = 16

# Column holding the row's 1-based slice number, or 0 if its group is not split.
SLICE = "_slice"

_GROUP = "_group"
_BOUNDARIES = "_cuts"
_NEXT_BOUNDARY = "_next_cut"


@dataclass(frozen=True)
class OrderedScan:
    """A scan over groups of ``keys``, sorted ascending by ``order`` with nulls first.

    With no keys, the whole table is one group. ``cuts`` has one row per skewed group, listing the
    lower boundaries of its second and later slices; it is None if no group is skewed.
    ``has_heavy_ties`` is True if a large number of rows tie on ``order``. ``heavy_ids`` lists the
    keys of the skewed groups when the key is a single integer column.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    max_cuts: int = 0
    has_heavy_ties: bool = False
    n_rows: int = 0
    heavy_ids: tuple[int, ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ) -> OrderedScan:
        """Detect the skewed groups in ``df`` by sampling. Pass ``n_rows`` to avoid a count."""
        spark = df.sparkSession
        n_rows = df.count() if n_rows is None else n_rows
        scan = cls(tuple(keys), tuple(order), n_rows=n_rows)
        if n_rows <= get_small_group_rows(spark):
            return scan

        partition_share = min(
            n_rows / get_shuffle_partitions(spark),
            SLICES_PER_SHARE * get_rows_per_task(spark),
        )
        skew_threshold = max(partition_share, get_small_group_rows(spark))
        sample_threshold = SLICES_PER_SHARE * SAMPLES_PER_SLICE
        sorted_samples = F.sort_array(F.collect_set(F.struct(*order)))
        skewed_df = (
            df.sample(min(sample_threshold / skew_threshold, 1.0), SEED)
            .groupBy(scan._group().alias(_GROUP))
            .agg(
                F.filter(
                    sorted_samples, lambda _, i: (i + 1) % SAMPLES_PER_SLICE == 0
                ).alias(_BOUNDARIES),
                F.count("*").alias("n_samples"),
                (F.count("*") - F.size(sorted_samples) > SAMPLES_PER_SLICE).alias(
                    "has_ties"
                ),
            )
            .where(F.col("n_samples") > sample_threshold)
        )
        skewed_table = skewed_df.toArrow()
        if not skewed_table.num_rows:
            return scan
        group_ids = (
            [group[0].as_py() for group in skewed_table[_GROUP]]
            if len(keys) == 1
            else []
        )
        return replace(
            scan,
            cuts=spark.createDataFrame(skewed_table, skewed_df.schema).select(
                _GROUP, _BOUNDARIES
            ),
            max_cuts=max(len(boundaries) for boundaries in skewed_table[_BOUNDARIES]),
            has_heavy_ties=any(skewed_table["has_ties"].to_pylist()),
            heavy_ids=(
                tuple(group_ids)
                if all(isinstance(group_id, int) for group_id in group_ids)
                else ()
            ),
        )

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by slice and sorted by ``order``."""
        return Window.partitionBy(*self._slice_keys).orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        """The cumulative window from the start of the slice through the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def in_first_slice(self) -> Column:
        return F.col(SLICE) <= 1

    def split(self, df: DataFrame, merge_copies: bool = False) -> DataFrame:
        """Assign each row to a slice by binary search over its group's boundaries.

        Rows of skewed groups are materialised because every carry-over computation rereads them.
        Duplicate rows always land in the same slice, however many there are; ``merge_copies``
        deduplicates skewed groups when ``has_heavy_ties`` is set.
        """
        df = df.withColumn(SLICE, F.lit(0))
        if self.cuts is None:
            return df
        candidates = df.where(self._has_heavy_id()) if self.heavy_ids else df
        skewed_df = self._with_cuts(candidates, "inner")
        slice_idx = F.col(SLICE)
        for bit in reversed(range(self.max_cuts.bit_length())):
            reached_boundary = F.get(
                _BOUNDARIES, slice_idx + (2**bit - 1)
            ) <= F.struct(*self.order)
            skewed_df = skewed_df.withColumn(
                SLICE, slice_idx + F.when(reached_boundary, 2**bit).otherwise(0)
            )
        skewed_df = skewed_df.withColumns(
            {SLICE: slice_idx + 1, _NEXT_BOUNDARY: F.get(_BOUNDARIES, slice_idx)}
        ).drop(_BOUNDARIES)
        skewed_df = stage(
            skewed_df.distinct() if merge_copies and self.has_heavy_ties else skewed_df
        )
        if not self.keys:
            return skewed_df
        return self._uncut(df).unionByName(skewed_df, allowMissingColumns=True)

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition sliced rows into enough partitions that the window sort does not spill."""
        return spread(sliced_df, self.n_rows, *self._slice_keys)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its group."""
        if self.cuts is None:
            return df.withColumn(SLICE, F.lit(0))
        slices = F.when(
            F.col(_BOUNDARIES).isNotNull(),
            F.sequence(F.lit(1), F.size(_BOUNDARIES) + 1),
        )
        slices = slices.otherwise(F.array(F.lit(0)))
        return (
            self._with_cuts(df).withColumn(SLICE, F.explode(slices)).drop(_BOUNDARIES)
        )

    def join(
        self,
        sliced_df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str] = (),
        keep_order: bool = False,
    ) -> DataFrame:
        """Inner-join sliced rows to ``lookup_df`` on the group keys, using the slice as the salt.

        ``keep_order`` hints a shuffle hash join so that a later scan can skip its sort; each task
        then holds its groups' lookup rows in memory.
        """
        salted_df = (
            self.replicate(lookup_df) if SLICE in self._slice_keys else lookup_df
        )
        salted_df = salted_df.hint("shuffle_hash") if keep_order else salted_df
        return sliced_df.join(salted_df, [*self._slice_keys, *on])

    def look_up(self, sliced_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """:meth:`join` to a narrow, materialised table, broadcast if it fits to avoid a shuffle."""
        if fits_broadcast(lookup_df):
            return sliced_df.join(F.broadcast(lookup_df), list(self.keys))
        return self.join(sliced_df, lookup_df)

    def lead(self, order_column: str) -> Column:
        """Return an ordering column's value in the group's next row, among all the fitted rows."""
        next_slice_start = (
            F.lit(None) if self.cuts is None else F.col(_NEXT_BOUNDARY)[order_column]
        )
        return F.call_function(
            "lead", F.col(order_column), F.lit(1), next_slice_start
        ).over(self.window)

    def accumulate(
        self,
        sliced_df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima (including the current row) and group totals to sliced rows.

        Summed values must not be null. Maxima ignore nulls, so the running maximum of a value
        that increases with the sort order acts as a forward fill.
        """
        sums, maxima, totals = sums or {}, maxima or {}, totals or {}
        running_window = self.so_far
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        windowed_df = sliced_df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in sums.items()}
            | {
                name: F.max(value).over(running_window)
                for name, value in maxima.items()
            }
            | {name: F.sum(value).over(full_window) for name, value in totals.items()}
        )
        if self.cuts is None:
            return windowed_df
        carry = F.col("_carry")
        return (
            windowed_df.withColumn(_GROUP, self._group())
            .join(
                F.broadcast(self._carries(sliced_df, sums, maxima, totals)),
                [_GROUP, SLICE],
                "left",
            )
            .withColumns(
                {name: F.col(name) + F.coalesce(carry[name], F.lit(0)) for name in sums}
                | {name: F.greatest(F.col(name), carry[name]) for name in maxima}
                | {name: F.coalesce(carry[name], F.col(name)) for name in totals}
            )
            .select(*windowed_df.columns)
        )

    def _carries(
        self,
        sliced_df: DataFrame,
        sums: Mapping[str, Column],
        maxima: Mapping[str, Column],
        totals: Mapping[str, Column],
    ) -> DataFrame:
        """Return one row per slice of a skewed group, with the carry-over from its other slices."""
        slice_aggregates = (
            sliced_df.where(F.col(SLICE) > 0)
            .groupBy(*self.keys, SLICE)
            .agg(
                *[
                    F.sum(value).alias(name)
                    for name, value in {**sums, **totals}.items()
                ],
                *[F.max(value).alias(name) for name, value in maxima.items()],
            )
        )
        group_window = Window.partitionBy(*self.keys)
        preceding_window = group_window.orderBy(SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = F.struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in sums],
            *[F.max(name).over(preceding_window).alias(name) for name in maxima],
            *[F.sum(name).over(group_window).alias(name) for name in totals],
        )
        return collect_to_local_frame(
            slice_aggregates.select(
                self._group().alias(_GROUP), SLICE, carry.alias("_carry")
            )
        )

    @property
    def _slice_keys(self) -> tuple[str, ...]:
        """The partition keys. Omits the slice if no group is split, so later steps can reuse the shuffle."""
        return self.keys if self.keys and self.cuts is None else (*self.keys, SLICE)

    def _group(self) -> Column:
        """Combine the group keys into a single null-safe join key."""
        return F.struct(*self.keys) if self.keys else F.lit(0)

    def _has_heavy_id(self) -> Column:
        """Return a predicate for skewed keys, which is cheaper than a join and allows file skipping."""
        return F.col(self.keys[0]).isin(*self.heavy_ids)

    def _uncut(self, df: DataFrame) -> DataFrame:
        if self.heavy_ids:
            return df.where(F.isnull(self.keys[0]) | ~self._has_heavy_id())
        return self._with_cuts(df, "left_anti")

    def _with_cuts(self, df: DataFrame, how: str = "left") -> DataFrame:
        if not self.keys:
            return df.select(
                "*", self.cuts.select(_BOUNDARIES).scalar().alias(_BOUNDARIES)
            )
        keyed_df = df.withColumn(_GROUP, self._group())
        return keyed_df.join(F.broadcast(self.cuts), _GROUP, how).drop(_GROUP)


def _fit_and_split(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n_rows: int | None = None
) -> tuple[OrderedScan, DataFrame]:
    """Fit a scan and split ``df``. Input that may be skewed is materialised, as it is reread."""
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows > get_small_group_rows(df.sparkSession):
        df, n_rows = stage(df), None
    scan = OrderedScan.fit(df, keys, order, n_rows)
    return scan, scan.split(df)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add running sums, running maxima and group totals to a DataFrame in a single step.

    ``order`` must be unique within each group. Pass ``n_rows``, the row count or an upper bound on
    it, to avoid a count.
    """
    scan, sliced_df = _fit_and_split(df, keys, order, n_rows)
    return scan.accumulate(sliced_df, sums, maxima, totals).drop(SLICE, _NEXT_BOUNDARY)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return add_running_aggregates(
        df, keys, order, sums={output_col: F.lit(1)}, n_rows=n_rows
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank within its group, as SQL ``RANK``; null for a null value.

    ``id_col`` breaks ties in the sort order only, so that even a very large tie can be sliced.
    """
    sort_key_df = df.withColumn(
        "_order", F.struct(F.isnull(value_col), -F.col(value_col))
    )
    scan, sliced_df = _fit_and_split(sort_key_df, keys, ["_order", id_col])
    numbered_df = scan.accumulate(sliced_df, sums={"_position": F.lit(1)})
    # The running maximum propagates the position of a tie's first row until the value changes.
    tie_start = F.struct("_order", (-F.col("_position")).alias("earliness"))
    ranked_df = scan.accumulate(numbered_df, maxima={"_tie_start": tie_start})
    rank = F.when(F.col(value_col).isNotNull(), -F.col("_tie_start.earliness"))
    return ranked_df.select(*df.columns, rank.alias(output_col))
