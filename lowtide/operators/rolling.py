"""Rolling-window features of balance histories.

A *series* is one rolling statistic of one column for one window size; a feature aggregates an
account's series to a scalar. Histories are shuffled once, in blocks of consecutive rows that
overlap by one window, and each task computes the series of many blocks at a time with NumPy.

Nearly every account fits in one block and is aggregated there. Larger accounts are never loaded
into a single task: each block emits moments and value ranges, Spark merges the moments, and the
ranges bound each median tightly enough for a second pass to find the exact value by counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from lowtide.functions.arrays import constant_array, from_matrix, with_computed_column
from lowtide.functions.feature_names import (
    AGGREGATIONS,
    STATISTICS,
    RollingFeature,
    parse_feature_name,
)
from lowtide.functions.window_math import (
    SUMMARY_FIELDS,
    SlidingWindows,
    aggregate_summaries,
    summarise_segments,
)
from lowtide.operators.balance import FLOW_COLUMNS
from lowtide.operators.matrix import FeatureMatrix
from lowtide.operators.scans import add_running_aggregates
from lowtide.session import (
    choose_partition_count,
    get_rows_per_task,
    get_shuffle_partitions,
    get_small_group_rows,
)
from lowtide.sources.scratch import stage

# Minimum window size per statistic. For smaller windows it is undefined and its series is empty.
_MIN_WINDOW_SIZE = {"std": 2, "skew": 3, "kurt": 4}

# Smaller magnitudes are floating-point noise, which would otherwise determine the sign and size
# of a ratio.
_ZERO_TOLERANCE = 1e-9

# Number of cells (value ranges) that a block emits per series. A median estimated from the cells
# alone has a rank error of at most 1/256.
_CELLS_PER_BLOCK = 256

# Number of rows a task processes at a time; small enough to fit in the CPU cache.
_ROWS_PER_CHUNK = 16_384

# Approximations depend on block boundaries, so their block size is independent of session config.
APPROX_BLOCK_ROWS = 100_000

_SERIES_KEYS = ["account_id", "series_no"]


class _SeriesSpec(NamedTuple):
    column: str
    window: int
    statistic: str
    with_median: bool


class _RollingPlan(NamedTuple):
    """The series and aggregations that each task computes.

    ``outputs`` holds (series index, aggregation) pairs. ``decimals`` maps each column to its
    decimal scale, or to None for a floating-point column.
    """

    series: list[_SeriesSpec]
    outputs: list[tuple[int, str]]
    decimals: dict[str, int | None]
    block_rows: int
    overlap: int


def rolling_features(
    history: DataFrame, features: Sequence[RollingFeature], n_rows: int = 0
) -> FeatureMatrix:
    """Compute the given features for every account in ``history``.

    ``history`` holds individual rows, or spans if it has an ``n_rows`` column. An account's
    ``row_no`` values must be consecutive and the feature columns non-null. Only full windows are
    used; a feature with too few of them is null, except that an empty sum is 0. Floating-point
    noise around zero is set to 0. Pass the row count as ``n_rows`` to get enough partitions that
    sorting does not spill.
    """
    names = tuple(feature.name for feature in features)
    if not features:
        accounts = history.select("account_id").distinct()
        return FeatureMatrix(
            accounts.withColumn("features", constant_array([], "double")), names
        )
    _validate_features(features)
    block_rows = get_small_group_rows(history.sparkSession)
    features_df = _compute_feature_arrays(
        history, features, block_rows, exact_medians=True, n_rows=n_rows
    )
    return FeatureMatrix(features_df, names)


def compute_named_features(history: DataFrame, names: Sequence[str]) -> FeatureMatrix:
    """Compute only the basic and ratio features listed in ``names``, in that order.

    Training and scoring both compute features through this module, which prevents
    training/serving skew.
    """
    return _compute_by_name(partial(rolling_features, history), names)


def compute_period_features(
    spans: DataFrame, periods: DataFrame, names: Sequence[str]
) -> FeatureMatrix:
    """Compute each period's named features over its account's rows from ``first_day`` to ``last_day``.

    Each account is shuffled and its series computed once, even if its periods overlap. Its spans
    must fit in one block. Both DataFrames are counted, so they should be materialised.
    """
    return _compute_by_name(
        partial(_compute_period_rolling_features, spans, periods), names
    )


def _compute_period_rolling_features(
    history: DataFrame, periods: DataFrame, features: Sequence[RollingFeature]
) -> FeatureMatrix:
    spark = history.sparkSession
    names = tuple(feature.name for feature in features)
    if not features:
        return FeatureMatrix(
            periods.withColumn("features", constant_array([], "double")), names
        )
    _validate_features(features)
    work = _build_rolling_plan(history, features, get_small_group_rows(spark))
    value_cols = [F.col(name).cast("double") for name in work.decimals]
    combined_df = history.select(
        "account_id", "row_no", "n_rows", "balance_date", *value_cols
    ).unionByName(
        periods.select(
            "account_id", F.lit(0).alias("n_rows"), F.struct("*").alias("period")
        ),
        allowMissingColumns=True,
    )
    features_df = (
        combined_df.repartition(
            choose_partition_count(spark, combined_df.count()), "account_id"
        )
        .sortWithinPartitions("account_id", "row_no")
        .withColumn("block", F.lit(0))
        .mapInArrow(
            partial(_aggregate_periods, work),
            f"{_schema_ddl(periods)}, features array<double>",
        )
    )
    return FeatureMatrix(features_df, names)


def _validate_features(features: Sequence[RollingFeature]) -> None:
    for feature in features:
        is_supported = (
            feature.statistic in STATISTICS and feature.aggregation in AGGREGATIONS
        )
        if not is_supported or feature.window < 1:
            raise ValueError(f"no such feature: {feature.name}")


def _compute_by_name(
    compute_fn: Callable[[Sequence[RollingFeature]], FeatureMatrix],
    names: Sequence[str],
) -> FeatureMatrix:
    parsed = {name: parse_feature_name(name) for name in names}
    malformed = [name for name in parsed if not parsed[name]]
    if malformed:
        raise ValueError(f"malformed feature names: {malformed}")
    matrix = compute_fn(
        sorted({feature for name in parsed for feature in parsed[name]})
    )
    ratio_pairs = [
        (pair[0].name, pair[1].name) for pair in parsed.values() if len(pair) == 2
    ]
    return (matrix.with_ratios(ratio_pairs) if ratio_pairs else matrix).select(names)


def approximate_medians(
    history: DataFrame,
    features: Sequence[RollingFeature],
    block_rows: int = APPROX_BLOCK_ROWS,
) -> DataFrame:
    """Approximate median features in one pass, as ``account_id, feature_name, n_windows, value``.

    Values are exact for accounts that fit in one block; otherwise the rank error is at most 0.4%.
    """
    if any(feature.aggregation != "median" for feature in features):
        raise ValueError("only median features can be approximated")
    count_features = [feature._replace(aggregation="count") for feature in features]
    names = constant_array([feature.name for feature in features], "string")
    position = F.col("position")
    values = F.col("features")
    return (
        _compute_feature_arrays(
            history, [*features, *count_features], block_rows, exact_medians=False
        )
        .select("*", F.posexplode(names).alias("position", "feature_name"))
        .select(
            "account_id",
            "feature_name",
            values[position + len(features)].cast("long").alias("n_windows"),
            values[position].alias("value"),
        )
    )


def _build_rolling_plan(
    history: DataFrame, features: Sequence[RollingFeature], block_rows: int
) -> _RollingPlan:
    """Build a plan with the features' series deduplicated and sorted by column and window."""
    series_ids = {
        key: i for i, key in enumerate(sorted({feature[:3] for feature in features}))
    }
    median_keys = {
        feature[:3] for feature in features if feature.aggregation == "median"
    }
    overlap = max(feature.window for feature in features)
    return _RollingPlan(
        series=[_SeriesSpec(*key, key in median_keys) for key in series_ids],
        outputs=[
            (series_ids[feature[:3]], feature.aggregation) for feature in features
        ],
        decimals={
            column: _get_decimal_scale(history, column) for column, _, _ in series_ids
        },
        block_rows=max(block_rows, overlap),
        overlap=overlap,
    )


def _compute_feature_arrays(
    history: DataFrame,
    features: Sequence[RollingFeature],
    block_rows: int,
    exact_medians: bool,
    n_rows: int = 0,
) -> DataFrame:
    """Return a materialised DataFrame of ``account_id`` and the ``features`` array."""
    work = _build_rolling_plan(history, features, block_rows)
    spans = _assign_blocks(history, work)
    # This stage is CPU-heavy per byte, so AQE must not coalesce its partitions by size.
    spark = history.sparkSession
    n_partitions = max(
        get_shuffle_partitions(spark), n_rows // get_rows_per_task(spark)
    )
    first_pass_df = stage(
        spans.repartition(n_partitions, "account_id", "block")
        .sortWithinPartitions("account_id", "block", "row_no")
        .mapInArrow(
            partial(_aggregate_single_block_accounts, work),
            f"{_schema_ddl(spans)}, features array<double>",
        )
        .withColumn("is_whole", F.col("features").isNotNull())
    )
    single_block_df = first_pass_df.where("is_whole").select("account_id", "features")
    multi_block_df = first_pass_df.where(~F.col("is_whole")).select(*spans.columns)
    if not multi_block_df.count():
        return single_block_df
    return single_block_df.unionByName(
        stage(_merge_blocks(multi_block_df, work, exact_medians))
    )


def _get_decimal_scale(history: DataFrame, column: str) -> int | None:
    data_type = history.schema[column].dataType
    if isinstance(data_type, DecimalType):
        return data_type.scale
    return 0 if isinstance(data_type, IntegralType) else None


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def _assign_blocks(history: DataFrame, work: _RollingPlan) -> DataFrame:
    """Replicate each span to every block that has a window overlapping it."""
    n_rows = F.col("n_rows") if "n_rows" in history.columns else F.lit(1)
    spans = history.select(
        "account_id",
        "row_no",
        n_rows.alias("n_rows"),
        *[F.col(name).cast("double") for name in work.decimals],
    )
    first_block = F.expr(f"row_no div {work.block_rows}")
    last_block = F.expr(f"(row_no + n_rows - 1 + {work.overlap}) div {work.block_rows}")
    return spans.withColumn("block", F.explode(F.sequence(first_block, last_block)))


def _merge_blocks(
    spans: DataFrame, work: _RollingPlan, exact_medians: bool
) -> DataFrame:
    """Compute features for multi-block accounts by merging their per-block summaries."""
    n_partitions = get_shuffle_partitions(spans.sparkSession)
    by_block = spans.repartition(n_partitions, "account_id", "block").groupBy(
        "account_id", "block"
    )
    blocks = stage(spans.select("account_id", "block").distinct())
    key_ddl = f"{_schema_ddl(spans.select('account_id'))}, series_no bigint"
    cell_ddl = ", ".join(f"{name} double" for name in SUMMARY_FIELDS)
    cells = stage(
        by_block.applyInArrow(
            lambda block: _summarise_cells(work, block), f"{key_ddl}, {cell_ddl}"
        )
    )

    median_series_ids = [
        series_id for series_id, spec in enumerate(work.series) if spec.with_median
    ]
    median_bounds = _compute_median_bounds(
        cells.where(F.col("series_no").isin(median_series_ids))
    )
    medians = median_bounds.select(*_SERIES_KEYS, F.col("low").alias("median"))
    if exact_medians and median_series_ids:
        candidates = by_block.cogroup(
            blocks.join(median_bounds, "account_id").groupBy("account_id", "block")
        ).applyInArrow(
            lambda block, bounds: _count_median_candidates(work, block, bounds),
            f"{key_ddl}, value double, n double",
        )
        medians = _compute_middle_values(candidates, _SERIES_KEYS).select(
            *_SERIES_KEYS, ((F.col("lower") + F.col("upper")) / 2).alias("median")
        )

    series_ids = F.explode(F.sequence(F.lit(0), F.lit(len(work.series) - 1)))
    all_series = (
        blocks.select("account_id").distinct().withColumn("series_no", series_ids)
    )
    summary = F.array(*[F.coalesce(name, F.lit(0.0)) for name in SUMMARY_FIELDS])
    sorted_summaries = F.sort_array(
        F.collect_list(F.struct("series_no", summary.alias("summary")))
    )
    summaries = (
        all_series.join(_merge_moments(cells), _SERIES_KEYS, "left")
        .join(medians, _SERIES_KEYS, "left")
        .groupBy("account_id")
        .agg(F.flatten(sorted_summaries["summary"]).alias("features"))
    )

    def summaries_to_features(flattened: np.ndarray) -> pa.ListArray:
        return _build_feature_arrays(
            work, flattened.reshape(len(flattened), len(work.series), -1).T
        )

    return with_computed_column(
        summaries, "features", "array<double>", summaries_to_features
    )


def _merge_moments(cells: DataFrame) -> DataFrame:
    means = cells.groupBy(*_SERIES_KEYS).agg(
        (F.sum("total") / F.sum("n")).alias("mean")
    )
    n = F.col("n")
    delta = F.col("total") / F.col("n") - F.col("mean")
    return (
        cells.join(means, _SERIES_KEYS)
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.sum(n).alias("n"),
            F.sum("total").alias("total"),
            F.sum(F.col("m2") + n * delta**2).alias("m2"),
            F.sum(F.col("m3") + 3 * F.col("m2") * delta + n * delta**3).alias("m3"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def _compute_median_bounds(cells: DataFrame) -> DataFrame:
    """Return ``low`` and ``high`` bounds guaranteed to contain each series' middle values.

    Replacing every value with its cell's minimum can only lower the median, and replacing it
    with the cell's maximum can only raise it.
    """
    endpoints = cells.unpivot([*_SERIES_KEYS, "n"], ["low", "high"], "end", "value")
    return (
        _compute_middle_values(endpoints, [*_SERIES_KEYS, "end"])
        .groupBy(*_SERIES_KEYS)
        .agg(F.min("lower").alias("low"), F.max("upper").alias("high"))
    )


def _compute_middle_values(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``lower`` and ``upper`` median of each group from its value counts."""
    merged_counts = stage(
        value_counts.groupBy(*keys, "value").agg(F.sum("n").alias("n"))
    )
    n = F.col("n")
    cumulative = add_running_aggregates(
        merged_counts, keys, ["value"], sums={"so_far": n}, totals={"in_all": n}
    )
    midpoint_offset = 2 * F.col("so_far") - F.col("in_all")
    return cumulative.groupBy(*keys).agg(
        F.min(F.when(midpoint_offset >= 0, F.col("value"))).alias("lower"),
        F.min(F.when(midpoint_offset > 0, F.col("value"))).alias("upper"),
    )


def _find_block_starts(spans: pa.Table) -> np.ndarray:
    account_ids = spans["account_id"].to_numpy()
    block_ids = spans["block"].to_numpy()
    return np.flatnonzero(
        np.r_[
            True,
            (account_ids[1:] != account_ids[:-1]) | (block_ids[1:] != block_ids[:-1]),
        ]
    )


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into chunks so that no block is split across chunks."""
    remainder = None
    for batch in batches:
        spans = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else []), batch]
        )
        starts = _find_block_starts(spans)
        row_offsets = np.r_[0, np.cumsum(spans["n_rows"].to_numpy())][starts]
        _, first_block_idx = np.unique(
            row_offsets // _ROWS_PER_CHUNK, return_index=True
        )
        boundaries = starts[first_block_idx]
        yield from (
            spans[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )
        remainder = spans[boundaries[-1] :]
    if remainder:
        yield remainder


def _compute_rolling_series(
    work: _RollingPlan, spans: pa.Table
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield (series indices, values, window count per block) for each column and window size."""
    lengths = spans["n_rows"].to_numpy()
    span_idx = np.repeat(np.arange(len(lengths)), lengths)
    span_offsets = np.cumsum(lengths) - lengths
    pos_in_span = np.arange(len(span_idx)) - span_offsets[span_idx]
    block_offsets = span_offsets[_find_block_starts(spans)]
    block_lengths = np.diff(block_offsets, append=len(span_idx))
    row_no_in_block = np.arange(1, len(span_idx) + 1) - np.repeat(
        block_offsets, block_lengths
    )
    row_no = spans["row_no"].to_numpy()[span_idx] + pos_in_span
    belongs_to_block = row_no // work.block_rows == spans["block"].to_numpy()[span_idx]

    defined_series = [
        (series_id, spec)
        for series_id, spec in enumerate(work.series)
        if spec.window >= _MIN_WINDOW_SIZE.get(spec.statistic, 1)
    ]
    for column, column_series in groupby(defined_series, lambda item: item[1].column):
        values = spans[column].to_numpy()[span_idx]
        if column in FLOW_COLUMNS:
            values[pos_in_span > 0] = 0.0
        windows = SlidingWindows(values, work.decimals[column])
        for window_size, window_series in groupby(
            column_series, lambda item: item[1].window
        ):
            is_window_end = belongs_to_block & (row_no_in_block >= window_size)
            if is_window_end.any():
                series_ids, specs = zip(*window_series)
                mask = is_window_end[window_size - 1 :]
                series_values = np.stack(
                    [
                        windows.statistic(spec.statistic, window_size)[mask]
                        for spec in specs
                    ]
                )
                yield list(series_ids), series_values, np.add.reduceat(
                    is_window_end, block_offsets
                )


def _build_feature_arrays(work: _RollingPlan, summaries: np.ndarray) -> pa.ListArray:
    """Build each account's feature array from summaries of shape (field, series, account)."""
    aggregated = aggregate_summaries(summaries)
    values = np.column_stack(
        [aggregated[aggregation][series_id] for series_id, aggregation in work.outputs]
    )
    return from_matrix(np.where(np.abs(values) < _ZERO_TOLERANCE, 0.0, values))


def _aggregate_single_block_accounts(
    work: _RollingPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one feature row per single-block account and pass other spans through."""
    with_median = np.array([spec.with_median for spec in work.series])
    for spans in _rebatch_by_block(batches):
        starts = _find_block_starts(spans)
        sizes = np.diff(starts, append=len(spans))
        offset = (
            spans["row_no"].to_numpy() - spans["block"].to_numpy() * work.block_rows
        )
        end = (offset + spans["n_rows"].to_numpy())[starts + sizes - 1]
        is_single_block = (offset[starts] >= 0) & (end < work.block_rows)

        summaries = np.zeros((len(SUMMARY_FIELDS), len(work.series), len(starts)))
        if is_single_block.any():
            for series_ids, series_values, counts in _compute_rolling_series(
                work, spans.filter(np.repeat(is_single_block, sizes))
            ):
                series_idx, block_idx = np.ix_(
                    series_ids, np.flatnonzero(is_single_block)[counts > 0]
                )
                summaries[:, series_idx, block_idx] = summarise_segments(
                    series_values, counts[counts > 0], with_median[series_ids]
                )
        features = _build_feature_arrays(work, summaries)
        feature_rows = spans.take(starts).append_column("features", features)
        yield from feature_rows.filter(is_single_block).to_batches()
        # Skip blocks that contain only the overlap with the previous block, as they have no windows.
        passthrough = spans.filter(np.repeat(~is_single_block & (end > 0), sizes))
        null_features = pa.nulls(len(passthrough), features.type)
        yield from passthrough.append_column("features", null_features).to_batches()


def _aggregate_periods(
    work: _RollingPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each period with features aggregated over its segment of the account's series."""
    with_median = np.array([spec.with_median for spec in work.series])
    for table in _rebatch_by_block(batches):
        periods = table["period"].drop_null().combine_chunks()
        if not len(periods):
            continue
        spans = table.drop_columns("period").filter(table["period"].is_null())
        account_idx, first_row, n_rows = _locate_periods(spans, periods)
        summaries = np.zeros((len(SUMMARY_FIELDS), len(work.series), len(periods)))
        for series_ids, series_values, counts in _compute_rolling_series(work, spans):
            lengths = n_rows - work.series[series_ids[0]].window + 1
            starts = (np.cumsum(counts) - counts)[account_idx] + first_row
            non_empty = np.flatnonzero(lengths > 0)
            chunk_ids = np.cumsum(lengths[non_empty]) // _ROWS_PER_CHUNK
            for chunk in (
                non_empty[chunk_ids == chunk_id] for chunk_id in np.unique(chunk_ids)
            ):
                segments = [
                    series_values[:, start : start + n]
                    for start, n in zip(starts[chunk], lengths[chunk])
                ]
                series_idx, period_idx = np.ix_(series_ids, chunk)
                summaries[:, series_idx, period_idx] = summarise_segments(
                    np.hstack(segments), lengths[chunk], with_median[series_ids]
                )
        period_batch = pa.RecordBatch.from_struct_array(periods)
        yield period_batch.append_column(
            "features", _build_feature_arrays(work, summaries)
        )


def _locate_periods(spans: pa.Table, periods: pa.StructArray) -> tuple[np.ndarray, ...]:
    """Return each period's account index in ``spans``, row offset in that account and row count."""
    account_ids, span_account_idx = np.unique(
        spans["account_id"].to_numpy(), return_inverse=True
    )
    account_idx = account_ids.searchsorted(np.asarray(periods.field("account_id")))
    lengths = spans["n_rows"].to_numpy()
    # Pack the account index and the day into a single non-decreasing key for binary search.
    span_keys = (span_account_idx << 32) + spans["balance_date"].cast(
        pa.int32()
    ).to_numpy()
    row_keys = np.repeat(
        span_keys - (np.cumsum(lengths) - lengths), lengths
    ) + np.arange(lengths.sum())
    start, end = (
        row_keys.searchsorted(
            (account_idx << 32) + periods.field(day_field).cast(pa.int32()).to_numpy(),
            side,
        )
        for day_field, side in (("first_day", "left"), ("last_day", "right"))
    )
    return (
        account_idx,
        start - np.repeat(span_account_idx, lengths).searchsorted(account_idx),
        end - start,
    )


def _build_series_table(
    spans: pa.Table, results: dict[int, np.ndarray], columns: Sequence[str]
) -> pa.Table:
    """Build a block's result table.

    ``results`` maps each series index to an array with one row per name in ``columns``.
    """
    values = np.hstack([np.empty((len(columns), 0)), *results.values()])
    series_ids = np.repeat(
        np.array(list(results), "int64"),
        [result.shape[1] for result in results.values()],
    )
    account_ids = pa.repeat(spans["account_id"][0], len(series_ids))
    return pa.table(
        {
            "account_id": account_ids,
            "series_no": series_ids,
            **dict(zip(columns, values)),
        }
    )


def _summarise_cells(work: _RollingPlan, spans: pa.Table) -> pa.Table:
    """Sort each of a block's series, split it into equal-frequency cells and summarise each cell."""
    cells = {}
    for series_ids, series_values, (count,) in _compute_rolling_series(
        work, spans.sort_by("row_no")
    ):
        starts = np.arange(0, count, -(-count // _CELLS_PER_BLOCK))
        no_medians = np.zeros(len(series_ids), bool)
        summaries = summarise_segments(
            np.sort(series_values), np.diff(starts, append=count), no_medians
        )
        cells.update(zip(series_ids, summaries.swapaxes(0, 1)))
    return _build_series_table(spans, cells, SUMMARY_FIELDS)


def _count_median_candidates(
    work: _RollingPlan, spans: pa.Table, median_bounds: pa.Table
) -> pa.Table:
    """Return a block's value counts after clipping each series to its median bounds."""
    bounds_by_series = {
        row["series_no"]: (row["low"], row["high"]) for row in median_bounds.to_pylist()
    }
    counts = {
        series_id: np.array(
            np.unique(values.clip(*bounds_by_series[series_id]), return_counts=True)
        )
        for series_ids, series_values, _ in _compute_rolling_series(
            work, spans.sort_by("row_no")
        )
        for series_id, values in zip(series_ids, series_values)
        if series_id in bounds_by_series
    }
    return _build_series_table(spans, counts, ("value", "n"))
