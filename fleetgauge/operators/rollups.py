"""Metric rollups across hosts and over time."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import array_sum
from fleetgauge.functions.times import HOUR_MS, SECOND_MS, period_start
from fleetgauge.operators.packed_slices import pack_samples, aggregate_packs_to_slices
from fleetgauge.operators.samples import (
    ARRIVAL_ORDER,
    deduplicate_points,
    explode_points,
)
from fleetgauge.plans.hot_keys import (
    MAX_ROWS_IN_TASK,
    DataFrameTransform,
    apply_by_group_size,
    find_hot_keys,
)
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.ranking import compute_exact_median
from fleetgauge.plans.running import RunningSum, running
from fleetgauge.plans.staging import materialize, materialize_with_metrics
from fleetgauge.schemas import CLUSTER_SERIES_KEYS, SERIES_KEYS

SLICE_MS = 15 * SECOND_MS
# About two weeks of batches for a series that reports once a minute.
MAX_BATCHES_IN_TASK = 20_000
# A batch with more points than this is weighted proportionally higher in hot key detection.
_POINTS_PER_BATCH = 60
# Packing more batches per task produces denser packs.
_MAX_BATCHES_PER_PACK_CHUNK = 100_000
# Rows sorted per task when computing medians, enough for a few maximum-size groups.
_MAX_ROWS_PER_SORT = 4 * MAX_ROWS_IN_TASK

# A multi-pass aggregate takes samples and grouping columns, and returns those columns plus one result column.
MultiPassAggregate = Callable[[DataFrame, Sequence[str]], DataFrame]


def slice_series(
    samples: DataFrame,
    slice_ms: int = SLICE_MS,
    origin_ms: int = 0,
    arrival: Sequence[str] = (),
) -> DataFrame:
    """Downsample to one row per series and time slice.

    If a series can have duplicate timestamps, pass the ``arrival`` ordering columns to keep the latest arrival.

    ``value`` is an exponential moving average (alpha = 0.5) seeded with the earliest sample, so 10, 20, 30 give
    22.5. ``mean_value`` is the arithmetic mean. A slice has at most one value per millisecond, which bounds the
    size of the collected list.
    """
    bucketed = samples.withColumn(
        "slice_ms", period_start("ts_ms", slice_ms, origin_ms)
    )
    bucketed = bucketed.withColumn("_hash", F.xxhash64("slice_ms", *SERIES_KEYS))
    ordered_window = Window.partitionBy("_hash", "slice_ms", *SERIES_KEYS).orderBy(
        "ts_ms", *map(F.desc, arrival)
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_ts = F.col("time_before")
    values = F.col("values")
    bucketed = bucketed.withColumn("time_before", F.lag("ts_ms").over(ordered_window))
    if arrival:
        bucketed = bucketed.where(~previous_ts.eqNullSafe(F.col("ts_ms")))
    return (
        bucketed.withColumn("values", F.collect_list("value").over(unbounded_window))
        .where(previous_ts.isNull())
        .select(
            *SERIES_KEYS,
            "slice_ms",
            F.aggregate(values, values[0], lambda acc, value: (acc + value) / 2).alias(
                "value"
            ),
            (array_sum(values, "double") / F.array_size(values)).alias("mean_value"),
        )
    )


def cluster_rollup(series_slices: DataFrame) -> DataFrame:
    """Compute the sum, count, max and min of series values per slice. ``plain_sum`` sums their arithmetic means."""
    return series_slices.groupBy(*CLUSTER_SERIES_KEYS, "slice_ms").agg(
        F.sum("value").alias("metric_sum"),
        F.count("*").alias("hosts_count"),
        F.max("value").alias("metric_max"),
        F.min("value").alias("metric_min"),
        F.sum("mean_value").alias("plain_sum"),
    )


def cluster_slices(
    batches: DataFrame,
    to_points: DataFrameTransform = explode_points,
    max_batches_in_task: int = MAX_BATCHES_IN_TASK,
) -> DataFrame:
    """Compute the cross-host rollup of stored batches. ``to_points`` may filter out samples to exclude them.

    A regular series is shuffled once, before its batches are exploded, and a single sort handles both deduplication
    and slicing. A hot series is instead distributed at the sample level and deduplicated before the shuffle.
    """

    def slice_regular_series(regular_batches: DataFrame) -> DataFrame:
        return slice_series(
            to_points(regular_batches.repartition(*SERIES_KEYS)), arrival=ARRIVAL_ORDER
        )

    def slice_hot_series(hot_batches: DataFrame) -> DataFrame:
        return slice_series(deduplicate_points(to_points(hot_batches)))

    return cluster_rollup(
        apply_by_group_size(
            batches,
            SERIES_KEYS,
            max_batches_in_task,
            slice_regular_series,
            slice_hot_series,
            _batch_weight(),
        )
    )


def on_time_cluster_slices(
    batches: DataFrame,
    max_delay_ms: int,
    first_ms: int,
    last_ms: int,
    max_batches_in_task: int = _MAX_BATCHES_PER_PACK_CHUNK,
) -> DataFrame:
    """Compute :func:`cluster_slices` for samples from ``first_ms`` to ``last_ms`` delayed by 0 to ``max_delay_ms``.

    A streaming job runs the packing and aggregation steps separately and buffers the packs between them.
    """
    batches = batches.where(
        F.col("received_ms").between(first_ms, min(last_ms + max_delay_ms, 2**63 - 1))
    )
    return packed_cluster_slices(
        pack_on_time_samples(batches, max_delay_ms, max_batches_in_task),
        first_ms,
        last_ms,
    )


def pack_on_time_samples(
    batches: DataFrame,
    max_delay_ms: int,
    max_batches_in_task: int = _MAX_BATCHES_PER_PACK_CHUNK,
) -> DataFrame:
    """Pack the samples that arrived 0 to ``max_delay_ms`` late, combining many batches into each row."""
    received_ms = F.col("received_ms")
    timestamped_batches = batches.where(received_ms.isNotNull())
    return pack_samples(
        timestamped_batches,
        received_ms - max_delay_ms,
        received_ms,
        SLICE_MS,
        max_batches_in_task,
    )


def packed_cluster_slices(packs: DataFrame, first_ms: int, last_ms: int) -> DataFrame:
    """Compute the cross-host rollup of :func:`pack_on_time_samples` output from ``first_ms`` to ``last_ms``."""
    merge_funcs = {
        "metric_sum": F.sum,
        "hosts_count": F.sum,
        "metric_max": F.max,
        "metric_min": F.min,
        "plain_sum": F.sum,
    }
    partial_aggs = aggregate_packs_to_slices(packs, first_ms, last_ms, SLICE_MS)
    return partial_aggs.groupBy(*CLUSTER_SERIES_KEYS, "slice_ms").agg(
        *[merge(name).alias(name) for name, merge in merge_funcs.items()]
    )


def _batch_weight() -> Column:
    return F.greatest(F.array_size("points.ts_ms") / _POINTS_PER_BATCH, F.lit(1))


def slice_average() -> Column:
    """Return the mean across hosts for a rollup row."""
    return F.col("metric_sum") / F.col("hosts_count")


def cluster_average(slices: DataFrame) -> DataFrame:
    """Convert each rollup row to a cluster-level point holding the mean across hosts."""
    return slices.select(
        *CLUSTER_SERIES_KEYS,
        F.col("slice_ms").alias("ts_ms"),
        slice_average().alias("value"),
    )


def host_hourly(
    summaries: DataFrame, period_ms: int = HOUR_MS, mean: str = "arithmetic"
) -> DataFrame:
    """Aggregate batch summaries to one row per series and hour of receive time.

    ``metric_avg`` is the unweighted mean of the batch means. With ``mean="pairwise"`` it is an exponential moving
    average (alpha = 0.5) seeded with 0, which gives more weight to the end of the hour.
    """
    group = [*SERIES_KEYS, "hour_ms"]
    bucketed = summaries.withColumn("hour_ms", period_start("received_ms", period_ms))
    if mean == "arithmetic":
        average = F.avg("batch_avg")
    elif mean == "pairwise":
        bucketed = running(
            bucketed,
            group,
            ["received_ms", "batch_avg"],
            halvings=RunningSum(F.lit(1), backward=True),
        )
        average = F.sum(F.col("batch_avg") * F.pow(F.lit(0.5), "halvings"))
    else:
        raise ValueError(f"mean must be 'arithmetic' or 'pairwise', not {mean!r}")
    return bucketed.groupBy(*group).agg(*host_hour_aggregates(average))


def host_hour_aggregates(average: Column) -> list[Column]:
    """Return the aggregate expressions that compute the hourly host rollup from batch summaries."""
    return [
        F.count("*").alias("n_batches"),
        average.alias("metric_avg"),
        F.max("batch_max").alias("metric_max"),
        F.min("batch_min").alias("metric_min"),
    ]


def cluster_hourly(slices: DataFrame, period_ms: int = HOUR_MS) -> DataFrame:
    """Aggregate the rollup by hour. The ``slices`` column lists the slice averages, 240 in a full hour."""
    slice_struct = F.struct("slice_ms", slice_average().alias("value"))
    return slices.groupBy(
        period_start("slice_ms", period_ms).alias("hour_ms"), *CLUSTER_SERIES_KEYS
    ).agg(
        F.count("*").alias("n_slices"),
        F.avg(slice_average()).alias("metric_avg"),
        F.max("metric_max").alias("metric_max"),
        F.min("metric_min").alias("metric_min"),
        F.sort_array(F.collect_list(slice_struct)).alias("slices"),
    )


def custom_rollup(
    samples: DataFrame,
    keys: Sequence[str],
    period_ms: int,
    aggregates: Mapping[str, Column | MultiPassAggregate],
) -> DataFrame:
    """Group samples by the given keys and period, and compute the given aggregates.

    Each aggregate is either an aggregate expression, which may be a grouped pandas UDF, or a multi-pass function
    such as :func:`median_deviation`.
    """
    group = [*keys, "period_ms"]
    bucketed = samples.withColumn("period_ms", period_start("ts_ms", period_ms))
    single_pass_aggs = [
        agg.alias(name) for name, agg in aggregates.items() if isinstance(agg, Column)
    ]
    multi_pass_aggs = {
        name: agg for name, agg in aggregates.items() if not isinstance(agg, Column)
    }
    if multi_pass_aggs:
        bucketed = materialize(bucketed)
    result = (
        bucketed.groupBy(*group).agg(*single_pass_aggs)
        if single_pass_aggs
        else bucketed.select(*group).distinct()
    )
    for name, agg_func in multi_pass_aggs.items():
        result = null_safe_join(
            result, agg_func(bucketed, group).toDF(*group, name), group, "left"
        )
    return result.select(*group, *aggregates)


def median_deviation(
    samples: DataFrame, group: Sequence[str], max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Compute the exact median absolute deviation (MAD) of each group.

    The partition count is based on the row count. Shuffle size is a poor estimate, since the rows take over ten
    times as much space during the sort.
    """
    abs_deviation = F.abs(F.col("value") - F.col("median")).alias("distance")
    group_sizes, (n_rows,) = materialize_with_metrics(
        samples.groupBy(*group).agg(F.count("*").alias("_rows")), F.sum("_rows")
    )
    n_partitions = max(
        (n_rows or 0) // _MAX_ROWS_PER_SORT,
        samples.sparkSession.sparkContext.defaultParallelism,
    )

    def compute_with_window(regular_df: DataFrame) -> DataFrame:
        # A window buffers one group at a time. A groupBy median would buffer many and sort the rest again.
        group_window = Window.partitionBy(*group)
        repartitioned = regular_df.repartition(n_partitions, *group)
        deviations = repartitioned.withColumn(
            "median", F.median("value").over(group_window)
        ).select(*group, abs_deviation)
        return deviations.select(
            *group, F.median("distance").over(group_window).alias("median")
        ).distinct()

    def compute_with_ranking(hot_df: DataFrame) -> DataFrame:
        with_median = null_safe_join(
            hot_df, compute_exact_median(hot_df, group, "value"), group
        )
        return compute_exact_median(
            with_median.select(*group, abs_deviation), group, "distance"
        )

    if (
        hot_keys := find_hot_keys(group_sizes, group, max_rows_in_task, F.col("_rows"))
    ) is None:
        return compute_with_window(samples)
    regular_df, hot_df = (
        null_safe_join(samples, hot_keys, group, how)
        for how in ("left_anti", "left_semi")
    )
    return compute_with_window(regular_df).unionByName(compute_with_ranking(hot_df))
