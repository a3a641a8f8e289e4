"""Extract, deduplicate and aggregate samples from stored batches.

A batch holds about a minute of one series. Its *points* are the raw entries from the sender; a *sample* is a point
with a timestamp and a finite value. Senders resend samples after failures, sometimes with a different value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import deduplicate_by_field, size_or_zero, array_sum
from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import MINUTE_MS, period_start
from fleetgauge.plans.hot_keys import apply_by_group_size
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.staging import with_non_inlined_column
from fleetgauge.schemas import SERIES_KEYS

# Each run of the scheduled rollup processes the batches received in one interval of this length.
CYCLE_MS = 2 * MINUTE_MS
# Arrival order of duplicate samples. ``seq`` only breaks ties between batches of a series with the same receive time.
ARRIVAL_ORDER = ("received_ms", "point_no", "seq")
# About one week of a series sampled every three seconds.
_MAX_POINTS_IN_TASK = 200_000


def is_sample(point: Column) -> Column:
    return point["ts_ms"].isNotNull() & is_finite(point["value"])


def explode_points(batches: DataFrame) -> DataFrame:
    """Return one row per sample, duplicates included, with the batch columns, ``point_no``, ``ts_ms`` and ``value``."""
    points = batches.select("*", F.posexplode("points").alias("point_no", "point"))
    return (
        points.where(is_sample(F.col("point")))
        .select("*", "point.*")
        .drop("points", "point")
    )


def deduplicate_points(points: DataFrame, *extra_keys: Column) -> DataFrame:
    """Keep the last value to arrive per series and timestamp. Streams pass their time window as ``extra_keys``."""
    # Packing the order into one number instead of a struct keeps this a hash aggregate. Only the low bits of ``seq`` fit.
    tiebreaker = F.col("point_no") * F.lit(2**31) + F.pmod("seq", F.lit(2**31))
    arrival_order = F.col("received_ms").cast("decimal(19,0)") * 2**62 + tiebreaker
    return points.groupBy("ts_ms", *SERIES_KEYS, *extra_keys).agg(
        F.max_by("value", arrival_order).alias("value")
    )


def deduplicate_samples(
    batches: DataFrame, max_points_in_task: int = _MAX_POINTS_IN_TASK
) -> DataFrame:
    """Return the samples of all batches, deduplicated by series and timestamp.

    A normal series is shuffled and sorted before its batches are exploded, and only potential duplicates are
    aggregated. A hot series is exploded first, so that its samples are distributed across partitions.
    """

    def deduplicate_normal_series(normal_batches: DataFrame) -> DataFrame:
        points = _explode_with_duplicate_flag(normal_batches)
        maybe_duplicate = F.col("may_repeat")
        unique_points = points.where(~maybe_duplicate).select(
            "ts_ms", *SERIES_KEYS, "value"
        )
        return unique_points.unionByName(
            deduplicate_points(points.where(maybe_duplicate))
        )

    def deduplicate_hot_series(hot_batches: DataFrame) -> DataFrame:
        return deduplicate_points(explode_points(hot_batches))

    weight = F.greatest(size_or_zero("points.ts_ms"), F.lit(1))
    return apply_by_group_size(
        batches,
        SERIES_KEYS,
        max_points_in_task,
        deduplicate_normal_series,
        deduplicate_hot_series,
        weight,
    )


def _explode_with_duplicate_flag(batches: DataFrame) -> DataFrame:
    """Apply :func:`explode_points` and add ``may_repeat``, false only if the timestamp must be unique in its series.

    Duplicate timestamps can occur only within a batch, or where the time ranges of two batches overlap. Batches
    with equal ranges overlap completely, so their relative order does not matter.
    """
    timestamps = F.col("points.ts_ms")
    timestamp = F.col("ts_ms")
    range_cols = {
        "_hash": F.xxhash64(*SERIES_KEYS),
        "_first": F.array_min(timestamps),
        "_last": F.array_max(timestamps),
    }
    series_window = Window.partitionBy("_hash", *SERIES_KEYS).orderBy("_first", "_last")
    neighbour_bounds = {
        "_earlier_end": F.max("_last").over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "_later_start": F.lead("_first").over(series_window),
    }
    # Batches with a null arrival order also go through ``deduplicate_points``, which determines their result.
    missing_arrival_order = F.col("received_ms").isNull() | F.col("seq").isNull()
    needs_dedup = missing_arrival_order | (
        F.array_size(F.array_distinct(timestamps)) < F.array_size(timestamps)
    )
    points = explode_points(
        batches.withColumns(range_cols)
        .withColumns(neighbour_bounds)
        .withColumn("_irregular", needs_dedup)
    )
    overlaps = (timestamp <= F.col("_earlier_end")) | (
        timestamp >= F.col("_later_start")
    )
    return points.withColumn(
        "may_repeat", F.col("_irregular") | F.coalesce(overlaps, F.lit(False))
    )


def with_batch_samples(batches: DataFrame) -> DataFrame:
    """Add a ``samples`` array, deduplicated within each batch by keeping the last sample per timestamp."""
    return with_non_inlined_column(
        batches, "samples", deduplicate_by_field(F.filter("points", is_sample), "ts_ms")
    )


def summarize_batches(batches: DataFrame) -> DataFrame:
    """Compute the mean, maximum and minimum of each batch that has samples, without a shuffle."""
    values = F.col("samples.value")
    return (
        with_batch_samples(batches)
        .where(F.array_size("samples") > 0)
        .select(
            *SERIES_KEYS,
            "received_ms",
            (array_sum(values, "double") / F.array_size(values)).alias("batch_avg"),
            F.array_max(values).alias("batch_max"),
            F.array_min(values).alias("batch_min"),
        )
    )


def series_metadata(batches: DataFrame) -> DataFrame:
    """Return the batch count and the earliest receive and start times of each series."""
    return batches.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_batches"),
        F.min("received_ms").alias("received_ms"),
        F.min("start_ms").alias("start_ms"),
    )


def merge_series(batches: DataFrame) -> DataFrame:
    """Merge batches into series, with one row per sample and the series' earliest receive and start times.

    Samples are not collected into an array because the length of a series is unbounded.
    """
    merged = null_safe_join(
        deduplicate_samples(batches), series_metadata(batches), SERIES_KEYS
    )
    return merged.select(*SERIES_KEYS, "ts_ms", "value", "received_ms", "start_ms")


def describe_series(metadata: DataFrame, samples: DataFrame) -> DataFrame:
    """Join each series' metadata with the count, time range, last value and sum of its merged samples."""
    series_stats = samples.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_samples"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.max_by("value", "ts_ms").alias("last_value"),
        F.sum("value").alias("value_sum"),
    )
    return null_safe_join(metadata, series_stats, SERIES_KEYS, "left").fillna(
        {"n_samples": 0}
    )


def is_on_time(time_ms: Column, cycle_ms: int = CYCLE_MS, origin_ms: int = 0) -> Column:
    """Return whether a sample's timestamp falls in the cycle in which its batch arrived."""
    return period_start(time_ms, cycle_ms, origin_ms) == period_start(
        "received_ms", cycle_ms, origin_ms
    )


def split_late(
    batches: DataFrame, cycle_ms: int = CYCLE_MS, origin_ms: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split batches into their on-time samples and their late or early ones, which the scheduled rollup misses."""

    def filter_samples(on_time: bool) -> DataFrame:
        matching_points = F.filter(
            "points",
            lambda p: is_sample(p)
            & (is_on_time(p["ts_ms"], cycle_ms, origin_ms) == on_time),
        )
        return with_non_inlined_column(batches, "points", matching_points).where(
            F.array_size("points") > 0
        )

    return filter_samples(True), filter_samples(False)


def timing_counts(
    batches: DataFrame, cycle_ms: int = CYCLE_MS, origin_ms: int = 0
) -> DataFrame:
    """Count on-time, late and early samples, and compute the maximum delay, per series and arrival cycle."""
    timestamp = F.col("ts_ms")
    cycle_start = F.col("cycle_ms")
    points = explode_points(
        batches.withColumn("cycle_ms", period_start("received_ms", cycle_ms, origin_ms))
    )
    return points.groupBy(*SERIES_KEYS, "cycle_ms").agg(
        F.count_if(is_on_time(timestamp, cycle_ms, origin_ms)).alias("n_on_time"),
        F.count_if(timestamp < cycle_start).alias("n_late"),
        F.count_if(timestamp >= cycle_start + cycle_ms).alias("n_early"),
        F.max(F.when(timestamp < cycle_start, F.col("received_ms") - timestamp)).alias(
            "max_delay_ms"
        ),
    )
