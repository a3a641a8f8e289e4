"""Summary statistics, quantiles and rates of timed calls."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fleetgauge.functions.numbers import integer_divide
from fleetgauge.functions.times import period_start
from fleetgauge.plans.ranking import compute_values_at_ranks
from fleetgauge.plans.running import explode_range

PERCENTILES = (50, 75, 90, 95, 99)
# The sketch's relative rank error is at most 1/10,000, well within the 0.1 percent tolerance for p99.
_SKETCH_ACCURACY = 10_000


def get_call_samples(updates: DataFrame) -> DataFrame:
    """Return the deduplicated timed-call samples from metric updates."""
    is_timed_call = (
        (F.col("op") == "sample")
        & F.col("metric").isNotNull()
        & F.col("value").isNotNull()
    )
    columns = ["seq", "ts_ms", "hostname", "record_name", "metric", "value", "op_count"]
    return updates.where(is_timed_call).select(*columns).distinct()


def _summary_aggregates() -> list[Column]:
    variance = F.coalesce(F.var_samp("value"), F.lit(0.0))
    return [
        F.count("*").alias("n_samples"),
        F.avg("value").alias("mean_value"),
        variance.alias("variance_value"),
        F.sqrt(variance).alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def _approx_percentile_aggregates() -> list[Column]:
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in PERCENTILES], _SKETCH_ACCURACY
    )
    return [quantiles[i].alias(f"p{percent}") for i, percent in enumerate(PERCENTILES)]


def _with_period(samples: DataFrame, period_ms: int) -> DataFrame:
    return samples.withColumn("period_ms", period_start("ts_ms", period_ms))


def _period_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-key window ordered by period.

    Use it on rows already aggregated by key and period, so partition size depends on the time range, not data volume.
    """
    return Window.partitionBy(*keys).orderBy("period_ms")


def _fill_idle_periods(
    periods: DataFrame, keys: Sequence[str], period_ms: int
) -> DataFrame:
    """Forward-fill the empty periods between the rows of each key, flagging the filled rows as ``idle``."""
    ranges = periods.withColumn(
        "last_ms", F.lead("period_ms").over(_period_window(keys)) - period_ms
    )
    ranges = ranges.withColumnRenamed("period_ms", "own_ms")
    filled = explode_range(
        ranges, "period_ms", F.col("own_ms"), F.coalesce("last_ms", "own_ms"), period_ms
    )
    return filled.withColumn("idle", F.col("period_ms") > F.col("own_ms")).drop(
        "own_ms", "last_ms"
    )


def sample_stats(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample variance (0 for one sample), stddev, min and max of ``value`` per key."""
    return samples.groupBy(*keys).agg(*_summary_aggregates())


def approximate_quantiles(
    samples: DataFrame, keys: Sequence[str], period_ms: int
) -> DataFrame:
    """Estimate percentiles per key and period with a mergeable sketch. Gaps between periods are filled with zeros."""
    grouped = _with_period(samples, period_ms).groupBy("period_ms", *keys)
    filled = _fill_idle_periods(
        grouped.agg(F.count("*").alias("n_samples"), *_approx_percentile_aggregates()),
        keys,
        period_ms,
    )
    stat_cols = ["n_samples", *[f"p{percent}" for percent in PERCENTILES]]
    return filled.select(
        *keys,
        "period_ms",
        *[
            F.when(F.col("idle"), 0).otherwise(F.col(name)).alias(name)
            for name in stat_cols
        ],
    )


def _nearest_rank(percent: int, size: Column) -> Column:
    return integer_divide(size * percent + 99, 100)


def exact_quantiles(
    samples: DataFrame, keys: Sequence[str], period_ms: int
) -> DataFrame:
    """Compute exact percentiles per key and period with the nearest-rank method."""
    rank_fns = {
        f"p{percent}": partial(_nearest_rank, percent) for percent in PERCENTILES
    }
    return compute_values_at_ranks(
        _with_period(samples, period_ms), [*keys, "period_ms"], "value", rank_fns
    )


def compute_call_rates(
    samples: DataFrame, keys: Sequence[str], period_ms: int
) -> DataFrame:
    """Compute the call count and integer time per call for each period, with the running count, min and max time."""
    time_per_call = integer_divide("value", F.col("op_count"))
    periods = (
        _with_period(samples.where(F.col("op_count") > 0), period_ms)
        .groupBy(*keys, "period_ms")
        .agg(
            F.sum("op_count").alias("n_ops"),
            F.sum("value").alias("total_time"),
            F.min(time_per_call).alias("fastest"),
            F.max(time_per_call).alias("slowest"),
        )
    )
    cumulative_window = _period_window(keys)
    return periods.select(
        *keys,
        "period_ms",
        "n_ops",
        "total_time",
        integer_divide("total_time", F.col("n_ops")).alias("avg_time"),
        F.sum("n_ops").over(cumulative_window).alias("total_ops"),
        F.min("fastest").over(cumulative_window).alias("min_time"),
        F.max("slowest").over(cumulative_window).alias("max_time"),
    )


def compute_snapshot_stats(
    samples: DataFrame, keys: Sequence[str], period_ms: int
) -> DataFrame:
    """Compute per-period statistics with the cumulative count, min and max. Idle periods are forward-filled."""
    cumulative_window = _period_window(keys)
    stat_cols = {
        "total_samples": F.sum("n_samples").over(cumulative_window),
        "period_mean": F.col("mean_value"),
        "period_stddev": F.col("stddev_value"),
        "period_min": F.col("min_value"),
        "period_max": F.col("max_value"),
        "life_min": F.min("min_value").over(cumulative_window),
        "life_max": F.max("max_value").over(cumulative_window),
    }
    periods = sample_stats(
        _with_period(samples, period_ms), [*keys, "period_ms"]
    ).withColumns(stat_cols)
    return _fill_idle_periods(periods, keys, period_ms).select(
        *keys, "period_ms", *stat_cols
    )
