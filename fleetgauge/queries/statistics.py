"""Reports on call latency, counters and gauges."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS
from fleetgauge.operators.counters import replay_changes, snapshot_values
from fleetgauge.operators.statistics import (
    PERCENTILES,
    approximate_quantiles,
    compute_call_rates,
    get_call_samples,
    exact_quantiles,
    sample_stats,
    compute_snapshot_stats,
)
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.inputs import load_table
from fleetgauge.streaming.latency import stream_call_statistics
from fleetgauge.streaming.replay import replay

_METHOD_KEYS = ["record_name", "metric"]
_HOST_METHOD_KEYS = ["hostname", *_METHOD_KEYS]


def _load_call_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_call_samples(load_table(spark, data_dir, "metric_updates"))


def sample_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, variance, min and max of call latency per host and method."""
    return sample_stats(_load_call_samples(spark, data_dir), _HOST_METHOD_KEYS)


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency per method and five-minute window."""
    return approximate_quantiles(
        _load_call_samples(spark, data_dir), _METHOD_KEYS, 5 * MINUTE_MS
    )


def latency_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per method and hour."""
    hourly_df = exact_quantiles(
        _load_call_samples(spark, data_dir), _METHOD_KEYS, HOUR_MS
    )
    return hourly_df.withColumnRenamed("period_ms", "hour_ms")


def operation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call count and average latency per method and minute, with the running min and max latency."""
    return compute_call_rates(
        _load_call_samples(spark, data_dir), _METHOD_KEYS, MINUTE_MS
    )


def stat_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-second snapshots of latency statistics per host and method."""
    return compute_snapshot_stats(
        _load_call_samples(spark, data_dir), _HOST_METHOD_KEYS, 10 * SECOND_MS
    )


def running_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running value of each counter and gauge after every update."""
    changes_df = replay_changes(load_table(spark, data_dir, "metric_updates"))
    return changes_df.select(
        "seq", "ts_ms", "hostname", "record_name", "tags_text", "metric", "value_after"
    )


def value_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-second snapshots of all counters and gauges."""
    return snapshot_values(
        load_table(spark, data_dir, "metric_updates"), 10 * SECOND_MS
    )


def latency_statistics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all updates, with a mid-stream restart, and return latency statistics per method and minute."""
    output_dir = new_scratch_path(spark, "latency")
    for chunk in replay(load_table(spark, data_dir, "metric_updates"), ["seq"]):
        stats_table = stream_call_statistics(spark, chunk.inbox, output_dir)
    stat_cols = ["n_samples", "mean_value", "stddev_value", "min_value", "max_value"]
    return stats_table.read().select(
        *_METHOD_KEYS, "period_ms", *stat_cols, *[f"p{pct}" for pct in PERCENTILES]
    )
