"""Per-minute call latency statistics from a stream of metric updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, period_start
from fleetgauge.operators.statistics import get_call_samples
from fleetgauge.operators.summaries import (
    SUMMARY_SCHEMA,
    merge_summaries,
    summarize,
    with_stddev_and_percentiles,
)
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.pushdown import build_period_predicate
from fleetgauge.plans.staging import materialize
from fleetgauge.sources.layouts import DatePartitioning
from fleetgauge.sources.stream_tables import ChangeLog, MinutePartitionedTable
from fleetgauge.sources.table import MicroBatchId, Table
from fleetgauge.streaming.runner import read_inbox_stream, run_stream

_KEY_COLUMNS = ["record_name", "metric", "period_ms"]
_STATISTICS_SCHEMA = f"""
    record_name string, metric string, period_ms bigint, {SUMMARY_SCHEMA}, stddev_value double,
    p50 bigint, p75 bigint, p90 bigint, p95 bigint, p99 bigint"""


def _calls_table(spark: SparkSession, base_dir: str) -> Table:
    return MinutePartitionedTable(
        spark,
        f"{base_dir}/calls",
        keys=["seq"],
        order=["ts_ms"],
        layout=DatePartitioning("ts_ms", hourly=True),
    )


def _statistics_table(spark: SparkSession, base_dir: str) -> Table:
    hourly_layout = DatePartitioning("period_ms", hourly=True)
    return ChangeLog(
        spark,
        f"{base_dir}/call_statistics",
        _STATISTICS_SCHEMA,
        _KEY_COLUMNS,
        ["period_ms"],
        hourly_layout,
    )


def expire_calls(
    spark: SparkSession, store_dir: str, now_ms: int, lifetime_ms: int = DAY_MS
) -> None:
    """Expire deduplication records for minutes older than ``lifetime_ms``. Their statistics are kept and become final."""
    calls = _calls_table(spark, store_dir)
    if calls.exists():
        calls.expire((now_ms - lifetime_ms) // MINUTE_MS * MINUTE_MS)


def stream_call_statistics(
    spark: SparkSession, inbox: str, output_dir: str, every_seconds: int | None = None
) -> Table:
    """Maintain moments and percentiles per method and minute, handling late and duplicate calls.

    Each minute is stored as a mergeable summary, so new calls are merged in without rereading earlier ones.
    Only each call's ``seq`` and timestamp are retained, in a time-sorted table used for deduplication. Calls in
    minutes finalized by :func:`expire_calls` are written to the ``late_calls`` table.
    """
    calls = _calls_table(spark, output_dir)
    statistics = _statistics_table(spark, output_dir)
    late_calls = Table(
        spark, f"{output_dir}/late_calls", layout=DatePartitioning("ts_ms")
    )

    def write_batch(updates: DataFrame, batch: MicroBatchId) -> None:
        if (cutoff_ms := calls.expired_before_ms()) is not None:
            late_calls.append(updates.where(F.col("ts_ms") < cutoff_ms), batch)
            updates = updates.where(F.col("ts_ms") >= cutoff_ms)
        incoming_calls = get_call_samples(updates).withColumn(
            "period_ms", period_start("ts_ms", MINUTE_MS)
        )
        new_calls = materialize(calls.unseen(incoming_calls))
        summaries = summarize(new_calls, _KEY_COLUMNS)
        if statistics.partitions():
            minutes = [
                start for (start,) in new_calls.select("period_ms").distinct().collect()
            ]
            existing = statistics.read(
                map(statistics.layout.partition_at, minutes)
            ).select(*summaries.columns)
            existing = existing.where(
                build_period_predicate("period_ms", minutes, MINUTE_MS)
            )
            affected_keys = new_calls.select(_KEY_COLUMNS).distinct()
            summaries = merge_summaries(
                summaries.union(
                    null_safe_join(existing, affected_keys, _KEY_COLUMNS, "left_semi")
                ),
                _KEY_COLUMNS,
            )
        # Record the calls last, so a replay sees the same calls as new; the committed batch ID prevents double counting.
        statistics.append(with_stddev_and_percentiles(summaries), batch).compact()
        calls.append(new_calls.select("seq", "ts_ms"), batch)

    sample_updates = (
        read_inbox_stream(spark, inbox, "metric_updates")
        .where(F.col("op") == "sample")
        .drop("tags")
    )
    run_stream(
        sample_updates,
        f"{output_dir}/checkpoints/call_statistics",
        write_batch,
        every_seconds=every_seconds,
    )
    return statistics


def roll_up_call_statistics(
    spark: SparkSession, store_dir: str, output_dir: str, period_ms: int = HOUR_MS
) -> Table:
    """Merge the stored per-minute summaries into longer periods without reading individual calls."""
    if period_ms < MINUTE_MS or period_ms % MINUTE_MS:
        raise ValueError(f"a period must be whole minutes, not {period_ms} ms")
    minute_summaries = (
        _statistics_table(spark, store_dir)
        .read()
        .withColumn("period_ms", period_start("period_ms", period_ms))
    )
    rollup_table = Table(
        spark,
        f"{output_dir}/call_statistics_{period_ms}",
        layout=DatePartitioning("period_ms"),
    )
    return rollup_table.replace(
        with_stddev_and_percentiles(merge_summaries(minute_summaries, _KEY_COLUMNS))
    )
