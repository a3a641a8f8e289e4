"""Streams that incrementally update the metric store. Batches must reach the inbox in order of receive time."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY_MS, MINUTE_MS, period_start
from fleetgauge.jobs.metric_store import MetricStore
from fleetgauge.jobs.rollups import update_cluster_hourly
from fleetgauge.operators.rollups import (
    SLICE_MS,
    host_hour_aggregates,
    pack_on_time_samples,
    packed_cluster_slices,
)
from fleetgauge.operators.samples import explode_points, summarize_batches
from fleetgauge.plans.picking import first_per_key
from fleetgauge.plans.staging import materialize
from fleetgauge.schemas import SERIES_KEYS
from fleetgauge.session import run_concurrently
from fleetgauge.sources.layouts import ValuePartitioning
from fleetgauge.sources.metric_json import (
    get_accepted_batches,
    parse_metric_posts,
    get_rejected_records,
)
from fleetgauge.sources.table import MicroBatchId, Table
from fleetgauge.streaming.envelopes import stream_envelope_files
from fleetgauge.streaming.runner import (
    read_inbox_stream,
    run_stream,
    run_unstaged_stream,
)

POINT_SOURCES = ("posts", "files", "lines")
# Allowed lateness: how long a slice stays open for slow senders.
CATCH_UP_MS = 2 * MINUTE_MS
# Spark's watermark starts at 1970 and drops older rows, so event times are shifted forward by exactly 2,000 years.
_EVENT_TIME_SHIFT_MS = 730_485 * DAY_MS
_EARLIEST_MS, _LATEST_MS = -(2**63), 2**63 - 1
# Table metadata key for the timestamp from which slices are still open.
_OPEN_FROM_KEY = "open_from_ms"
# The slice streams keep one state row per open slice, regardless of the number of series.
_SLICE_STATE_PARTITIONS = 2


def _event_time(time_col: str) -> Column:
    return F.timestamp_millis(F.col(time_col) + _EVENT_TIME_SHIFT_MS)


def stream_points(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    every_seconds: int | None = None,
    source: str = "posts",
) -> MetricStore:
    """Append the samples of incoming envelopes to the point table, keeping the first occurrence of each.

    ``source`` selects the inbox format: ``posts`` for Parquet files of posts, or ``files`` or ``lines`` for raw sender
    JSON with one envelope per file or line. Resent samples are deduplicated against the stored data for their minutes
    rather than against streaming state, so state does not grow and no sample is dropped as late.
    """
    if source not in POINT_SOURCES:
        raise ValueError(f"source must be one of {POINT_SOURCES}, not {source!r}")
    store = MetricStore(spark, output_dir)
    checkpoint = f"{output_dir}/checkpoints/points"

    def write_batch(parsed: DataFrame, _: MicroBatchId) -> None:
        points = explode_points(get_accepted_batches(parsed))
        deduplicated = first_per_key(
            points, store.points.keys, ["seq", "position", "point_no"]
        )
        run_concurrently(
            spark,
            lambda: store.rejects.upsert(get_rejected_records(parsed)),
            lambda: store.points.append_unseen(
                deduplicated.select(*SERIES_KEYS, "ts_ms", "value", "received_ms")
            ),
        )

    if source == "posts":
        parsed_posts = parse_metric_posts(
            read_inbox_stream(spark, inbox, "collector_posts")
        )
        run_stream(parsed_posts, checkpoint, write_batch, every_seconds=every_seconds)
    else:
        stream_envelope_files(
            spark,
            inbox,
            output_dir,
            checkpoint,
            write_batch,
            source == "lines",
            every_seconds,
        )
    return store


def _stream_slices(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    stream_name: str,
    write_slices: Callable[[DataFrame, int], object],
    flush: bool,
    every_seconds: int | None,
) -> None:
    """Buffer samples until the watermark passes their slices, then pass the cross-host slices to ``write_slices``.

    ``write_slices`` also receives the timestamp before which all slices have already been emitted.

    The watermark advances only after a micro-batch, so every sample in it must be buffered. That is too much data for
    the executor heap, so streaming state holds just one row per open slice and the samples are packed into a table.
    """
    pending_table = Table(
        spark,
        f"{output_dir}/held_for_{stream_name}",
        layout=ValuePartitioning({"arrival": "micro_batch"}),
    )
    _migrate_pending_batches(pending_table)

    def emit_slices(packed_samples: DataFrame, last_ms: int) -> None:
        first_ms = pending_table.notes()[_OPEN_FROM_KEY]
        write_slices(packed_cluster_slices(packed_samples, first_ms, last_ms), first_ms)

    def process_batch(df: DataFrame, batch: MicroBatchId) -> None:
        _buffer_pending_rows(
            pending_table,
            df.withColumn("micro_batch", F.lit(batch.number).cast("bigint")),
            batch,
        )
        bound_aggregates = F.min("oldest_ms"), F.max("received_ms"), F.max("end_ms")
        partition_bounds = (
            pending_table.read()
            .groupBy(pending_table.layout.partition())
            .agg(*bound_aggregates)
            .collect()
        )
        open_from_ms = max(
            (end_ms for *_, end_ms in partition_bounds if end_ms is not None),
            default=_EARLIEST_MS,
        )
        if open_from_ms > pending_table.notes()[_OPEN_FROM_KEY]:
            ready_partitions = [
                partition
                for partition, oldest_ms, *_ in partition_bounds
                if oldest_ms is not None and oldest_ms < open_from_ms
            ]
            emit_slices(pending_table.read(ready_partitions), open_from_ms - 1)
        open_from_ms = max(open_from_ms, pending_table.notes()[_OPEN_FROM_KEY])
        completed_partitions = [
            partition
            for partition, _, newest_ms, _ in partition_bounds
            if newest_ms is None or newest_ms < open_from_ms
        ]
        pending_table.drop(completed_partitions, {_OPEN_FROM_KEY: open_from_ms})

    batches = read_inbox_stream(spark, inbox, "metric_records")
    input_stream = pack_on_time_samples(batches, CATCH_UP_MS).unionByName(
        _finalized_slice_ends(batches), allowMissingColumns=True
    )
    checkpoint = f"{output_dir}/checkpoints/{stream_name}"
    run_unstaged_stream(
        input_stream,
        checkpoint,
        process_batch,
        "append",
        every_seconds,
        _SLICE_STATE_PARTITIONS,
    )
    if flush and pending_table.exists():
        emit_slices(pending_table.read(), _LATEST_MS)


def _finalized_slice_ends(batches: DataFrame) -> DataFrame:
    """Emit the ``end_ms`` of each slice that has on-time samples, once the watermark has passed it."""
    on_time_points = explode_points(batches).where(
        (F.col("received_ms") - F.col("ts_ms")).between(0, CATCH_UP_MS)
    )
    watermarked = on_time_points.withColumn(
        "taken", _event_time("ts_ms")
    ).withWatermark("taken", f"{CATCH_UP_MS} milliseconds")
    bucketed = watermarked.withColumn("ts_ms", period_start("ts_ms", SLICE_MS))
    slices = bucketed.groupBy(
        "ts_ms", F.window("taken", f"{SLICE_MS} milliseconds")
    ).count()
    return slices.select((F.col("ts_ms") + SLICE_MS).alias("end_ms"))


def _buffer_pending_rows(
    pending_table: Table, df: DataFrame, batch: MicroBatchId
) -> None:
    if pending_table.has_batch(batch):
        # A replayed micro-batch must still be evaluated for the streaming state to advance.
        df.write.format("noop").mode("append").save()
    elif pending_table.last_batch(batch.stream) < 0:
        pending_table.replace(df, {_OPEN_FROM_KEY: _EARLIEST_MS}, batch)
    else:
        pending_table.append(df, batch)


def _migrate_pending_batches(pending_table: Table) -> None:
    """Migrate a pending table from the legacy format, which buffered raw batches, to packed samples."""
    if pending_table.exists() and "points" in (df := pending_table.read()).columns:
        packed_samples = pack_on_time_samples(df, CATCH_UP_MS).unionByName(
            df.select("end_ms").dropna(), allowMissingColumns=True
        )
        pending_table.replace(
            packed_samples.withColumn("micro_batch", F.lit(-1).cast("bigint"))
        )


def _store_slices(store: MetricStore, slices: DataFrame, first_ms: int) -> None:
    """Append slices, or upsert them if any exist at or after ``first_ms``, such as after a flush or restart."""
    if store.slices.read_span(first_ms, None).isEmpty():
        store.slices.append(slices)
    else:
        store.slices.upsert(materialize(slices))


def stream_cluster_rollup(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    flush: bool = False,
    every_seconds: int | None = None,
) -> MetricStore:
    """Write each cross-host slice two minutes after it ends, using the samples received by then.

    ``flush`` also writes the slices that are still open. Their samples stay buffered, so a later run completes them.
    """
    store = MetricStore(spark, output_dir)
    _stream_slices(
        spark,
        inbox,
        output_dir,
        "slices",
        partial(_store_slices, store),
        flush,
        every_seconds,
    )
    return store


def stream_cluster_hours(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    flush: bool = False,
    every_seconds: int | None = None,
) -> MetricStore:
    """Write slices like :func:`stream_cluster_rollup`, and update their hourly rollups as they are written."""
    store = MetricStore(spark, output_dir)

    def write_slices(slices: DataFrame, first_ms: int) -> None:
        if not (slices := materialize(slices)).isEmpty():
            _store_slices(store, slices, first_ms)
            update_cluster_hourly(store, slices)

    _stream_slices(
        spark, inbox, output_dir, "cluster_hours", write_slices, flush, every_seconds
    )
    return store


def stream_host_hours(
    spark: SparkSession, inbox: str, output_dir: str, every_seconds: int | None = None
) -> MetricStore:
    """Maintain one aggregate row per series and hour. An hour's state is evicted once data for a later hour arrives."""
    store = MetricStore(spark, output_dir)
    aggregates = host_hour_aggregates(F.avg("batch_avg"))
    hourly_rollups = (
        summarize_batches(read_inbox_stream(spark, inbox, "metric_records"))
        .withColumn("received", _event_time("received_ms"))
        .withWatermark("received", "0 seconds")
        .groupBy(*SERIES_KEYS, F.window("received", "1 hour").alias("hour_ms"))
        .agg(*aggregates)
        .withColumn("hour_ms", F.unix_millis("hour_ms.start") - _EVENT_TIME_SHIFT_MS)
    )
    checkpoint = f"{output_dir}/checkpoints/host_hours"
    run_stream(
        hourly_rollups,
        checkpoint,
        lambda updates, _: store.host_hourly.upsert(updates),
        "update",
        every_seconds,
    )
    return store
