"""Streaming metric pipeline: senders write envelope files to a directory, and the collector ingests them."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import MINUTE_MS, period_start
from fleetgauge.jobs.metric_store import MetricStore
from fleetgauge.jobs.rollups import exclude_finalized, quarantine_late_samples
from fleetgauge.operators.hosts import unpivot_readings
from fleetgauge.operators.records import ALL_TAGS, flatten_records
from fleetgauge.operators.rollups import SLICE_MS, cluster_rollup, slice_series
from fleetgauge.operators.samples import explode_points
from fleetgauge.plans.picking import last_per_key
from fleetgauge.plans.pushdown import build_period_predicate
from fleetgauge.plans.staging import materialize_with_metrics
from fleetgauge.schemas import CLUSTER_SERIES_KEYS, SERIES_KEYS
from fleetgauge.session import run_concurrently
from fleetgauge.sources.filesystem import FileSystemClient
from fleetgauge.sources.metric_json import (
    get_accepted_batches,
    build_envelope_element,
    group_points_into_batches,
    get_rejected_records,
)
from fleetgauge.sources.sorted_files import file_order
from fleetgauge.sources.table import MicroBatchId, Table
from fleetgauge.streaming.envelopes import stream_envelope_files
from fleetgauge.streaming.runner import read_inbox_stream, run_unstaged_stream

_SAMPLE_KEY = (*SERIES_KEYS, "ts_ms")
_PENDING_SAMPLE_SCHEMA = """
    metric_name string, hostname string, app_id string, instance_id string, ts_ms bigint, value double, seq bigint,
    position int"""
_SEND_ORDER = ("seq", "position")
_DELIVERY_ORDER = ("minute", *CLUSTER_SERIES_KEYS, "hostname")
# Micro-batches read whole files, so files must stay small.
_ENVELOPES_PER_FILE = 50_000
_MAX_BROADCAST_SLICES = 1_000_000


def stream_senders(
    spark: SparkSession,
    host_inbox: str,
    record_inbox: str,
    output_dir: str,
    flush: bool = False,
    every_seconds: int | None = None,
) -> str:
    """Publish incoming host readings and daemon records as JSON files, and return the outbox directory.

    Each line is an envelope with one minute of one series. The latest minute is still incomplete, so it is buffered
    until a later one arrives or ``flush`` is set. Invalid values are written to ``unusable_readings`` with a reason.
    Each inbox must be filled in ``seq`` order.
    """
    outbox = f"{output_dir}/envelopes"
    minute = period_start("ts_ms", MINUTE_MS)
    pending_table = Table(spark, f"{output_dir}/held_samples", _PENDING_SAMPLE_SCHEMA)
    invalid_table = Table(spark, f"{output_dir}/unusable_readings")
    FileSystemClient(spark, outbox).make_folder(outbox)

    def write_batch(df: DataFrame, batch: MicroBatchId) -> None:
        readings, (num_readings, latest_minute) = materialize_with_metrics(
            df, F.count("*"), F.max(minute), reader=spark
        )
        if not num_readings or pending_table.has_batch(batch):
            return
        pending_samples = pending_table.read()
        is_valid = F.col("reason").isNull()
        valid_samples = pending_samples.union(
            readings.where(is_valid).select(*pending_samples.columns)
        )
        invalid_table.append(readings.where(~is_valid).drop("value"), batch)
        _publish_envelopes(
            valid_samples.where(minute != latest_minute),
            outbox,
            f"{batch.stream}-{batch.number:010d}",
        )
        # A time range predicate can be pushed down, so the scan skips the pages of other minutes.
        in_latest_minute = build_period_predicate(
            "ts_ms", [] if latest_minute is None else [latest_minute], MINUTE_MS
        )
        pending_table.replace(
            last_per_key(
                valid_samples.where(in_latest_minute), _SAMPLE_KEY, _SEND_ORDER
            ),
            batch=batch,
        )

    host_readings = unpivot_readings(
        read_inbox_stream(spark, host_inbox, "host_samples")
    ).withColumn("position", F.lit(0))
    daemon_readings = _extract_readings(
        read_inbox_stream(spark, record_inbox, "source_records")
    )
    input_stream = host_readings.unionByName(daemon_readings, allowMissingColumns=True)
    run_unstaged_stream(
        input_stream,
        f"{output_dir}/checkpoints/senders",
        write_batch,
        every_seconds=every_seconds,
    )
    if flush and (writes_by_partition := pending_table.partitions()):
        _publish_envelopes(
            pending_table.read(), outbox, f"flush-{writes_by_partition[''][0]}"
        )
        pending_table.clear()
    return outbox


def stream_collector(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    one_per_line: bool = True,
    every_seconds: int | None = None,
) -> MetricStore:
    """Load incoming envelope files into the raw table, and recompute the affected cross-host slices.

    The last value received for a series and timestamp wins, however late it arrives. Samples are also stored by
    event-time minute, so a micro-batch reads only the minutes it contains. Rejected bodies, batches and samples are
    written to the rejects table.
    """
    store = MetricStore(spark, output_dir)

    def write_batch(parsed: DataFrame, batch: MicroBatchId) -> None:
        batches = get_accepted_batches(parsed)
        run_concurrently(
            spark,
            partial(_update_slices, store, batches, batch),
            partial(store.raw.append, batches.drop("position"), batch),
            partial(
                store.rejects.append,
                get_rejected_records(parsed.where("has_rejects")),
                batch,
            ),
        )

    checkpoint = f"{output_dir}/checkpoints/collector"
    stream_envelope_files(
        spark, inbox, output_dir, checkpoint, write_batch, one_per_line, every_seconds
    )
    return store


def run_telemetry(
    spark: SparkSession,
    host_inbox: str,
    record_inbox: str,
    output_dir: str,
    flush: bool = False,
) -> MetricStore:
    """Run the senders and then the collector over all available input. Both resume from their checkpoints."""
    outbox = stream_senders(
        spark, host_inbox, record_inbox, f"{output_dir}/senders", flush
    )
    return stream_collector(spark, outbox, output_dir)


def _extract_readings(records: DataFrame) -> DataFrame:
    value = F.col("value")
    reason = F.when(value.isNull(), "missing").when(~is_finite(value), "not_finite")
    validation_cols = {
        "reason": reason,
        "given": F.when(reason.isNotNull(), value.cast("string")),
    }
    return flatten_records(records, ALL_TAGS).withColumns(
        {"app_id": F.lower("app_id"), **validation_cols}
    )


def _publish_envelopes(samples: DataFrame, outbox: str, dir_name: str) -> None:
    """Atomically publish a directory of envelope files to the outbox, unless a previous attempt already did.

    Samples are deduplicated across the files. File modification times follow minute order, so a collector that needs
    several micro-batches to read them does not recompute every slice in each one.
    """
    fs = FileSystemClient(samples.sparkSession, outbox)
    staging_dir = f"{outbox}/_{uuid.uuid4().hex}"
    if fs.exists(f"{outbox}/{dir_name}"):
        return
    # This range partitioning satisfies both groupings below, so it is the only shuffle.
    partitioned = samples.withColumn(
        "minute", period_start("ts_ms", MINUTE_MS)
    ).repartitionByRange(*_DELIVERY_ORDER)
    batches = group_points_into_batches(
        last_per_key(partitioned, [*_SAMPLE_KEY, "minute"], _SEND_ORDER), ["minute"]
    )
    envelopes = batches.sortWithinPartitions(*_DELIVERY_ORDER).select(
        F.array(build_envelope_element()).alias("metrics")
    )
    envelopes.write.option("maxRecordsPerFile", _ENVELOPES_PER_FILE).json(
        staging_dir, ignoreNullFields=True
    )
    files = sorted(fs.glob(f"{staging_dir}/part-*"), key=file_order)
    for file, mtime_ms in zip(files, sorted(map(fs.modified, files))):
        fs.set_modified(file, mtime_ms)
    fs.move(staging_dir, f"{outbox}/{dir_name}")


def _update_slices(store: MetricStore, batches: DataFrame, batch: MicroBatchId) -> None:
    arrival_order = [*_SEND_ORDER, "point_no"]
    points = explode_points(batches).select(*_SAMPLE_KEY, "value", *arrival_order)
    # A replayed micro-batch reads back its own stored samples. They are deduplicated like any other duplicates.
    samples = (
        points.unionByName(_read_affected_slice_samples(store.samples, points))
        if store.samples.partitions()
        else points
    )
    store.samples.append(points, batch)
    quarantine_late_samples(store, store.samples, batches)
    slices = cluster_rollup(slice_series(samples, arrival=arrival_order))
    store.slices.upsert(exclude_finalized(slices, store.slices, store.samples))


def _read_affected_slice_samples(samples_table: Table, points: DataFrame) -> DataFrame:
    """Return the stored samples of the cross-host slices affected by ``points``."""
    slice_ms = period_start("ts_ms", SLICE_MS)
    # Hash collisions are harmless: a colliding slice is also recomputed from all its samples, giving the same row.
    slice_hash = F.xxhash64(*CLUSTER_SERIES_KEYS, slice_ms)
    slices = points.select(
        slice_hash.alias("touched"), slice_ms.alias("ts_ms")
    ).distinct()
    affected_slices, (num_affected,) = materialize_with_metrics(slices, F.count("*"))
    candidate_samples = samples_table.read_near(affected_slices)
    affected_hashes = affected_slices.select("touched")
    if num_affected <= _MAX_BROADCAST_SLICES:
        affected_hashes = F.broadcast(affected_hashes)
    return candidate_samples.join(
        affected_hashes, slice_hash == F.col("touched"), "left_semi"
    )
