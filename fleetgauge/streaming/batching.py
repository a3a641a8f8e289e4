"""Metric sink for daemons: buffer each series for about a minute, then emit it as an envelope for the collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.batching import SERIES_KEY_SCHEMA, SPAN_MS
from fleetgauge.operators.records import ALL_TAGS, flatten_records
from fleetgauge.sources.layouts import DatePartitioning
from fleetgauge.sources.metric_json import build_envelope_body
from fleetgauge.sources.table import MicroBatchId, Table
from fleetgauge.streaming.buffers import (
    SHORT_SEGMENT_SIZE,
    buffer_points,
    closed_batches,
    get_open_batches,
)
from fleetgauge.streaming.runner import read_inbox_stream, read_open_state, run_stream

_BATCH_SCHEMA = f"""
    {SERIES_KEY_SCHEMA}, batch_no bigint, start_ms bigint, points array<struct<ts_ms: bigint, value: double>>,
    closed boolean"""


class Outbox:
    """Output tables for closed batches and for batches still open at the last flush. ``body`` holds the envelope."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.closed = Table(
            spark,
            f"{output_dir}/closed_batches",
            f"{_BATCH_SCHEMA}, body string",
            layout=DatePartitioning("start_ms"),
        )
        self.flushed = Table(
            spark, f"{output_dir}/flushed_batches", f"{_BATCH_SCHEMA}, body string"
        )


def _with_envelope(batches_df: DataFrame) -> DataFrame:
    return (
        batches_df.withColumn("instance_id", F.lit(None))
        .withColumn("body", build_envelope_body())
        .drop("instance_id")
    )


def stream_batches(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    span_ms: int = SPAN_MS,
    flush: bool = False,
    every_seconds: int | None = None,
    short_piece: int = SHORT_SEGMENT_SIZE,
) -> Outbox:
    """Flatten incoming records into named metrics and buffer them per series.

    A batch closes when a sample is at least ``span_ms`` later than its oldest sample. Buffers are kept in streaming
    state, and a micro-batch rewrites only the buffers for the record types it contains from each daemon. Segments of
    a series with more than ``short_piece`` samples are batched in parallel, with the same result.
    ``flush`` also emits the batches that are still open; a later run completes them.
    """
    outbox = Outbox(spark, output_dir)
    checkpoint_dir = f"{output_dir}/checkpoints/batches"

    def write_batch(state_output_df: DataFrame, batch_id: MicroBatchId) -> None:
        outbox.closed.append(
            _with_envelope(closed_batches(state_output_df, span_ms)), batch_id
        )

    if outbox.flushed.partitions():
        outbox.flushed.clear()
    points_df = flatten_records(
        read_inbox_stream(spark, inbox, "source_records"), ALL_TAGS
    )
    run_stream(
        buffer_points(points_df, span_ms, short_piece),
        checkpoint_dir,
        write_batch,
        every_seconds=every_seconds,
    )
    if flush and (state_df := read_open_state(spark, checkpoint_dir)) is not None:
        outbox.flushed.replace(_with_envelope(get_open_batches(state_df)))
    return outbox
