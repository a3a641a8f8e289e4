"""Shared Structured Streaming helpers for file sources, triggers and checkpoints."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fleetgauge.plans.staging import materialize
from fleetgauge.schemas import INPUT_TABLE_SCHEMAS
from fleetgauge.session import scratch_scope, session_settings
from fleetgauge.sources.filesystem import FileSystemClient
from fleetgauge.sources.table import MicroBatchId

# Input limit per core for each micro-batch. Bounds the work per trigger, even when catching up on a backlog.
BYTES_PER_CORE = 16 * 1024**2
# By default, Spark silently skips files last modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


def inbox_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader that processes incoming files oldest first, in micro-batches of bounded size."""
    max_bytes = BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes, maxFileAge=_MAX_FILE_AGE
    )


def read_inbox_stream(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``inbox``, using the schema of the named input table."""
    return inbox_reader(spark, INPUT_TABLE_SCHEMAS[table_name]).parquet(inbox)


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, MicroBatchId], object],
    output_mode: str = "append",
    every_seconds: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Pass each non-empty micro-batch and its ID to ``write_batch``, which must be idempotent.

    The stream resumes from ``checkpoint`` and returns once the inbox is drained, or keeps polling it if
    ``every_seconds`` is given. ``prepare`` is a batch transformation that reduces a micro-batch before it is staged.
    """
    spark = stream.sparkSession

    def stage_and_write(df: DataFrame, batch: MicroBatchId) -> None:
        # Staging computes the batch once. Reading it back outside the stream enables adaptive query execution.
        staged_df = materialize(prepare(df) if prepare else df, reader=spark)
        if not staged_df.isEmpty():
            write_batch(staged_df, batch)

    run_unstaged_stream(stream, checkpoint, stage_and_write, output_mode, every_seconds)


def run_unstaged_stream(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, MicroBatchId], object],
    output_mode: str = "append",
    every_seconds: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Like :func:`run_stream`, for a ``write_batch`` that persists micro-batches itself. It must evaluate every one.

    Each state partition costs a task and a file per micro-batch, so a stream with little state should set
    ``state_partitions`` low. The partition count is fixed when the checkpoint is created.
    """
    spark = stream.sparkSession

    def process_batch(df: DataFrame, batch_number: int) -> None:
        stream_id = json.loads(
            FileSystemClient(spark, checkpoint).read_text(f"{checkpoint}/metadata")
        )["id"]
        with scratch_scope(spark):
            write_batch(df, MicroBatchId(stream_id, batch_number))

    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    # State partitions are never coalesced, so default to one per core unless the session configures a count.
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = (
        state_partitions
        or spark.conf.get(conf_key, None)
        or spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, {conf_key: str(num_partitions)}):
        query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_open_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Return the ``key`` and ``value`` rows in a stopped stream's state store, or None if no batch was committed."""
    if not FileSystemClient(spark, checkpoint).matches_any(
        f"{checkpoint}/commits/[0-9]*"
    ):
        return None
    return spark.read.format("statestore").load(checkpoint)
