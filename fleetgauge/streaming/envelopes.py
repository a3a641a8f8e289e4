"""Streaming ingestion of metric envelopes that senders write to a directory as JSON files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.plans.running import RunningSum, running
from fleetgauge.plans.staging import materialize, materialize_with_metrics
from fleetgauge.sources.layouts import DatePartitioning
from fleetgauge.sources.metric_json import parse_envelopes
from fleetgauge.sources.table import MicroBatchId, Table
from fleetgauge.streaming.runner import inbox_reader, run_stream

_RECEIVED_SPLIT_SCHEMA = (
    "path string, received_ms bigint, first_post_id bigint, last_post_id bigint"
)


def received_files(spark: SparkSession, store_dir: str) -> Table:
    """Return the table of ingested files and their post ID ranges, used to trace a reject to its source file."""
    return Table(
        spark,
        f"{store_dir}/received_files",
        _RECEIVED_SPLIT_SCHEMA,
        layout=DatePartitioning("received_ms"),
    )


def stream_envelope_files(
    spark: SparkSession,
    inbox: str,
    store_dir: str,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, MicroBatchId], object],
    one_per_line: bool = False,
    every_seconds: int | None = None,
) -> None:
    """Parse new files under ``inbox`` into posts, one per non-empty file or line, and pass them to ``write_batch``.

    A post's receive time is its file's modification time. Post IDs continue from earlier micro-batches, are ordered by
    receive time, path and line, and are stable if a micro-batch is replayed. The stream reads each file only once, so
    senders must write to a name starting with ``_`` or ``.`` and rename the file when it is complete.

    ``has_rejects`` flags rows that were fully or partly rejected, so scans for rejects can skip pages without any.
    """
    received_table = received_files(spark, store_dir)
    raw_df = inbox_reader(spark, "value string").text(
        inbox, wholetext=not one_per_line, recursiveFileLookup=True
    )
    bodies_df = raw_df.where(F.col("value") != "").select(
        F.unix_millis("_metadata.file_modification_time").alias("received_ms"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.make_valid_utf8("value").alias("body"),
    )

    def add_line_id(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("line", F.monotonically_increasing_id())

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        if received_table.has_batch(batch_id):
            return
        first_id = received_table.notes().get("next_post_id", 1)
        splits_df, (last_id,) = materialize_with_metrics(
            _assign_post_id_ranges(batch_df, first_id), F.max("last_post_id")
        )
        posts_df = batch_df.join(splits_df.drop("received_ms"), ["path", "split"])
        post_id = (
            F.col("first_post_id") + (F.col("line") - F.col("first_line"))
        ).alias("post_id")
        parsed_df = parse_envelopes(posts_df.select(post_id, "received_ms", "body"))
        has_rejects = F.col("reason").isNotNull() | (F.array_size("dropped") > 0)
        write_batch(
            materialize(parsed_df.withColumn("has_rejects", has_rejects)), batch_id
        )
        id_range_aggs = F.min("first_post_id").alias("first_post_id"), F.max(
            "last_post_id"
        ).alias("last_post_id")
        received_table.append(
            splits_df.groupBy("path", "received_ms").agg(*id_range_aggs),
            batch_id,
            {"next_post_id": last_id + 1},
        )

    run_stream(
        bodies_df,
        checkpoint_dir,
        process_batch,
        prepare=add_line_id,
        every_seconds=every_seconds,
    )


def _assign_post_id_ranges(batch_df: DataFrame, first_id: int) -> DataFrame:
    """Assign a post ID range to each file split. Line IDs are consecutive in a split, so the bodies need no sorting."""
    order_cols = ["received_ms", "path", "split"]
    n_posts = F.col("n_posts")
    splits_df = batch_df.groupBy(*order_cols).agg(
        F.min("line").alias("first_line"), F.count("*").alias("n_posts")
    )
    next_id = F.col("up_to") + first_id
    id_range_cols = (next_id - n_posts).alias("first_post_id"), (next_id - 1).alias(
        "last_post_id"
    )
    return running(splits_df, [], order_cols, up_to=RunningSum(n_posts)).select(
        *order_cols, "first_line", *id_range_cols
    )
