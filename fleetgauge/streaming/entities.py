"""Streaming ingestion into the entity store. Puts must reach the inbox in ``seq`` order."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.entity_store import N_BUCKETS, EntityStore
from fleetgauge.sources.table import MicroBatchId
from fleetgauge.streaming.runner import read_inbox_stream, run_stream


def stream_entities(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    every_seconds: int | None = None,
    n_buckets: int = N_BUCKETS,
) -> EntityStore:
    """Merge incoming puts into the entity tables and their index, and append rejected puts to a separate table."""
    store = EntityStore(spark, output_dir, n_buckets)

    def write_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        store.merge(batch_df, batch_id)
        store.compact()

    puts_df = read_inbox_stream(spark, inbox, "entity_puts")
    run_stream(
        puts_df,
        f"{output_dir}/checkpoints/entities",
        write_batch,
        every_seconds=every_seconds,
    )
    return store
