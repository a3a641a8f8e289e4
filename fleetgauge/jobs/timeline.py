"""End-to-end timeline job: ingest posted envelopes, merge them into the entity store and apply retention."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.entities import (
    RETENTION_MS,
    expire_entities,
    ingest_entities,
    put_log,
)
from fleetgauge.jobs.entity_store import EntityStore
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.table import MicroBatchId, Table

_STREAM_NAME = "put_log"


def run_timeline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    now_ms: int | None = None,
    lifetime_ms: int = RETENTION_MS,
) -> EntityStore:
    """Merge posted entities into the store and, if ``now_ms`` is given, expire the old ones.

    The first run bootstraps the store from the ``entity_puts`` input. Each stage commits its checkpoint with its
    rows, so the next run can resume after a failure at any point.
    """
    store = EntityStore(spark, output_dir)
    log = put_log(spark, output_dir)
    if not store.is_built():
        store.rebuild(load_table(spark, input_dir, "entity_puts"))
    # Finish any interrupted merge before ingesting, so that the retry covers the same puts.
    _merge_new_puts(store, log)
    ingest_entities(spark, input_dir, output_dir)
    _merge_new_puts(store, log)
    store.compact()
    return (
        store
        if now_ms is None
        else expire_entities(spark, output_dir, now_ms, lifetime_ms)
    )


def _merge_new_puts(store: EntityStore, log: Table) -> None:
    merged_seq = store.entities.last_batch(_STREAM_NAME)
    last_seq = log.notes().get("next_seq", 0) - 1
    if last_seq > max(merged_seq, 0):
        store.merge(
            log.read().where(F.col("seq") > merged_seq),
            MicroBatchId(_STREAM_NAME, last_seq),
        )
