"""Collector jobs that ingest posted envelopes into the metric store and refresh its rollups."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR_MS, MINUTE_MS, period_start
from fleetgauge.jobs.metric_store import MetricStore
from fleetgauge.jobs.rollups import (
    exclude_finalized,
    upsert_host_hourly,
    quarantine_late_samples,
    update_cluster_hourly,
)
from fleetgauge.operators.rollups import (
    SLICE_MS,
    cluster_rollup,
    slice_average,
    slice_series,
)
from fleetgauge.operators.samples import deduplicate_points, explode_points
from fleetgauge.plans.hot_keys import apply_by_group_size
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.picking import last_per_key
from fleetgauge.plans.staging import materialize
from fleetgauge.schemas import CLUSTER_SERIES_KEYS
from fleetgauge.session import run_concurrently
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.metric_json import (
    get_accepted_batches,
    parse_metric_posts,
    get_rejected_records,
)

Result = TypeVar("Result")


def import_batches(spark: SparkSession, input_dir: str, output_dir: str) -> MetricStore:
    """Upsert pre-parsed batches (``metric_records``) into the raw table, keeping the latest batch per key."""
    store = MetricStore(spark, output_dir)
    batches_df = load_table(spark, input_dir, "metric_records")
    keys = store.raw.keys
    # Duplicate keys are rare, so shuffle only those rows for deduplication.
    store.raw.upsert(
        apply_by_group_size(
            batches_df,
            keys,
            1,
            lambda unique_df: unique_df,
            lambda duplicates_df: last_per_key(duplicates_df, keys, ["seq"]),
        )
    )
    return store


def _load_posts(
    store: MetricStore, input_dir: str, save: Callable[[DataFrame], Result]
) -> Result:
    """Parse posts once, quarantine rejected records, and ``save`` the latest batch per series and receive time."""
    parsed_df = materialize(
        parse_metric_posts(
            load_table(store.spark, input_dir, "collector_posts", spread=True)
        )
    )
    batches_df = last_per_key(
        get_accepted_batches(parsed_df), store.raw.keys, ["seq", "position"]
    ).drop("position")
    return run_concurrently(
        store.spark,
        lambda: save(batches_df),
        lambda: store.rejects.upsert(get_rejected_records(parsed_df)),
    )[0]


def ingest_metrics(spark: SparkSession, input_dir: str, output_dir: str) -> MetricStore:
    """Upsert the batches from posted envelopes (``collector_posts``) into the raw table."""
    store = MetricStore(spark, output_dir)
    _load_posts(store, input_dir, store.raw.upsert)
    return store


def run_collector(spark: SparkSession, input_dir: str, output_dir: str) -> MetricStore:
    """Ingest posted envelopes and recompute the affected slice and hourly rollups, including for late data.

    New batches and the ones they replace are written to a change log before the raw table is modified. The log is
    cleared only after every rollup is refreshed, so the next run completes one that was interrupted at any point.
    """
    store = MetricStore(spark, output_dir)
    store.create_missing()
    is_first_load = not (store.raw.partitions() or store.slices.partitions())
    batches_df = _load_posts(store, input_dir, materialize)
    replaced_df = null_safe_join(
        store.raw.read_near(batches_df),
        batches_df.select(*store.raw.keys),
        store.raw.keys,
        "left_semi",
    )
    changed_df = store.changed.append(batches_df.unionByName(replaced_df)).read()
    store.raw.upsert(batches_df)
    run_concurrently(
        spark,
        lambda: _refresh_cluster_aggregates(store, changed_df, is_first_load),
        lambda: _refresh_host_aggregates(store, changed_df),
    )
    store.changed.clear()
    return store


def _read_raw_for_slices(store: MetricStore, slices_df: DataFrame) -> DataFrame:
    """Read the hourly raw partitions that may contain samples for these slices, including late or early arrivals."""
    raw_partitions = store.raw.partitions()
    indexed_partitions = store.coverage.notes().get("indexed", {})
    unindexed_df = store.raw.read(
        name
        for name, writes in raw_partitions.items()
        if indexed_partitions.get(name) != writes
    )
    minutes_df = explode_points(unindexed_df).select(
        period_start("received_ms", HOUR_MS).alias("received_ms"),
        period_start("ts_ms", MINUTE_MS).alias("minute_ms"),
    )
    coverage_df = store.coverage.upsert(
        minutes_df.distinct(), notes={"indexed": raw_partitions}
    ).read()
    target_minutes_df = slices_df.select(
        period_start("slice_ms", MINUTE_MS).alias("minute_ms")
    ).distinct()
    return store.raw.read_near(
        coverage_df.join(target_minutes_df, "minute_ms", "left_semi")
    )


def _refresh_cluster_aggregates(
    store: MetricStore, changed_df: DataFrame, is_first_load: bool
) -> None:
    def explode_with_slice(batches_df: DataFrame) -> DataFrame:
        return explode_points(batches_df).withColumn(
            "slice_ms", period_start("ts_ms", SLICE_MS)
        )

    keys = store.slices.keys
    quarantine_late_samples(store, store.raw, changed_df)
    stale_keys_df = materialize(
        exclude_finalized(
            explode_with_slice(changed_df).select(*keys).distinct(),
            store.slices,
            store.raw,
        )
    )
    if is_first_load:
        points_df = explode_points(store.raw.read())
    else:
        points_df = null_safe_join(
            explode_with_slice(_read_raw_for_slices(store, stale_keys_df)),
            stale_keys_df,
            keys,
            "left_semi",
        )
    store.slices.upsert(
        cluster_rollup(slice_series(deduplicate_points(points_df))), stale_keys_df
    )
    update_cluster_hourly(store, stale_keys_df)


def _refresh_host_aggregates(store: MetricStore, changed_df: DataFrame) -> None:
    keys = store.host_hourly.keys
    hour_start = period_start("received_ms", HOUR_MS)
    stale_keys_df = exclude_finalized(
        changed_df.withColumn("hour_ms", hour_start).select(*keys).distinct(),
        store.host_hourly,
        store.raw,
    )
    batches_df = null_safe_join(
        store.raw.read_near(changed_df).withColumn("hour_ms", hour_start),
        stale_keys_df,
        keys,
        "left_semi",
    )
    upsert_host_hourly(store, batches_df, stale_keys_df)


def dashboard(store: MetricStore) -> DataFrame:
    """Return each stored slice's average joined with the corresponding hourly average."""
    slices_df = store.slices.read().withColumn(
        "hour_ms", period_start("slice_ms", HOUR_MS)
    )
    join_keys = store.cluster_hourly.keys
    hourly_df = store.cluster_hourly.read().select(
        *join_keys, F.col("metric_avg").alias("hour_avg")
    )
    return null_safe_join(slices_df, hourly_df, join_keys).select(
        *CLUSTER_SERIES_KEYS,
        "slice_ms",
        "hosts_count",
        slice_average().alias("value"),
        "hour_avg"
    )
