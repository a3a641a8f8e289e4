"""Scheduled rollup and retention jobs for the metric store.

Each rollup processes the periods after its checkpoint. The checkpoint is committed in the same write as the
rows, so it cannot get ahead of them. With ``until_ms``, a run stops at the last period that has closed by then.
Without it, the run processes all data, and the latest period, which may be incomplete, is reprocessed next time.

Each tier is retained longer than its source tier. A stored row whose source rows have expired is *finalized*, since
recomputing it would use only late-arriving data.
"""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR_MS, MINUTE_MS, period_start
from fleetgauge.jobs.metric_store import RETENTION_MS_BY_TABLE, MetricStore
from fleetgauge.operators.rollups import (
    SLICE_MS,
    cluster_hourly,
    cluster_slices,
    host_hourly,
)
from fleetgauge.operators.samples import (
    CYCLE_MS,
    explode_points,
    is_on_time,
    summarize_batches,
)
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.session import run_concurrently
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.layouts import DatePartitioning
from fleetgauge.sources.table import Table

# With ``skip_backlog``, periods older than these limits are skipped.
CYCLE_BACKLOG_MS = 10 * MINUTE_MS
HOURLY_BACKLOG_MS = 2 * HOUR_MS

CHECKPOINT_KEY = "next_period_ms"


def _run_due_periods(
    target: Table,
    read_source: Callable[[int | None], DataFrame],
    time_col: str,
    period_ms: int,
    until_ms: int | None,
    backlog_ms: int | None,
    save: Callable[[DataFrame, dict], object],
) -> None:
    """Call ``save`` with the rows of all pending periods and the checkpoint to commit with its output."""
    start_ms = target.notes().get(CHECKPOINT_KEY)
    row_time = F.col(time_col)
    df = read_source(start_ms)
    if until_ms is None:
        latest_ms = df.agg(F.max(row_time)).first()[0]
        if latest_ms is None:
            return
        # Cap at the current time so that sender clock skew cannot move the checkpoint into the future.
        next_ms = min(latest_ms, int(time.time() * 1000)) // period_ms * period_ms
    else:
        next_ms = until_ms // period_ms * period_ms
        if start_ms is not None and next_ms <= start_ms:
            return
        df = df.where(row_time < next_ms)
    if backlog_ms is not None:
        df = df.where(row_time >= next_ms - backlog_ms)
    save(df, {CHECKPOINT_KEY: next_ms})


def _read_batches_since(
    spark: SparkSession, input_dir: str, start_ms: int | None, spread: bool = False
) -> DataFrame:
    raw = MetricStore(spark, input_dir).raw
    if raw.exists():
        return raw.read_span(start_ms, None)
    batches = load_table(spark, input_dir, "metric_records", spread)
    return (
        batches if start_ms is None else batches.where(F.col("received_ms") >= start_ms)
    )


def roll_up_cycles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    until_ms: int | None = None,
    skip_backlog: bool = False,
) -> MetricStore:
    """Aggregate two-minute cycles of received batches into cross-host slices, using on-time samples only."""
    store = MetricStore(spark, output_dir)

    def get_on_time_points(batches: DataFrame) -> DataFrame:
        return explode_points(batches).where(is_on_time(F.col("ts_ms")))

    def save(batches: DataFrame, checkpoint: dict) -> None:
        store.slices.upsert(
            cluster_slices(batches, get_on_time_points), notes=checkpoint
        )

    read_source = partial(_read_batches_since, spark, input_dir)
    backlog_ms = CYCLE_BACKLOG_MS if skip_backlog else None
    _run_due_periods(
        store.slices, read_source, "received_ms", CYCLE_MS, until_ms, backlog_ms, save
    )
    return store


def _get_finalized_keys(target: Table, source: Table) -> DataFrame | None:
    cutoff_ms = source.expired_before_ms()
    return (
        None
        if cutoff_ms is None
        else target.read_span(None, cutoff_ms).select(*target.keys)
    )


def exclude_finalized(df: DataFrame, target: Table, source: Table) -> DataFrame:
    """Drop rows whose keys are finalized in ``target`` because their ``source`` data has expired."""
    finalized_keys = _get_finalized_keys(target, source)
    return (
        df
        if finalized_keys is None
        else null_safe_join(df, finalized_keys, target.keys, "left_anti")
    )


def quarantine_late_samples(store: MetricStore, raw: Table, batches: DataFrame) -> None:
    """Quarantine samples that belong to a finalized slice, which can no longer be updated."""
    if (finalized_keys := _get_finalized_keys(store.slices, raw)) is not None:
        points = explode_points(batches).withColumn(
            "slice_ms", period_start("ts_ms", SLICE_MS)
        )
        late = null_safe_join(
            points.where(F.col("slice_ms") < raw.expired_before_ms()),
            finalized_keys,
            store.slices.keys,
            "left_semi",
        )
        quarantined = late.withColumn("reason", F.lit("slice_is_final"))
        store.stragglers.upsert(quarantined.select(store.stragglers.read([]).columns))


def backfill_slices(
    spark: SparkSession, input_dir: str, output_dir: str
) -> MetricStore:
    """Rebuild non-finalized cross-host slices from all stored samples, including late and early ones."""
    store = MetricStore(spark, output_dir)
    raw = MetricStore(spark, input_dir).raw
    batches = load_table(spark, input_dir, "metric_records")
    quarantine_late_samples(store, raw, batches)
    store.slices.upsert(exclude_finalized(cluster_slices(batches), store.slices, raw))
    return store


def upsert_host_hourly(
    store: MetricStore,
    batches: DataFrame,
    stale_keys: DataFrame | None = None,
    notes: dict | None = None,
) -> None:
    """Upsert per-batch detail, then its hourly host rollup. Batches must cover whole hours or all ``stale_keys``."""
    before = store.host_detail.partitions()
    hour = period_start("received_ms", HOUR_MS)
    after = store.host_detail.upsert(
        summarize_batches(batches).withColumn("hour_ms", hour), stale_keys
    ).partitions()
    if stale_keys is None:
        detail = store.host_detail.read(
            name for name, writes in after.items() if writes != before.get(name)
        )
    else:
        detail = null_safe_join(
            store.host_detail.read_near(stale_keys),
            stale_keys,
            store.host_hourly.keys,
            "left_semi",
        )
    store.host_hourly.upsert(host_hourly(detail), stale_keys, notes)


def roll_up_host_hours(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    until_ms: int | None = None,
    skip_backlog: bool = False,
) -> MetricStore:
    """Aggregate each host series to one row per hour of receive time."""
    store = MetricStore(spark, output_dir)

    def save(batches: DataFrame, checkpoint: dict) -> None:
        upsert_host_hourly(store, batches, notes=checkpoint)

    read_source = partial(_read_batches_since, spark, input_dir, spread=True)
    backlog_ms = HOURLY_BACKLOG_MS if skip_backlog else None
    _run_due_periods(
        store.host_hourly,
        read_source,
        "received_ms",
        HOUR_MS,
        until_ms,
        backlog_ms,
        save,
    )
    return store


def roll_up_cluster_hours(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    until_ms: int | None = None,
    skip_backlog: bool = False,
) -> MetricStore:
    """Aggregate the slice table of the store in ``input_dir`` to one row per metric and hour.

    Late samples can change the slices of any hour, so the checkpoint is not a timestamp. It records the last
    processed write of each hourly partition, and a partition is reprocessed whenever it has a newer write.
    """
    store = MetricStore(spark, output_dir)
    slices = MetricStore(spark, input_dir).slices
    target = store.cluster_hourly
    partition_at = slices.layout.partition_at
    processed = target.notes().get("slice_writes", {})
    latest = {name: writes[-1] for name, writes in slices.partitions().items()}
    eligible = {
        name: write
        for name, write in latest.items()
        if until_ms is None or name < partition_at(until_ms)
    }
    pending = [
        *(name for name, write in eligible.items() if processed.get(name) != write),
        *(processed.keys() - latest.keys()),
    ]
    if not pending:
        return store
    if skip_backlog:
        latest_ms = (
            slices.read(sorted(eligible)[-1:]).agg(F.max("slice_ms")).first()[0] or 0
        )
        end_ms = (
            min(latest_ms, int(time.time() * 1000)) if until_ms is None else until_ms
        )
        pending = [
            name for name in pending if name >= partition_at(end_ms - HOURLY_BACKLOG_MS)
        ]
    days = {name.partition("/")[0] for name in pending}
    stale = (
        target.read(days).where(
            DatePartitioning("hour_ms", hourly=True).partition().isin(pending)
        )
        if target.partitions()
        else None
    )
    checkpoint = {
        name: write for name, write in (processed | eligible).items() if name in latest
    }
    rebuilt = exclude_finalized(cluster_hourly(slices.read(pending)), target, slices)
    target.upsert(
        rebuilt,
        None if stale is None else exclude_finalized(stale, target, slices),
        {"slice_writes": checkpoint},
    )
    return store


def update_cluster_hourly(store: MetricStore, changed_slices: DataFrame) -> None:
    """Recompute the non-finalized hourly cluster rollups affected by ``changed_slices`` from the slice table."""
    target = store.cluster_hourly
    hour = period_start("slice_ms", HOUR_MS)
    stale_keys = exclude_finalized(
        changed_slices.withColumn("hour_ms", hour).select(*target.keys).distinct(),
        target,
        store.slices,
    )
    slices = null_safe_join(
        store.slices.read_near(changed_slices).withColumn("hour_ms", hour),
        stale_keys,
        target.keys,
        "left_semi",
    )
    target.upsert(cluster_hourly(slices), stale_keys)


def expire_metrics(spark: SparkSession, store_dir: str, now_ms: int) -> MetricStore:
    """Delete rows strictly older than their tier's retention period, then compact fragmented partitions."""
    store = MetricStore(spark, store_dir)
    auxiliary_tables = [
        ("raw", store.points),
        ("slices", store.stragglers),
        ("host_hourly", store.host_detail),
    ]
    tables = [*store.tiers().items(), *auxiliary_tables, ("raw", store.samples)]
    run_concurrently(
        spark,
        *[
            partial(table.expire, now_ms - RETENTION_MS_BY_TABLE[tier])
            for tier, table in tables
        ],
    )
    run_concurrently(spark, *[table.compact for _, table in tables])
    return store
