"""Reports on metric time series: ingest, rollups, reads and retention."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import matching_labels, size_or_zero, array_sum
from fleetgauge.functions.patterns import NameFilter
from fleetgauge.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, period_start
from fleetgauge.jobs.collector import (
    dashboard,
    import_batches,
    ingest_metrics,
    run_collector,
)
from fleetgauge.jobs.metric_store import MetricStore
from fleetgauge.jobs.rollups import (
    backfill_slices,
    expire_metrics,
    roll_up_cluster_hours,
    roll_up_cycles,
    roll_up_host_hours,
)
from fleetgauge.jobs.series import (
    admit_senders,
    export_series_documents,
    write_merged_series,
    write_points_by_timing,
)
from fleetgauge.operators.metric_reads import (
    MetricRequest,
    query_metrics,
    read_single_metric,
)
from fleetgauge.operators.nodes import rack_hourly
from fleetgauge.operators.rollups import (
    custom_rollup,
    host_hourly,
    median_deviation,
    slice_average,
)
from fleetgauge.operators.samples import (
    describe_series,
    is_sample,
    summarize_batches,
    timing_counts,
    deduplicate_samples,
)
from fleetgauge.queries import NOW_MS
from fleetgauge.schemas import CLUSTER_SERIES_KEYS, SERIES_KEYS
from fleetgauge.session import new_scratch_path, run_concurrently
from fleetgauge.sources.inputs import load_table
from fleetgauge.streaming.metrics import (
    stream_cluster_hours,
    stream_cluster_rollup,
    stream_host_hours,
    stream_points,
)
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.telemetry import run_telemetry

# Scheduled jobs run twice: first up to this cutoff, then resuming from their checkpoint to process the rest.
_EARLIER_RUN_MS = NOW_MS - 2 * HOUR_MS
_SOURCE_TABLES = ("host_samples", "source_records")


def _read_cluster_hourly(store: MetricStore) -> DataFrame:
    aggregate_cols = ["n_slices", "metric_avg", "metric_max", "metric_min"]
    return store.cluster_hourly.read().select(
        *CLUSTER_SERIES_KEYS, "hour_ms", *aggregate_cols
    )


def metric_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing batches, ingest the posted envelopes and summarize each batch in the raw table."""
    store_dir = new_scratch_path(spark, "metrics")
    import_batches(spark, data_dir, store_dir)
    raw_df = ingest_metrics(spark, data_dir, store_dir).raw.read()
    return raw_df.withColumn("samples", F.filter("points", is_sample)).select(
        *SERIES_KEYS,
        "received_ms",
        "start_ms",
        size_or_zero("samples").cast("bigint").alias("n_samples"),
        array_sum("samples.value", "double").alias("value_sum"),
    )


def collector_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slice and hourly averages from a store built from the posted envelopes only."""
    return dashboard(run_collector(spark, data_dir, new_scratch_path(spark, "metrics")))


def cluster_rollup_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled rollup up to a cutoff, resume it from its checkpoint and return the slice table."""
    store_dir = new_scratch_path(spark, "metrics")
    roll_up_cycles(spark, data_dir, store_dir, until_ms=_EARLIER_RUN_MS)
    return roll_up_cycles(spark, data_dir, store_dir).slices.read().drop("plain_sum")


def cluster_rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the slice table from all samples, regardless of arrival time."""
    return backfill_slices(
        spark, data_dir, new_scratch_path(spark, "metrics")
    ).slices.read()


def host_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean, min and max of each host series in two incremental runs."""
    store_dir = new_scratch_path(spark, "metrics")
    roll_up_host_hours(spark, data_dir, store_dir, until_ms=_EARLIER_RUN_MS)
    return roll_up_host_hours(spark, data_dir, store_dir).host_hourly.read()


def host_hourly_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly host rollups, averaging each batch with the running mean so that later batches weigh more."""
    return host_hourly(
        summarize_batches(load_table(spark, data_dir, "metric_records", spread=True)),
        mean="pairwise",
    )


def cluster_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cluster-wide hourly mean, min and max from the slice table in two incremental runs."""
    store_dir = new_scratch_path(spark, "metrics")
    backfill_slices(spark, data_dir, store_dir)
    roll_up_cluster_hours(spark, store_dir, store_dir, until_ms=_EARLIER_RUN_MS)
    return _read_cluster_hourly(roll_up_cluster_hours(spark, store_dir, store_dir))


def metric_store_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query one hour of fleet metrics: per-host values from the raw table and averages from the slice table."""
    store_dir = new_scratch_path(spark, "metrics")
    store = MetricStore(spark, store_dir)
    batches_df = load_table(spark, data_dir, "metric_records")
    run_concurrently(
        spark,
        lambda: store.raw.replace(batches_df),
        lambda: backfill_slices(spark, data_dir, store_dir),
    )
    make_request = partial(
        MetricRequest,
        start=NOW_MS - 150 * MINUTE_MS,
        end=NOW_MS - 90 * MINUTE_MS,
        limit=None,
    )
    hosts_df = store.query(make_request(hostname="")).withColumn(
        "request", F.lit("hosts")
    )
    cluster_df = store.query(make_request()).withColumn("request", F.lit("cluster"))
    return hosts_df.unionByName(cluster_df, allowMissingColumns=True).select(
        "request", *SERIES_KEYS, "ts_ms", "value"
    )


def metric_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a fully populated store and count the retained and expired rows per tier and day."""
    store_dir = new_scratch_path(spark, "metrics")

    def build_cluster_tiers() -> None:
        backfill_slices(spark, data_dir, store_dir)
        roll_up_cluster_hours(spark, store_dir, store_dir)

    def read_tier_days(store: MetricStore, after_retention: bool) -> list[DataFrame]:
        return [
            table.read().select(
                F.lit(tier).alias("tier"),
                period_start(table.layout.time_col, DAY_MS).alias("day_ms"),
                F.lit(after_retention).alias("swept"),
            )
            for tier, table in store.tiers().items()
        ]

    run_concurrently(
        spark,
        build_cluster_tiers,
        lambda: MetricStore(spark, store_dir).raw.replace(
            load_table(spark, data_dir, "metric_records")
        ),
        lambda: roll_up_host_hours(spark, data_dir, store_dir),
    )
    before_dfs = read_tier_days(MetricStore(spark, store_dir), after_retention=False)
    after_dfs = read_tier_days(
        expire_metrics(spark, store_dir, NOW_MS), after_retention=True
    )
    retained_count = F.count_if("swept")
    return (
        reduce(DataFrame.unionByName, before_dfs + after_dfs)
        .groupBy("tier", "day_ms")
        .agg(
            retained_count.alias("n_kept"),
            (F.count_if(~F.col("swept")) - retained_count).alias("n_expired"),
        )
    )


def metric_query_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the head node's queue statistics over two and a half hours, merged into series."""
    metric_names = [
        f"sched.QueueStats.{name}"
        for name in ("AllocatedMB", "AppsRunning", "AppsSubmitted", "PendingMB")
    ]
    request = MetricRequest(
        metric_names,
        "head-01.grid.example",
        "Manager",
        "",
        start=1727997000,
        end=1728006000000,
    )
    return query_metrics(load_table(spark, data_dir, "metric_records"), request)


def metric_query_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query cluster-wide averages of the host metrics over the last three hours."""
    request = MetricRequest(app_id="HOST", start=1727996400, end=NOW_MS)
    return query_metrics(load_table(spark, data_dir, "metric_records"), request)


def metric_query_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the one-minute load of all hosts over the last three hours as a single series."""
    request = MetricRequest(
        ["load_one"], app_id="host", start=NOW_MS - 3 * HOUR_MS, end=NOW_MS
    )
    return read_single_metric(load_table(spark, data_dir, "metric_records"), request)


def series_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and store the batches of each series and return a summary per series."""
    headers_table, samples_table = write_merged_series(
        spark, data_dir, new_scratch_path(spark, "series")
    )
    return describe_series(headers_table.read(), samples_table.read())


def series_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each batch as a JSON document and return it with its name, size, first timestamp and sum."""
    return export_series_documents(
        spark, data_dir, new_scratch_path(spark, "documents")
    )


def late_sample_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and early points per series and cycle."""
    on_time_table, off_cycle_table = write_points_by_timing(
        spark, data_dir, new_scratch_path(spark, "points")
    )
    return timing_counts(on_time_table.read().unionByName(off_cycle_table.read()))


def metric_name_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric names accepted by each of four filters, with their batch and point counts."""
    filters = {
        "only": NameFilter(include="{cpu,mem}_*"),
        "except": NameFilter(exclude="[!a-k]*.*"),
        "both": NameFilter(include="jvm.*.Gc?ount", exclude="jvm.*"),
        "regex": NameFilter(include="(bytes|pkts)_(in|out)|load", syntax="regex"),
    }
    counts_df = (
        load_table(spark, data_dir, "metric_records")
        .groupBy("metric_name")
        .agg(
            F.count("*").alias("n_batches"),
            F.sum(size_or_zero("points.ts_ms")).alias("n_points"),
        )
    )
    matched_filters = matching_labels(
        {
            label: name_filter.accepts("metric_name")
            for label, name_filter in filters.items()
        }
    )
    return counts_df.select(F.explode(matched_filters).alias("filter_name"), "*")


def custom_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range and median absolute deviation per metric, app and five-minute window."""
    aggregates = {
        "n_samples": F.count("*"),
        "value_range": F.max("value") - F.min("value"),
        "median_deviation": median_deviation,
    }
    samples_df = deduplicate_samples(
        load_table(spark, data_dir, "metric_records", spread=True)
    )
    group_cols = ["metric_name", "app_id"]
    return custom_rollup(
        samples_df.select(*group_cols, "ts_ms", "value"),
        group_cols,
        5 * MINUTE_MS,
        aggregates,
    )


def host_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sending host with its batch count, admission status and rack."""
    senders_table = admit_senders(spark, data_dir, new_scratch_path(spark, "admission"))
    return senders_table.read().select("hostname", "n_batches", "admitted", "rack")


def rack_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate host metrics per rack and hour, excluding decommissioned hosts."""
    batches_df = load_table(spark, data_dir, "metric_records", spread=True)
    host_batches_df = batches_df.where(
        (F.col("app_id") == "host") & F.col("hostname").isNotNull()
    )
    return rack_hourly(
        deduplicate_samples(host_batches_df),
        load_table(spark, data_dir, "cluster_nodes"),
    )


def metric_point_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all collector posts into the point table, with a restart halfway."""
    store_dir = new_scratch_path(spark, "metrics")
    for delivery in replay(load_table(spark, data_dir, "collector_posts"), ["post_id"]):
        store = stream_points(spark, delivery.inbox, store_dir)
    return store.points.read()


def cluster_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches into the slice table, with a restart halfway and a final flush."""
    store_dir = new_scratch_path(spark, "metrics")
    for delivery in replay(
        load_table(spark, data_dir, "metric_records"), ["received_ms", "seq"]
    ):
        store = stream_cluster_rollup(
            spark, delivery.inbox, store_dir, flush=delivery.is_last
        )
    return store.slices.read().drop("plain_sum")


def cluster_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches into the hourly cluster rollup, with a restart halfway and a final flush."""
    store_dir = new_scratch_path(spark, "metrics")
    for delivery in replay(
        load_table(spark, data_dir, "metric_records"), ["received_ms", "seq"]
    ):
        store = stream_cluster_hours(
            spark, delivery.inbox, store_dir, flush=delivery.is_last
        )
    return _read_cluster_hourly(store)


def host_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches into the hourly host rollup, with a restart halfway."""
    store_dir = new_scratch_path(spark, "metrics")
    for delivery in replay(
        load_table(spark, data_dir, "metric_records"), ["received_ms", "seq"]
    ):
        store = stream_host_hours(spark, delivery.inbox, store_dir)
    return store.host_hourly.read()


def telemetry_end_to_end_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream host and daemon metrics to the collector as JSON files, restarting halfway, and return cluster averages."""
    output_dir = new_scratch_path(spark, "telemetry")
    host_replay, daemon_replay = (
        replay(load_table(spark, data_dir, name), ["seq"]) for name in _SOURCE_TABLES
    )
    for host_delivery, daemon_delivery in zip(host_replay, daemon_replay):
        store = run_telemetry(
            spark,
            host_delivery.inbox,
            daemon_delivery.inbox,
            output_dir,
            flush=host_delivery.is_last,
        )
    return store.slices.read().select(
        *CLUSTER_SERIES_KEYS, "slice_ms", "hosts_count", slice_average().alias("value")
    )
