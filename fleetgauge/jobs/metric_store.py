"""Table definitions for the metric store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.times import DAY_MS
from fleetgauge.operators.metric_reads import MetricRequest, query_metrics
from fleetgauge.schemas import CLUSTER_SERIES_KEYS, METRIC_RECORDS_SCHEMA, SERIES_KEYS
from fleetgauge.sources.layouts import DatePartitioning
from fleetgauge.sources.stream_tables import MinutePartitionedTable
from fleetgauge.sources.table import Table

# Retention period for each tier.
RETENTION_MS_BY_TABLE = {
    "raw": DAY_MS,
    "slices": 30 * DAY_MS,
    "host_hourly": 30 * DAY_MS,
    "cluster_hourly": 365 * DAY_MS,
}

# Requests filter by metric and host, so the serving tables are sorted by those columns.
_RAW_SORT_COLUMNS = (*SERIES_KEYS, "received_ms")
_SLICE_SORT_COLUMNS = (*CLUSTER_SERIES_KEYS, "slice_ms")

_SERIES_SCHEMA = (
    "metric_name string, hostname string, app_id string, instance_id string"
)
_CLUSTER_SERIES_SCHEMA = "metric_name string, app_id string, instance_id string"
_MIN_MAX_SCHEMA = "metric_max double, metric_min double"
_SLICES_SCHEMA = f"{_CLUSTER_SERIES_SCHEMA}, slice_ms bigint, metric_sum double, hosts_count bigint, {_MIN_MAX_SCHEMA}, plain_sum double"
_HOST_HOURLY_SCHEMA = f"{_SERIES_SCHEMA}, hour_ms bigint, n_batches bigint, metric_avg double, {_MIN_MAX_SCHEMA}"
_HOST_DETAIL_SCHEMA = f"{_SERIES_SCHEMA}, received_ms bigint, batch_avg double, batch_max double, batch_min double, hour_ms bigint"
_CLUSTER_HOURLY_SCHEMA = f"""
    hour_ms bigint, {_CLUSTER_SERIES_SCHEMA}, n_slices bigint, metric_avg double, {_MIN_MAX_SCHEMA},
    slices array<struct<slice_ms: bigint, value: double>>"""
_POINTS_SCHEMA = f"{_SERIES_SCHEMA}, ts_ms bigint, value double, received_ms bigint"
_SAMPLES_SCHEMA = f"{_SERIES_SCHEMA}, ts_ms bigint, value double, seq bigint, position int, point_no int"
_REJECTS_SCHEMA = (
    "post_id bigint, received_ms bigint, position int, reason string, payload string"
)


class MetricStore:
    """The metric tables stored under one directory. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, base_dir: str):
        def make_table(
            name: str,
            schema: str,
            series_keys: Sequence[str],
            layout: DatePartitioning,
            table_cls=Table,
            **options,
        ) -> Table:
            return table_cls(
                spark,
                f"{base_dir}/{name}",
                schema,
                (*series_keys, layout.time_col),
                layout=layout,
                **options,
            )

        hourly = partial(DatePartitioning, hourly=True)
        self.spark = spark
        self.raw = make_table(
            "metric_records",
            METRIC_RECORDS_SCHEMA,
            SERIES_KEYS,
            hourly("received_ms"),
            order=_RAW_SORT_COLUMNS,
        )
        self.slices = make_table(
            "cluster_slices",
            _SLICES_SCHEMA,
            CLUSTER_SERIES_KEYS,
            hourly("slice_ms"),
            order=_SLICE_SORT_COLUMNS,
        )
        self.points = make_table(
            "metric_points",
            _POINTS_SCHEMA,
            SERIES_KEYS,
            hourly("ts_ms"),
            MinutePartitionedTable,
            order=["ts_ms"],
        )
        # Samples received by the live collector, including duplicates, partitioned by event time.
        self.samples = make_table(
            "received_samples",
            _SAMPLES_SCHEMA,
            SERIES_KEYS,
            hourly("ts_ms"),
            MinutePartitionedTable,
            order=["ts_ms"],
        )
        self.host_hourly = make_table(
            "host_hourly",
            _HOST_HOURLY_SCHEMA,
            SERIES_KEYS,
            hourly("hour_ms"),
            rebalance=True,
        )
        # The batches in each hourly host rollup are stored as separate rows because their count is unbounded.
        self.host_detail = make_table(
            "host_hourly_detail",
            _HOST_DETAIL_SCHEMA,
            SERIES_KEYS,
            hourly("hour_ms"),
            rebalance=True,
        )
        self.cluster_hourly = make_table(
            "cluster_hourly",
            _CLUSTER_HOURLY_SCHEMA,
            CLUSTER_SERIES_KEYS,
            DatePartitioning("hour_ms"),
            rebalance=True,
        )
        self.rejects = Table(
            spark,
            f"{base_dir}/metric_rejects",
            _REJECTS_SCHEMA,
            ["post_id"],
            layout=DatePartitioning("received_ms"),
        )
        # Samples excluded from a rollup, with the reason.
        self.stragglers = make_table(
            "stragglers",
            f"{_POINTS_SCHEMA}, reason string",
            (*SERIES_KEYS, "ts_ms"),
            DatePartitioning("received_ms"),
        )
        # Batches inserted or replaced since the last rollup refresh.
        self.changed = Table(
            spark, f"{base_dir}/changed_batches", METRIC_RECORDS_SCHEMA
        )
        # The event-time minutes present in each hourly partition of the raw table.
        self.coverage = Table(spark, f"{base_dir}/raw_coverage", keys=["received_ms"])

    def tiers(self) -> dict[str, Table]:
        return {
            "raw": self.raw,
            "slices": self.slices,
            "host_hourly": self.host_hourly,
            "cluster_hourly": self.cluster_hourly,
        }

    def create_missing(self) -> None:
        for table in self.tiers().values():
            if not table.exists():
                table.clear()

    def query(self, request: MetricRequest, grouped: bool = True) -> DataFrame:
        """Query the stored tables, reading only the hourly partitions in the request's time range."""
        time_range = request.span_ms
        return query_metrics(
            self.raw.read_span(*time_range),
            request,
            self.slices.read_span(*time_range),
            grouped,
        )
