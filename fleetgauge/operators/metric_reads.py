"""Metric queries: filter, limit and merge."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.keyed import scan_key_range
from fleetgauge.operators.rollups import SLICE_MS, cluster_average, cluster_slices
from fleetgauge.operators.samples import explode_points, merge_series, series_metadata
from fleetgauge.plans.picking import validate_limit
from fleetgauge.schemas import SERIES_KEYS

# One day of 15-second slices.
DEFAULT_LIMIT = 5760
# Time bounds below this value are interpreted as epoch seconds.
EPOCH_SECONDS_THRESHOLD = 9_999_999_999


def _as_millis(bound: int | None) -> int | None:
    return (
        bound * 1000 if bound is not None and bound < EPOCH_SECONDS_THRESHOLD else bound
    )


@dataclass(frozen=True)
class MetricRequest:
    """Parameters of a metric query. Empty strings and missing bounds apply no filter; at least one filter is required.

    ``hostname=None`` requests cluster-wide values, while ``""`` requests the raw rows of every host. The time
    range includes ``start`` and excludes ``end``. ``limit`` counts stored rows, not samples; None disables it.
    """

    names: Sequence[str] = ()
    hostname: str | None = None
    app_id: str | None = None
    instance_id: str | None = None
    start: int | None = None
    end: int | None = None
    limit: int | None = DEFAULT_LIMIT

    def __post_init__(self) -> None:
        if self.limit is not None:
            validate_limit(self.limit)
        has_label_filter = (
            self.names or self.hostname or self.app_id or self.instance_id
        )
        if not has_label_filter and self.start is None and self.end is None:
            raise ValueError("a metric request needs at least one filter")

    @property
    def span_ms(self) -> tuple[int | None, int | None]:
        return _as_millis(self.start), _as_millis(self.end)


def _select_series(df: DataFrame, request: MetricRequest) -> DataFrame:
    label_filters = {
        "hostname": request.hostname,
        "app_id": request.app_id and request.app_id.lower(),
        "instance_id": request.instance_id,
    }
    for name, value in label_filters.items():
        if value:
            df = df.where(F.col(name) == value)
    return df.where(F.col("metric_name").isin(*request.names)) if request.names else df


def select_metrics(
    df: DataFrame, request: MetricRequest, time_col: str = "received_ms"
) -> DataFrame:
    """Return the rows that match every filter in the request. All filters are pushed down to the Parquet scan."""
    return scan_key_range(_select_series(df, request), time_col, *request.span_ms)


def limit_metrics(
    df: DataFrame, limit: int | None = DEFAULT_LIMIT, time_col: str = "received_ms"
) -> DataFrame:
    """Return the first ``limit`` rows by metric name and time.

    The remaining series keys and ``seq`` break ties, so the result is deterministic.
    """
    if limit is None:
        return df
    tiebreakers = [
        name
        for name in ("hostname", "app_id", "instance_id", "seq")
        if name in df.columns
    ]
    return df.orderBy("metric_name", time_col, *tiebreakers).limit(
        validate_limit(limit)
    )


def read_host_metrics(
    batches: DataFrame, request: MetricRequest, grouped: bool = True
) -> DataFrame:
    """Query the raw rows, returning merged series if ``grouped`` and the stored batches otherwise."""
    matching_batches = limit_metrics(select_metrics(batches, request), request.limit)
    return merge_series(matching_batches) if grouped else matching_batches


def read_cluster_metrics(slices: DataFrame, request: MetricRequest) -> DataFrame:
    """Query the rollup, returning the mean across hosts for each slice."""
    return cluster_average(
        limit_metrics(
            select_metrics(slices, request, "slice_ms"), request.limit, "slice_ms"
        )
    )


def _rollup_slices_in_range(
    batches: DataFrame, span_ms: tuple[int | None, int | None]
) -> DataFrame:
    """Roll up the slices that start in the time range. Batches entirely outside them are dropped before the shuffle."""
    start_ms, end_ms = (
        None if bound is None else bound + -bound % SLICE_MS for bound in span_ms
    )
    if start_ms is not None:
        batches = batches.where(F.array_max("points.ts_ms") >= start_ms)
    if end_ms is not None:
        batches = batches.where(F.array_min("points.ts_ms") < end_ms)
    return cluster_slices(
        batches,
        lambda df: scan_key_range(explode_points(df), "ts_ms", start_ms, end_ms),
    )


def query_metrics(
    batches: DataFrame,
    request: MetricRequest,
    slices: DataFrame | None = None,
    grouped: bool = True,
) -> DataFrame:
    """Run a metric query against the rollup if ``request.hostname`` is None, otherwise against the raw rows.

    This is the main entry point for reads. Without precomputed ``slices``, the requested ones are rolled up on the fly.
    """
    if request.hostname is not None:
        return read_host_metrics(batches, request, grouped)
    if slices is None:
        slices = _rollup_slices_in_range(
            _select_series(batches, request), request.span_ms
        )
    return read_cluster_metrics(slices, request)


def read_single_metric(batches: DataFrame, request: MetricRequest) -> DataFrame:
    """Merge all matching series into one with the labels of the first. Later series win on duplicate timestamps."""
    matching_batches = read_host_metrics(batches, request, grouped=False)
    sort_key = F.struct(
        "metric_name", "received_ms", "hostname", "app_id", "instance_id"
    )
    labels = (
        series_metadata(matching_batches)
        .agg(F.min_by(F.struct(*SERIES_KEYS, "start_ms"), sort_key))
        .scalar()
    )
    values = (
        merge_series(matching_batches)
        .groupBy("ts_ms")
        .agg(F.max_by("value", sort_key).alias("value"))
    )
    return values.withColumn("labels", labels).select("labels.*", "ts_ms", "value")
