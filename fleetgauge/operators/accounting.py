"""Container resource accounting, and host load during container runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY_MS, MINUTE_MS, SECOND_MS, period_start
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.running import RunningSum, explode_range, running
from fleetgauge.plans.staging import materialize

_ACCOUNT_KEY = ["day_ms", "queue", "user_name"]
_BUCKET_MS = 10 * MINUTE_MS


def container_runs(
    containers: DataFrame, applications: DataFrame, now_ms: int
) -> DataFrame:
    """Enrich each container with its application's queue and user, and an ``end_ms``.

    ``end_ms`` is the container's finish time, falling back to the application's and then to ``now_ms``.
    """
    app_details = applications.select(
        "application_id", "queue", "user_name", F.col("finish_ms").alias("end_ms")
    )
    container_cols = [
        "container_id",
        "application_id",
        "node_id",
        "memory_mb",
        "vcores",
        "start_ms",
        "finish_ms",
    ]
    runs = null_safe_join(
        containers.select(*container_cols), app_details, ["application_id"], "left"
    )
    return runs.withColumn(
        "end_ms", F.coalesce("finish_ms", "end_ms", F.lit(now_ms))
    ).drop("finish_ms")


def invalid_run_reason(now_ms: int) -> Column:
    """Return the reason a container run is excluded from accounting, or null if it is valid."""
    no_start = F.when(F.zeroifnull("start_ms") <= 0, "no_start_time")
    return no_start.when(
        F.least("end_ms", F.lit(now_ms)) <= F.col("start_ms"), "no_running_time"
    )


def daily_usage(runs: DataFrame, now_ms: int) -> DataFrame:
    """Aggregate container count, resource-seconds and peak memory per UTC day, queue and user, up to ``now_ms``."""
    valid_runs = runs.where(invalid_run_reason(now_ms).isNull()).fillna(
        0, ["memory_mb", "vcores"]
    )
    end = F.least("end_ms", F.lit(now_ms))
    day = F.col("day_ms")
    daily_runs = explode_range(
        valid_runs, "day_ms", period_start("start_ms", DAY_MS), end - 1, DAY_MS
    )
    daily_runs = daily_runs.withColumns(
        {"start_ms": F.greatest("start_ms", day), "end_ms": F.least(end, day + DAY_MS)}
    )

    # Sweep line: each interval emits a start event and an end event. Usage is attributed to the start event.
    events = daily_runs.select(
        "*", F.posexplode(F.array("start_ms", "end_ms")).alias("leaves", "ts_ms")
    )
    is_start = 1 - F.col("leaves")
    sign = 1 - 2 * F.col("leaves")
    seconds = is_start * (F.col("end_ms") - F.col("start_ms")) / SECOND_MS
    usage_metrics = {
        "n_containers": is_start,
        "mb_seconds": seconds * F.col("memory_mb"),
        "vcore_seconds": seconds * F.col("vcores"),
    }
    deltas = {**usage_metrics, "n_change": sign, "mb_change": sign * F.col("memory_mb")}
    deltas_by_ts = events.groupBy(*_ACCOUNT_KEY, "ts_ms").agg(
        *[F.sum(value).alias(name) for name, value in deltas.items()]
    )
    bucket = period_start("ts_ms", _BUCKET_MS)
    running_totals = running(
        materialize(deltas_by_ts),
        _ACCOUNT_KEY,
        ["ts_ms"],
        bucket,
        n_live=RunningSum("n_change"),
        mb=RunningSum("mb_change"),
    )
    peak = F.max(F.when(F.col("n_live") > 0, F.col("mb"))).alias("peak_mb")
    return running_totals.groupBy(*_ACCOUNT_KEY).agg(
        *[F.sum(name).alias(name) for name in usage_metrics], peak
    )


def host_load(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Aggregate, per application and metric, the host samples taken while it had a container on that host.

    Each sample counts once per application, even if containers overlap. This is a range join by host and ten-minute
    bucket. Buckets fully covered by an interval are joined as one pre-aggregated row per metric, so individual samples
    are joined only in the partial buckets at either end.
    """
    bucket = F.col("bucket_ms")
    join_keys = ["hostname", "bucket_ms"]
    bucketed_samples = samples.dropna(subset="hostname").withColumn(
        "bucket_ms", period_start("ts_ms", _BUCKET_MS)
    )
    bucketed_samples = materialize(
        bucketed_samples.select(*join_keys, "metric_name", "ts_ms", "value")
    )
    # The minimum of this struct is the highest value, with ties broken by earliest timestamp and then hostname.
    peak = F.struct((-F.col("value")).alias("depth"), "ts_ms", "hostname", "value")
    sample_stats = bucketed_samples.withColumns(
        {"n": F.lit(1), "total": F.col("value"), "peak": peak}
    )
    agg_exprs = [
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min("peak").alias("peak"),
    ]
    bucket_stats = sample_stats.groupBy(*join_keys, "metric_name").agg(*agg_exprs)

    # Each host's bucket list is bounded by the samples' time range, however long an interval is reported to be.
    host_buckets = bucketed_samples.groupBy("hostname").agg(
        F.collect_set("bucket_ms").alias("buckets")
    )
    overlapping_buckets = F.filter(
        "buckets",
        lambda start: (start < F.col("end_ms"))
        & (start > F.col("start_ms") - _BUCKET_MS),
    )
    interval_buckets = (
        null_safe_join(_merge_host_intervals(runs), host_buckets, ["hostname"])
        .withColumn("bucket_ms", F.explode(overlapping_buckets))
        .drop("buckets")
    )
    is_fully_covered = (F.col("start_ms") <= bucket) & (
        bucket <= F.col("end_ms") - _BUCKET_MS
    )
    boundary_samples = null_safe_join(
        interval_buckets.where(~is_fully_covered), sample_stats, join_keys
    ).where("start_ms <= ts_ms AND ts_ms < end_ms")
    matched_stats = null_safe_join(
        interval_buckets.where(is_fully_covered), bucket_stats, join_keys
    ).unionByName(boundary_samples, allowMissingColumns=True)

    per_host = matched_stats.groupBy("application_id", "metric_name", "hostname").agg(
        *agg_exprs
    )
    return (
        per_host.groupBy("application_id", "metric_name")
        .agg(*agg_exprs, F.count("*").alias("n_hosts"))
        .select(
            "application_id",
            "metric_name",
            F.col("n").alias("n_samples"),
            "n_hosts",
            (F.col("total") / F.col("n")).alias("value_avg"),
            F.col("peak.value").alias("value_max"),
            F.col("peak.ts_ms").alias("peak_ms"),
            F.col("peak.hostname").alias("peak_host"),
        )
    )


def _merge_host_intervals(runs: DataFrame) -> DataFrame:
    """Merge runs into disjoint intervals per application and host. Partitioning by host keeps each window small."""
    keys = ["application_id", "hostname"]
    intervals = runs.where("start_ms > 0 AND end_ms > start_ms AND node_id IS NOT NULL")
    intervals = intervals.withColumn("hostname", F.substring_index("node_id", ":", 1))
    window = Window.partitionBy(*keys).orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, "start_ms")
        .agg(F.max("end_ms").alias("end_ms"))
        .withColumn("after_gap", prev_max_end < F.col("start_ms"))
        .withColumn("stay", F.count_if("after_gap").over(window))
        .groupBy(*keys, "stay")
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))
    )
