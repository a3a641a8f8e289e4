"""Reports on logs and log directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import size_or_zero
from fleetgauge.functions.times import HOUR_MS, period_start
from fleetgauge.jobs.logs import (
    bundle_logs,
    load_application_summaries,
    load_audit_log,
    load_log_events,
    sweep_logs,
    trace_log_lineage,
)
from fleetgauge.operators.container_logs import fetch_logs
from fleetgauge.operators.history import merge_lifecycle, triage_failures
from fleetgauge.operators.listings import summarize_folders
from fleetgauge.operators.log_parsing import (
    AUDIT_KEYS,
    SUMMARY_KEYS,
    level_counts,
    log_events,
    parse_text_events,
)
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.queries import NOW_MS
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.sorted_files import number_sorted_scan

_LOG_LINE_COLUMNS = ("path", "line_no", "ts_ms")


def log_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daemon and container logs into a table and return each event with its stack trace line count."""
    events_df = load_log_events(
        spark, data_dir, new_scratch_path(spark, "logs")
    ).table.read()
    stack_size = size_or_zero("stack").cast("bigint").alias("n_stack_lines")
    return events_df.select(
        *_LOG_LINE_COLUMNS,
        "level",
        "logger",
        "message",
        "thread",
        "exception_class",
        stack_size
    )


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log events by level, per node and hour."""
    files_df = load_table(spark, data_dir, "log_files", spread=True).select(
        "node_id", "log_type", "content"
    )
    hour = period_start("ts_ms", HOUR_MS).alias("hour_ms")
    return level_counts(log_events(files_df, with_stacks=False), "node_id", hour)


def audit_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the audit logs into a table and return each event's user, operation, origin and result."""
    return (
        load_audit_log(spark, data_dir, new_scratch_path(spark, "logs"))
        .table.read()
        .select(*_LOG_LINE_COLUMNS, *AUDIT_KEYS)
    )


def application_summary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the application summary logs into a table and return its rows."""
    summary_table = load_application_summaries(
        spark, data_dir, new_scratch_path(spark, "logs")
    ).table
    return summary_table.read().select(*_LOG_LINE_COLUMNS, *SUMMARY_KEYS)


def log_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle the logs of master and failed containers and read each back with its position in the bundle."""
    logs_df = number_sorted_scan(
        bundle_logs(spark, data_dir, new_scratch_path(spark, "bundles")).table.read()
    ).rows
    bundle_offsets_df = logs_df.groupBy("bundle").agg(
        F.min("position").alias("opening")
    )
    return null_safe_join(
        logs_df.withColumns(
            {
                "n_bytes": F.length("content").cast("bigint"),
                "content_md5": F.md5("content"),
            }
        ),
        bundle_offsets_df,
        ["bundle"],
    ).select(
        "path",
        "bundle",
        "container_id",
        "log_type",
        (F.col("position") - F.col("opening") + 1).alias("position"),
        "n_bytes",
        "content_md5",
    )


def log_tail_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the tail of every container log and a middle byte range of the ETL user's syslogs."""
    files_df = load_table(spark, data_dir, "log_files")
    tail_df = fetch_logs(files_df).select(F.lit("tail").alias("request"), "*")
    middle_df = fetch_logs(
        files_df, user="svc_etl", log_type="syslog", start=100, end=-200
    )
    excerpts_df = tail_df.union(middle_df.select(F.lit("middle"), "*"))
    return excerpts_df.withColumn("excerpt_hex", F.lower(F.hex("excerpt"))).drop(
        "excerpt"
    )


def container_log_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container log with the IDs parsed from its container ID, enriched from the history records."""
    return trace_log_lineage(spark, data_dir, new_scratch_path(spark, "lineage")).drop(
        "container_id"
    )


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived application directory and whether it is past the seven-day retention period."""
    return sweep_logs(spark, data_dir, new_scratch_path(spark, "sweep"), NOW_MS).read()


def directory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recursive byte, file and directory counts for each directory in the log listing."""
    return summarize_folders(load_table(spark, data_dir, "log_files"))


def failed_application_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed application with its attempts, first failed container and first logged error."""
    history_df = load_table(spark, data_dir, "history_events")
    files_df = load_table(spark, data_dir, "log_files")
    syslogs_df = files_df.where(
        (F.col("log_type") == "syslog") & F.col("container_id").isNotNull()
    )
    events_df = parse_text_events(
        syslogs_df.select("path", "container_id", "content"), with_stacks=False
    )
    errors_df = events_df.where(
        F.col("reason").isNull() & F.col("level").isin("ERROR", "FATAL")
    )
    lifecycle_dfs = [
        merge_lifecycle(history_df, level)
        for level in ("application", "attempt", "container")
    ]
    return triage_failures(*lifecycle_dfs, errors_df)
