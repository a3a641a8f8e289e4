"""Reports on applications, attempts, containers and the nodes they ran on."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR_MS
from fleetgauge.jobs.history import account_usage, load_history, trim_history
from fleetgauge.operators.accounting import container_runs, host_load
from fleetgauge.operators.applications import (
    ApplicationSearch,
    age_histogram,
    count_by_state_and_type,
    with_durations,
    list_applications,
    select_applications,
    visible_applications,
)
from fleetgauge.operators.history import (
    attempt_details,
    master_containers,
    merge_lifecycle,
    with_latest_attempt,
    with_log_url,
)
from fleetgauge.operators.nodes import (
    INACTIVE_STATES,
    applications_by_node,
    with_node_usage,
    select_nodes,
)
from fleetgauge.operators.samples import deduplicate_samples
from fleetgauge.queries import ADMINS, NOW_MS, SEARCH_FROM_MS
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.inputs import load_table


def _load_merged_lifecycle(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    return merge_lifecycle(load_table(spark, data_dir, "history_events"), level)


def history_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history records into the store and return every application, attempt and container."""
    store = load_history(spark, data_dir, new_scratch_path(spark, "history"))
    level_dfs = [
        table.read().withColumns(
            {"level": F.lit(level), "record_id": F.col(f"{level}_id")}
        )
        for level, table in store.levels.items()
    ]
    record_cols = [
        "level",
        "record_id",
        F.col("filed_under")[0].alias("application_id"),
        "has_start",
        "has_finish",
    ]
    outcome_cols = [
        "start_ms",
        "finish_ms",
        "state",
        "final_status",
        "exit_status",
        "diagnostics",
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_dfs
    )
    return combined_df.select(*record_cols, *outcome_cols, "n_records")


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every ID referenced by queue events, heartbeats and logs in the store, with its direct children."""
    store = load_history(spark, data_dir, new_scratch_path(spark, "history"))
    load_input = partial(load_table, spark, data_dir)
    ids_by_level = {
        "application": load_input("queue_events").select("application_id"),
        "attempt": load_input("heartbeats")
        .select("member_id")
        .where(F.col("member_id").startswith("appattempt_")),
        "container": load_input("log_files").select("container_id"),
    }
    return reduce(
        DataFrame.union,
        [store.look_up(level, ids) for level, ids in ids_by_level.items()],
    )


def application_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every application with the host, port and tracking URL of its latest attempt."""
    report = with_latest_attempt(
        _load_merged_lifecycle(spark, data_dir, "application"),
        _load_merged_lifecycle(spark, data_dir, "attempt"),
    )
    application_cols = ["application_id", "app_name", "app_type", "user_name", "queue"]
    outcome_cols = ["start_ms", "finish_ms", "state", "final_status"]
    return report.select(
        *application_cols,
        *outcome_cols,
        "attempt_id",
        "host",
        "rpc_port",
        "tracking_url",
    )


def attempt_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attempt with its host, port, master container, tracking URL and outcome."""
    return attempt_details(_load_merged_lifecycle(spark, data_dir, "attempt"))


def attempt_master_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each attempt to the container that ran its application master."""
    return master_containers(
        _load_merged_lifecycle(spark, data_dir, "attempt"),
        _load_merged_lifecycle(spark, data_dir, "container"),
    )


def container_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every container with its resources, outcome and log URL."""
    containers = _load_merged_lifecycle(spark, data_dir, "container")
    applications = _load_merged_lifecycle(spark, data_dir, "application")
    allocation_cols = [
        "container_id",
        "application_id",
        "attempt_id",
        "node_id",
        "memory_mb",
        "vcores",
        "priority",
    ]
    outcome_cols = ["start_ms", "finish_ms", "exit_status", "state"]
    report = with_log_url(containers, applications, "http://history.grid.example:7188")
    return report.select(*allocation_cols, *outcome_cols, "user_name", "log_url")


def application_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two searches: all tagged batch and SQL applications, and the ETL user's first 100 successful applications."""
    searches = {
        "tagged": ApplicationSearch(
            states=["finished", "running"],
            types=["batch", "sql"],
            tags=["daily", "urgent"],
            started=(SEARCH_FROM_MS, NOW_MS - HOUR_MS),
        ),
        "etl": ApplicationSearch(
            users=["svc_etl"],
            queues=["root.prod.etl.nightly", "root.prod.etl.hourly", "root.lab.adhoc"],
            final_status="SUCCEEDED",
            finished=(SEARCH_FROM_MS, NOW_MS),
            limit=100,
        ),
    }
    applications = _load_merged_lifecycle(spark, data_dir, "application")
    columns = ["state", "app_type", "user_name", "queue", "start_ms", "finish_ms"]
    results = [
        list_applications(applications, search, columns).select(
            F.lit(name).alias("request"), "*"
        )
        for name, search in searches.items()
    ]
    return reduce(DataFrame.unionByName, results)


def application_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications visible to each of three readers, with the reason access is granted."""
    groups_by_reader = {
        "svc_report": ["analysts", "finance"],
        "svc_etl": [],
        "ops_admin": [],
    }
    visible_df = visible_applications(
        _load_merged_lifecycle(spark, data_dir, "application"), groups_by_reader, ADMINS
    )
    return visible_df.select("reader", "application_id", "reason")


def application_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by state and type, including zero counts."""
    return count_by_state_and_type(
        _load_merged_lifecycle(spark, data_dir, "application")
    )


def application_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed time of every finished or running application."""
    return with_durations(
        _load_merged_lifecycle(spark, data_dir, "application"), NOW_MS
    )


def application_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply history retention and return each application's retention decision and record count."""
    decisions = trim_history(spark, data_dir, new_scratch_path(spark, "trimmed"))
    record_counts = (
        load_table(spark, data_dir, "history_events")
        .groupBy("application_id")
        .agg(F.count("*").alias("n_records"))
    )
    return decisions.join(record_counts, "application_id", "left").fillna(
        {"n_records": 0}
    )


def running_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running applications by age bucket for each queue and its ancestors."""
    return age_histogram(_load_merged_lifecycle(spark, data_dir, "application"), NOW_MS)


def node_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return container counts and memory usage for every node that has joined the cluster."""
    nodes = select_nodes(
        load_table(spark, data_dir, "cluster_nodes"),
        ["RUNNING", "UNHEALTHY", *INACTIVE_STATES],
    )
    count_cols = ["n_launched", "n_running", "n_completed", "n_killed", "n_failed"]
    usage = with_node_usage(nodes, _load_merged_lifecycle(spark, data_dir, "container"))
    return usage.select(
        "node_id", "state", "rack", "http_address", *count_cols, "used_mb", "free_mb"
    )


def node_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ETL user's running and finished applications on each node, with their containers."""
    search = ApplicationSearch(users=["svc_etl"], states=["RUNNING", "FINISHED"])
    applications = select_applications(
        _load_merged_lifecycle(spark, data_dir, "application"), search
    )
    placements = applications_by_node(
        _load_merged_lifecycle(spark, data_dir, "container"), applications
    )
    return placements.withColumn("container_ids", F.array_join("container_ids", ","))


def daily_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily MB-seconds, vcore-seconds and peak memory per queue and user."""
    return account_usage(
        spark, data_dir, new_scratch_path(spark, "usage"), NOW_MS
    ).read()


def application_host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate host metrics per application over the periods when its containers ran on each host."""
    runs = container_runs(
        _load_merged_lifecycle(spark, data_dir, "container"),
        _load_merged_lifecycle(spark, data_dir, "application"),
        NOW_MS,
    )
    host_records = load_table(spark, data_dir, "metric_records").where(
        F.col("app_id") == "host"
    )
    return host_load(runs, deduplicate_samples(host_records))
