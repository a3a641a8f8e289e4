"""Reports on scheduler queues and cluster capacity."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.queues import (
    Resources,
    application_counts,
    capacity_report,
    cluster_overview,
    dominant_shares,
    request_sizes,
    resource_timeline,
    user_overview,
)
from fleetgauge.sources.inputs import load_table


def _load_events_and_nodes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "queue_events"), load_table(
        spark, data_dir, "cluster_nodes"
    )


def queue_application_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by state and final status for each queue and its ancestors, in total and per user."""
    return application_counts(load_table(spark, data_dir, "queue_events"))


def queue_resource_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending, allocated and reserved resources per minute for each queue, ancestor queue and user."""
    return resource_timeline(
        load_table(spark, data_dir, "queue_events")
    ).withColumnRenamed("period_ms", "minute_ms")


def queue_capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue's hourly memory usage and headroom relative to its configured capacity."""
    return capacity_report(*_load_events_and_nodes(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of applications, containers, memory and nodes."""
    return cluster_overview(*_load_events_and_nodes(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applications, containers and memory per user across all queues."""
    return user_overview(load_table(spark, data_dir, "queue_events"))


def user_dominant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by their dominant resource share of the cluster and by memory usage."""
    return dominant_shares(*_load_events_and_nodes(spark, data_dir))


def queue_dominant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank queues by dominant resource share and by memory usage, rolling child usage up into parent queues."""
    return dominant_shares(*_load_events_and_nodes(spark, data_dir), consumer="queue")


def request_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested and granted resources with containers sized to 1-8 GB (in 1 GB steps) and 1-4 vcores."""
    return request_sizes(
        load_table(spark, data_dir, "queue_events"),
        minimum=Resources(1024, 1),
        maximum=Resources(8192, 4),
        step=Resources(1024, 1),
        node=Resources(8192, 8),
    )
