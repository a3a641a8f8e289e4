"""Jobs that reshape, filter and export stored metric batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.nodes import with_sender_admission
from fleetgauge.operators.samples import (
    series_metadata,
    split_late,
    deduplicate_samples,
)
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.schemas import SERIES_KEYS
from fleetgauge.session import run_concurrently
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.metric_json import build_series_documents
from fleetgauge.sources.layouts import DatePartitioning
from fleetgauge.sources.table import Table


def write_merged_series(
    spark: SparkSession, input_dir: str, output_dir: str
) -> list[Table]:
    """Merge all batches into a series metadata table and a table of deduplicated, time-ordered samples."""
    metadata = series_metadata(load_table(spark, input_dir, "metric_records"))
    samples = deduplicate_samples(
        load_table(spark, input_dir, "metric_records", spread=True)
    )
    return run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/series").replace(metadata),
        lambda: Table(
            spark, f"{output_dir}/series_samples", order=[*SERIES_KEYS, "ts_ms"]
        ).replace(samples),
    )


def write_points_by_timing(
    spark: SparkSession, input_dir: str, output_dir: str
) -> list[Table]:
    """Write the points that arrived within their cycle to one table, and the late or early ones to another."""
    on_time, off_cycle = split_late(
        load_table(spark, input_dir, "metric_records", spread=True)
    )
    date_partitioning = DatePartitioning("received_ms")
    return run_concurrently(
        spark,
        lambda: Table(
            spark, f"{output_dir}/on_time_points", layout=date_partitioning
        ).replace(on_time),
        lambda: Table(
            spark, f"{output_dir}/off_cycle_points", layout=date_partitioning
        ).replace(off_cycle),
    )


def export_series_documents(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Export each batch as one JSON line for an external time-series store. ``output_dir`` must not exist."""
    documents = build_series_documents(
        load_table(spark, input_dir, "metric_records", spread=True)
    )
    documents.select("document").write.text(output_dir)
    return documents


def admit_senders(spark: SparkSession, input_dir: str, output_dir: str) -> Table:
    """Filter batches to hosts that are known, non-decommissioned nodes, and add each host's rack."""
    batches = load_table(spark, input_dir, "metric_records")
    nodes = load_table(spark, input_dir, "cluster_nodes")
    senders = (
        batches.where(F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(F.count("*").alias("n_batches"))
    )
    decommissioned = nodes.where(F.col("state") == "DECOMMISSIONED")
    admission_table = Table(spark, f"{output_dir}/senders").replace(
        with_sender_admission(
            senders,
            nodes,
            include=nodes.select("hostname"),
            exclude=decommissioned.select("ip"),
        )
    )
    admitted_hosts = admission_table.read().where("admitted").select("hostname", "rack")
    Table(
        spark, f"{output_dir}/admitted_batches", layout=DatePartitioning("received_ms")
    ).replace(null_safe_join(batches, admitted_hosts, ["hostname"]))
    return admission_table
