"""Reports that flatten, filter, route and export tagged records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import matching_labels, format_key_value, array_sum
from fleetgauge.functions.patterns import NameFilter, TagFilter
from fleetgauge.jobs.exports import export_record_lines, export_typed_feed
from fleetgauge.operators.batching import SERIES_KEY, batch_points
from fleetgauge.operators.records import (
    ALL_TAGS,
    Route,
    derive_records,
    flatten_records,
)
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.inputs import load_table
from fleetgauge.streaming.batching import stream_batches
from fleetgauge.streaming.records import (
    route_table,
    stream_latest_values,
    stream_routes,
)
from fleetgauge.streaming.replay import replay


def record_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten records to one point per metric, including the tags configured for each context in the metric name."""
    tags_by_context = {"jvm": ALL_TAGS, "rpc": ALL_TAGS, "sched": ["User", "Queue"]}
    return flatten_records(
        load_table(spark, data_dir, "source_records"), tags_by_context
    )


def record_tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three tag filters and return one row per record and filter that accepts it."""
    filters = {
        "only": TagFilter(include={"Queue": "root.prod.*", "port": "715?"}),
        "except": TagFilter(exclude={"ProcessName": "Agent|Gate"}, syntax="regex"),
        "both": TagFilter(
            include={"Queue": "*.nightly"}, exclude={"Context": "sched", "port": "7141"}
        ),
    }
    matched_filters = matching_labels(
        {name: tag_filter.accepts("tags") for name, tag_filter in filters.items()}
    )
    records_df = load_table(spark, data_dir, "source_records")
    return records_df.select(
        F.explode(matched_filters).alias("filter_name"),
        "seq",
        "hostname",
        "record_name",
    )


def record_line_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records to the plain-text metrics file and return the line written for each."""
    return export_record_lines(spark, data_dir, new_scratch_path(spark, "lines"))


def record_typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the dense (forward-filled) typed feed, overriding the slope of two metrics."""
    slope_overrides = {
        "jvm.JvmMetrics.GcCount": "both",
        "agent.NodeStats.AvailableGB": "zero",
    }
    return export_typed_feed(
        spark, data_dir, new_scratch_path(spark, "feed"), slope_overrides
    ).read()


def derived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ``LowMemory`` records from host samples with less than 20% free memory and return their metrics."""
    mem_free = F.col("mem_free")
    mem_total = F.col("mem_total")
    records_df = derive_records(
        load_table(spark, data_dir, "host_samples"),
        "LowMemory",
        where=(mem_total > 0) & (mem_free * 5 < mem_total),
        tags={"Hostname": "hostname", "App": "app_instance"},
        counters={"BytesIn": array_sum("nics.bytes_in")},
        gauges={
            "FreeRatio": F.try_divide(mem_free, mem_total),
            "CachedMB": F.col("mem_cached") / 1024**2,
        },
    )
    tags_text = F.concat_ws(
        ",",
        F.transform("tags", lambda tag: format_key_value(tag["name"], tag["value"])),
    )
    metrics_df = records_df.distinct().select(
        "*", tags_text.alias("tags_text"), F.inline("metrics")
    )
    return metrics_df.select(
        "seq",
        F.col("name").alias("metric"),
        "ts_ms",
        "record_name",
        "tags_text",
        "kind",
        "value",
    )


def _summarize_batches(batches_df: DataFrame) -> DataFrame:
    return batches_df.select(
        *SERIES_KEY,
        "batch_no",
        "start_ms",
        F.array_max("points.ts_ms").alias("end_ms"),
        F.array_size("points").cast("bigint").alias("n_samples"),
        array_sum("points.value", "double").alias("value_sum"),
        "closed",
    )


def record_batching_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the batches the sink would emit for the stored records, computed in a single batch job."""
    return _summarize_batches(
        batch_points(
            flatten_records(load_table(spark, data_dir, "source_records"), ALL_TAGS)
        )
    )


def record_batching_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the batches emitted by the streaming sink, with a mid-stream restart and a final flush."""
    output_dir = new_scratch_path(spark, "outbox")
    for chunk in replay(load_table(spark, data_dir, "source_records"), ["seq"]):
        output_tables = stream_batches(
            spark, chunk.inbox, output_dir, flush=chunk.is_last
        )
    return _summarize_batches(
        output_tables.closed.read().unionByName(output_tables.flushed.read())
    )


def record_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records through three routes, with a mid-stream restart, and return each sink's contents."""
    routes = {
        "archive": Route(),
        "gc": Route(context="jvm", metric=NameFilter(include="Gc*")),
        "ops": Route(
            source=NameFilter(exclude="RpcPort715?"),
            record=NameFilter(include="Queue*", exclude="*Stats"),
            tags=TagFilter(exclude={"Queue": "root.lab.*"}),
            metric=NameFilter(include="*AvgTime", exclude="{Queue,Gc}*"),
        ),
    }
    output_dir = new_scratch_path(spark, "routes")
    tables = {name: route_table(spark, output_dir, name) for name in routes}
    for chunk in replay(load_table(spark, data_dir, "source_records"), ["seq"]):
        stream_routes(
            spark,
            chunk.inbox,
            output_dir,
            routes,
            {name: table.append for name, table in tables.items()},
        )
    routed_dfs = [
        table.read().withColumn("route", F.lit(name)) for name, table in tables.items()
    ]
    metric_names = F.col("metrics.name")
    return reduce(DataFrame.unionByName, routed_dfs).select(
        "route",
        "seq",
        F.array_size(metric_names).alias("n_metrics"),
        F.array_join(metric_names, ",").alias("metric_names"),
    )


def latest_values_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records, with a mid-stream restart, and return the latest value of each metric."""
    output_dir = new_scratch_path(spark, "latest")
    for chunk in replay(load_table(spark, data_dir, "source_records"), ["seq"]):
        latest_table = stream_latest_values(spark, chunk.inbox, output_dir)
    return latest_table.read().drop("seq", "position")
