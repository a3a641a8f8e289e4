"""Reports on keyed datasets: sorted files, lookups and membership filters."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import deduplicate_by_field
from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import DAY_MS
from fleetgauge.operators.bloom import BloomFilters
from fleetgauge.operators.counting_filter import CountingFilter
from fleetgauge.operators.history import merge_lifecycle
from fleetgauge.operators.keyed import (
    asof_join,
    get_key_profile,
    rows_by_position,
    scan_key_range,
    sort_merge,
    split_lookup,
)
from fleetgauge.operators.samples import explode_points
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.picking import last_per_key
from fleetgauge.plans.ranking import with_global_position
from fleetgauge.plans.staging import materialize
from fleetgauge.queries import NOW_MS
from fleetgauge.session import new_scratch_path, run_concurrently
from fleetgauge.sources.guarded_datasets import GuardedDataset
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.sequence_files import read_sequence_files, write_sequence
from fleetgauge.sources.sorted_datasets import SortedDataset
from fleetgauge.sources.sorted_files import number_sorted_scan, write_sorted
from fleetgauge.sources.stored_filters import save_bloom_filters, save_counting_filter
from fleetgauge.sources.table import Table


def sequence_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip logs and heartbeats through compressed SequenceFiles and count each distinct key-value pair."""
    output_dir = new_scratch_path(spark, "sequence")

    def write_and_read(
        dataset_name: str, pairs_df: DataFrame, schema: str
    ) -> DataFrame:
        write_sequence(pairs_df, f"{output_dir}/{dataset_name}", compression="lz4")
        value = F.col("value").cast("binary")
        return read_sequence_files(
            spark, f"{output_dir}/{dataset_name}", schema
        ).select(
            F.lit(dataset_name).alias("dataset"),
            F.col("key").cast("string").alias("key_text"),
            F.md5(value).alias("value_md5"),
            F.length(value).cast("bigint").alias("value_bytes"),
        )

    logs_df = (
        load_table(spark, data_dir, "log_files")
        .select("path", "content")
        .where(F.col("content").isNotNull())
    )
    heartbeats_df = load_table(spark, data_dir, "heartbeats").select(
        "ts_ms", "member_id"
    )
    round_trip_dfs = run_concurrently(
        spark,
        partial(write_and_read, "logs", logs_df, "key string, value binary"),
        partial(write_and_read, "beats", heartbeats_df, "key bigint, value string"),
    )
    all_pairs_df = reduce(DataFrame.union, round_trip_dfs)
    return all_pairs_df.groupBy(*all_pairs_df.columns).agg(
        F.count("*").alias("n_pairs")
    )


def sequence_file_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip tag arrays and point maps through compressed SequenceFiles and explode their entries."""
    output_dir = new_scratch_path(spark, "sequence")

    def write_and_read(
        table_name: str, col_name: str, entries_col: Column
    ) -> DataFrame:
        source_df = load_table(spark, data_dir, table_name, spread=True).dropna(
            subset=col_name
        )
        pairs_df = source_df.select("seq", entries_col.alias("entries"))
        write_sequence(pairs_df, f"{output_dir}/{col_name}", compression="lz4")
        loaded_df = read_sequence_files(
            spark, f"{output_dir}/{col_name}", pairs_df.schema.simpleString()
        )
        return loaded_df.withColumns(
            {"dataset": F.lit(col_name), "n_entries": F.size("entries").cast("bigint")}
        )

    tags_df, points_df = run_concurrently(
        spark,
        partial(write_and_read, "history_events", "tags", F.col("tags")),
        partial(
            write_and_read,
            "metric_records",
            "points",
            F.map_from_entries(deduplicate_by_field("points", "ts_ms")),
        ),
    )
    tags_df = tags_df.select(
        "*", F.posexplode_outer("entries").alias("place", "text_value")
    ).drop("entries")
    points_df = points_df.select(
        "*", F.explode_outer("entries").alias("entry_key", "value")
    ).drop("entries")
    value, finite = F.col("value"), is_finite("value")
    value_cols = {
        "text_value": F.when(~finite, value.cast("string")),
        "number_value": F.when(finite, value),
    }
    entries_df = tags_df.withColumn("entry_key", F.col("place") + 1).unionByName(
        points_df.withColumns(value_cols), True
    )
    return entries_df.select(
        "dataset", "seq", "entry_key", "n_entries", "text_value", "number_value"
    )


def sorted_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort-merge history and queue events by application and return each row's position in the output files."""
    sort_cols = ["application_id", "source", "seq"]
    input_dfs = [
        load_table(spark, data_dir, table_name)
        .where(F.col("application_id").isNotNull())
        .withColumn("source", F.lit(source))
        .select(*sort_cols)
        for source, table_name in (
            ("history", "history_events"),
            ("queue", "queue_events"),
        )
    ]
    return number_sorted_scan(
        sort_merge(input_dfs, sort_cols, new_scratch_path(spark, "merged"))
    ).rows.select("position", *sort_cols)


def sorted_listing_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last day's log listing entries into the sorted older entries and number the result in path order."""
    listing_df = load_table(spark, data_dir, "log_files").select(
        "path", "length", "modified_ms"
    )
    output_dir = new_scratch_path(spark, "listing")
    is_recent = F.col("modified_ms") > NOW_MS - DAY_MS
    base_dataset = SortedDataset.write(
        listing_df.where(~is_recent), ["path"], f"{output_dir}/older"
    )
    merged_dataset = base_dataset.merge(
        listing_df.where(is_recent), f"{output_dir}/merged"
    )
    return number_sorted_scan(merged_dataset.scan()).rows.select(
        "position", *listing_df.columns
    )


def key_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan three path ranges from a copy of the log listing sorted by path."""
    sorted_listing = write_sorted(
        load_table(spark, data_dir, "log_files"),
        ["path"],
        new_scratch_path(spark, "by-path"),
    )
    key_ranges = {
        "head": (None, "/archive/svc_etl"),
        "middle": ("/archive/svc_etl", "/archive/svc_report"),
        "tail": ("/nodes/w", None),
    }
    range_dfs = [
        scan_key_range(sorted_listing, "path", start_key, end_key).withColumn(
            "range_name", F.lit(name)
        )
        for name, (start_key, end_key) in key_ranges.items()
    ]
    return reduce(DataFrame.union, range_dfs).select(
        "range_name", "path", "is_dir", "length", "modified_ms"
    )


def key_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, middle and last history records by ID, plus those at positions [n // 3, n // 2)."""
    sort_cols = ["record_id", "seq"]
    numbered = with_global_position(
        load_table(spark, data_dir, "history_events").select(*sort_cols), sort_cols
    )
    range_df = rows_by_position(
        numbered, numbered.n_rows // 3, numbered.n_rows // 2
    ).withColumn("role", F.lit("range"))
    n_rows = F.lit(numbered.n_rows).cast("bigint").alias("n_rows")
    return (
        get_key_profile(numbered)
        .unionByName(range_df)
        .select("role", "position", *sort_cols, n_rows)
    )


def closest_sample_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each timed call to its host's nearest preceding and following heap readings."""
    updates_df = load_table(spark, data_dir, "metric_updates")
    calls_df = (
        updates_df.where(F.col("op") == "sample")
        .select("seq", "hostname", "ts_ms")
        .distinct()
    )
    heap_df = load_table(spark, data_dir, "metric_records").where(
        F.col("metric_name") == "jvm.JvmMetrics.MemHeapUsedM"
    )
    points_df = explode_points(heap_df.select("hostname", "seq", "points"))
    readings_df = last_per_key(
        points_df, ["hostname", "ts_ms"], ["seq", "point_no"]
    ).select("hostname", "ts_ms", "value")
    reading_cols = [
        F.col(direction)[field].alias(f"{direction}_{suffix}")
        for direction in ("before", "after")
        for field, suffix in (("ts_ms", "ms"), ("value", "value"))
    ]
    return asof_join(calls_df, readings_df, "ts_ms", by=["hostname"]).select(
        *calls_df.columns, *reading_cols
    )


def bulk_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each queue event's application start record, writing matched and unmatched rows to separate tables."""
    starts_df = load_table(spark, data_dir, "history_events").where(
        F.col("phase") == "start"
    )
    applications_df = merge_lifecycle(starts_df, "application").select(
        "application_id", "app_type", "submit_ms"
    )
    probe_df = (
        load_table(spark, data_dir, "queue_events")
        .select("seq", "application_id")
        .distinct()
    )
    output_dir = new_scratch_path(spark, "lookup")
    lookup_result = split_lookup(probe_df, applications_df, "application_id")
    write_tasks = [
        partial(Table(spark, f"{output_dir}/{name}").replace, df)
        for name, df in lookup_result._asdict().items()
    ]
    matched_table, unmatched_table = run_concurrently(spark, *write_tasks)
    return matched_table.read().union(unmatched_table.read())


def _load_logged_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_table(spark, data_dir, "log_files")
        .select("log_type", "container_id")
        .dropna()
    )


def _load_container_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = load_table(spark, data_dir, "history_events").where(
        F.col("level") == "container"
    )
    return records_df.withColumnRenamed("record_id", "container_id")


def bloom_filter_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact membership and the stored Bloom filter's result for each log type and known container."""
    logged_df = _load_logged_containers(spark, data_dir)
    filters = save_bloom_filters(
        BloomFilters.build(logged_df, "log_type", "container_id"),
        new_scratch_path(spark, "filters"),
    )
    probed_df = filters.probe_all(
        _load_container_records(spark, data_dir).select("container_id").distinct(),
        "container_id",
    )
    members_df = logged_df.distinct().withColumn("is_member", F.lit(True))
    joined_df = null_safe_join(
        probed_df.withColumnRenamed("filter_name", "log_type"),
        members_df,
        logged_df.columns,
        "left",
    )
    return joined_df.fillna({"is_member": False}).select(
        "log_type", "container_id", "is_member", "maybe_member"
    )


def bloom_guarded_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join container records to their stderr logs, stored in the same buckets as the Bloom filter on the join key."""
    stderr_logs_df = load_table(spark, data_dir, "log_files").where(
        F.col("log_type") == "stderr"
    )
    output_dir = new_scratch_path(spark, "guarded")
    dataset = GuardedDataset.write(
        stderr_logs_df.select("container_id", "path", "length"),
        "container_id",
        output_dir,
    )
    probe_df = _load_container_records(spark, data_dir).select(
        "seq", "container_id", "phase", "exit_status"
    )
    return dataset.join(probe_df).select(
        "seq", "path", "container_id", "phase", "exit_status", "length"
    )


def _combine_output_log_filters(
    spark: SparkSession, data_dir: str, operations: list[str]
) -> tuple[DataFrame, list[BloomFilters]]:
    """Return exact stdout (``in_a``) and stderr (``in_b``) membership, and a stored combined filter per operation."""
    logged_df = _load_logged_containers(spark, data_dir).where(
        F.col("log_type").isin("stdout", "stderr")
    )
    output_dir = new_scratch_path(spark, "filters")
    capacity = max(1000, logged_df.distinct().count())
    filters = BloomFilters.build(
        logged_df, "log_type", "container_id", capacity=capacity
    )
    stored_filters = save_bloom_filters(filters, f"{output_dir}/by_log_type")

    def combine_and_save(operation: str) -> BloomFilters:
        combined = stored_filters.only("stdout", operation).combine(
            stored_filters.only("stderr", operation), operation
        )
        return save_bloom_filters(combined, f"{output_dir}/{operation}")

    membership_df = logged_df.groupBy("container_id").agg(
        F.bool_or(F.col("log_type") == "stdout").alias("in_a"),
        F.bool_or(F.col("log_type") == "stderr").alias("in_b"),
    )
    return membership_df, run_concurrently(
        spark, *[partial(combine_and_save, operation) for operation in operations]
    )


def bloom_filter_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe the union and intersection of the stdout and stderr Bloom filters for each known container."""
    membership_df, (union_filter, intersection_filter) = _combine_output_log_filters(
        spark, data_dir, ["union", "intersection"]
    )
    containers_df = (
        _load_container_records(spark, data_dir).select("container_id").distinct()
    )
    probe_df = containers_df.join(membership_df, "container_id", "left").fillna(False)
    probe_df = union_filter.probe(probe_df, "container_id", "union", "maybe_either")
    return intersection_filter.probe(
        probe_df, "container_id", "intersection", "maybe_both"
    )


def bloom_filter_xor(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each container with an output log, count its bits that differ between the stdout and stderr filters.

    A container with both logs has its bits set in both filters, so any difference proves that it lacks one.
    """
    membership_df, (xor_filter,) = _combine_output_log_filters(spark, data_dir, ["xor"])
    bit_counts_df = xor_filter.count_set_bits(
        membership_df, "container_id", "xor", "n_differing_bits"
    )
    return bit_counts_df.withColumn("differs", F.col("n_differing_bits") > 0)


def counting_filter_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's exact live container count and the estimate from a stored counting filter."""
    phase = F.col("phase")
    live_counts_df = materialize(
        _load_container_records(spark, data_dir)
        .groupBy("application_id", "container_id")
        .agg(
            F.bool_or(phase == "start").alias("added"),
            F.bool_or(phase == "finish").alias("deleted"),
        )
        .where("added")
        .groupBy("application_id")
        .agg((F.count("*") - F.count_if("deleted")).alias("change"))
    )
    counting_filter = CountingFilter.build(
        live_counts_df, "application_id", capacity=live_counts_df.count()
    )
    stored_filter = save_counting_filter(
        counting_filter, new_scratch_path(spark, "counters")
    )
    return stored_filter.estimate(
        live_counts_df.withColumnRenamed("change", "true_count"), "application_id"
    )
