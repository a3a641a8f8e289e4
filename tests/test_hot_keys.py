"""Tests that skew-handling plans for hot keys return the same rows. Thresholds are set very low to trigger them."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.batching import SERIES_KEY, batch_points
from fleetgauge.operators.counters import replay_changes
from fleetgauge.operators.liveness import expiries, track_members
from fleetgauge.operators.process_trees import build_container_trees
from fleetgauge.operators.records import ALL_TAGS, flatten_records
from fleetgauge.operators.rollups import cluster_slices, custom_rollup, median_deviation
from fleetgauge.operators.samples import deduplicate_samples
from fleetgauge.plans import hot_keys
from fleetgauge.queries import hosts_sql, metrics_sql, statistics_sql
from fleetgauge.sources.inputs import load_table
from tests import brute_force
from tests.support import arrow_table, assert_matches_sql, assert_rows_equal, read_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("max_broadcast_keys", [1, 2])
def test_hot_keys_are_detected_regardless_of_broadcast_limit(
    spark, monkeypatch, max_broadcast_keys
):
    def with_size_flag(is_large):
        return lambda group_df: group_df.withColumn("is_large", F.lit(is_large))

    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    keys = [None, None, "a", "a", "a", "b"]
    df = spark.createDataFrame(zip(keys), "key string")
    result_df = hot_keys.apply_by_group_size(
        df, ["key"], 1, with_size_flag(False), with_size_flag(True)
    )
    assert_rows_equal(result_df, [(key, key != "b") for key in keys])


def test_cluster_slices_with_skewed_series(spark, awkward_dir):
    slices_df = cluster_slices(
        load_table(spark, awkward_dir, "metric_records"), max_batches_in_task=3
    )
    assert_matches_sql(slices_df, awkward_dir, metrics_sql.CLUSTER_ROLLUP_BACKFILL)


def test_median_deviation_with_skewed_groups(spark, awkward_dir):
    samples_df = deduplicate_samples(load_table(spark, awkward_dir, "metric_records"))
    aggregates = {"median_deviation": partial(median_deviation, max_rows_in_task=8)}
    rollup_df = custom_rollup(
        samples_df, ["metric_name", "app_id"], 300_000, aggregates
    )
    sql = f"SELECT * EXCLUDE (n_samples, value_range) FROM ({metrics_sql.CUSTOM_PERIOD_ROLLUP})"
    assert_matches_sql(rollup_df, awkward_dir, sql)


def test_running_values_with_skewed_records(spark, awkward_dir):
    changes_df = replay_changes(
        load_table(spark, awkward_dir, "metric_updates"), max_rows_in_task=100
    )
    columns = [
        "seq",
        "ts_ms",
        "hostname",
        "record_name",
        "tags_text",
        "metric",
        "value_after",
    ]
    assert_matches_sql(
        changes_df.select(*columns), awkward_dir, statistics_sql.RUNNING_VALUES
    )


def test_container_trees_with_skewed_snapshots(spark, awkward_dir):
    samples_df = load_table(spark, awkward_dir, "process_samples")
    trees_df = build_container_trees(
        samples_df, ["ppid", "command"], max_rows_in_task=10
    )
    assert_matches_sql(trees_df, awkward_dir, hosts_sql.PROCESS_TREES)


def test_heartbeat_expiries_with_skewed_members(spark, awkward_dir):
    liveness_df = track_members(
        load_table(spark, awkward_dir, "heartbeats"), max_rows_in_task=30
    )
    assert_rows_equal(
        expiries(liveness_df),
        brute_force.heartbeat_expiry_history(partial(read_rows, awkward_dir)),
    )


@pytest.mark.parametrize("piece_rows", [3, 40])
def test_batching_with_skewed_series_and_out_of_order_timestamps(spark, piece_rows):
    rng = random.Random(piece_rows)

    def make_record(seq):
        jitter_ms = rng.choice([0, 5000, 40_000, 200_000])
        labels = {
            "hostname": str(jitter_ms),
            "app_id": "a",
            "context": "c",
            "record_name": "r",
        }
        ts_ms = (seq * 300 + rng.randint(-jitter_ms, jitter_ms)) // 1000 * 1000
        return {
            "seq": seq,
            "ts_ms": ts_ms,
            **labels,
            "tags": [],
            "metrics": [("m", "gauge", "int", seq)],
        }

    records = arrow_table("source_records", map(make_record, range(1200)))
    batches_df = batch_points(
        flatten_records(spark.createDataFrame(records), ALL_TAGS),
        max_rows_in_task=piece_rows,
    )
    reference_rows = brute_force.record_batching_history(lambda _: records.to_pylist())
    expected = [
        (*leading_fields, n_samples, closed)
        for *leading_fields, _, n_samples, _, closed in reference_rows
    ]
    assert_rows_equal(
        batches_df.select(
            *SERIES_KEY, "batch_no", "start_ms", F.size("points"), "closed"
        ),
        expected,
    )
