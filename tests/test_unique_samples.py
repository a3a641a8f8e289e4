"""Tests that samples are deduplicated without buffering all of them in a task."""

import random

import pytest

from fleetgauge.operators.rollups import median_deviation
from fleetgauge.operators.samples import (
    deduplicate_points,
    explode_points,
    deduplicate_samples,
)
from tests.support import batch, executed_plan, make_df, collect_sorted
from tests.test_incremental_cost import measured


@pytest.mark.parametrize("max_points_in_task", [150, 10_000])
def test_deduplicates_overlapping_duplicate_and_malformed_batches(
    spark, many_partitions, max_points_in_task
):
    rng, rows = random.Random(5), []
    for seq in range(600):
        start_ms, values = rng.randrange(-200, 200), [None, float("nan"), *range(20)]
        points = [
            (start_ms + rng.randrange(12), rng.choice(values))
            for _ in range(rng.randrange(6))
        ]
        hostname = rng.choice([None, None, None, *"abcdefghijkl"])
        rows.append(batch(rng.randrange(9), points, hostname=hostname) | {"seq": seq})
    rows += [
        *rows[:30],
        batch(20, None),
        batch(21, [None, (None, 1), (7, 2)]),
        batch(None, [(900, 3)]),
    ]
    batches_df = make_df(spark, "metric_records", rows)
    assert collect_sorted(
        deduplicate_samples(batches_df, max_points_in_task)
    ) == collect_sorted(deduplicate_points(explode_points(batches_df)))


def test_batches_without_duplicates_are_shuffled_unexploded(spark, tmp_path):
    rows = [
        batch(n, [(n * 60 + offset, n) for offset in range(60)], hostname=f"h{n % 5}")
        for n in range(500)
    ]
    batches_df = make_df(spark, "metric_records", rows)
    n_batches = len(batches_df.distinct().collect())
    with measured(spark, tmp_path) as cost:
        assert len(deduplicate_samples(batches_df).collect()) == 60 * n_batches
    assert cost.shuffled < 3 * n_batches


def test_median_deviation_sorts_once_and_buffers_one_group_at_a_time(spark):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 9.0),
        ("a", None),
        (None, 1.0),
        (None, 4.0),
        ("b", None),
    ]
    deviations_df = median_deviation(
        spark.createDataFrame(rows, "name string, value double"), ["name"]
    )
    plan = executed_plan(deviations_df)
    assert collect_sorted(deviations_df) == [(None, 1.5), ("a", 1.0), ("b", None)]
    assert plan.count("Sort [") == 1 and "ObjectHashAggregate" not in plan


def test_median_deviation_partition_count_scales_with_row_count(spark):
    n_partitions = spark.sparkContext.defaultParallelism + 1
    samples_df = spark.range(n_partitions * 200_000).selectExpr(
        "id % 1000 AS name", "1d AS value"
    )
    assert median_deviation(samples_df, ["name"]).rdd.getNumPartitions() == n_partitions
