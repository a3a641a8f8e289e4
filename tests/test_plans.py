"""Tests that skew-safe plans match their naive equivalents and distribute a hot key across tasks."""

import random
from pathlib import Path
from statistics import median
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetgauge.plans.forest import find_descendants
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.picking import top_n_per_key
from fleetgauge.plans.pushdown import build_period_predicate
from fleetgauge.plans.ranking import (
    compute_exact_median,
    with_descending_rank,
    with_global_position,
)
from fleetgauge.plans.running import (
    Balance,
    NearestNonNull,
    RunningSum,
    explode_range,
    running,
)
from fleetgauge.plans.staging import materialize
from fleetgauge.session import new_scratch_path, scratch_scope, session_settings
from fleetgauge.sources.sorted_files import write_sorted
from tests.support import executed_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with one hot key, some null keys and mostly null values."""
    key = F.when(F.col("id") % 4 > 0, "hot").when(F.col("id") % 8 == 0, "cold")
    return spark.range(4000).select(
        "id", key.alias("key"), F.when(F.hash("id") % 300 == 0, F.col("id")).alias("v")
    )


@pytest.mark.parametrize("by_bucket", [False, True])
def test_running_aggregates_match_window_functions(lopsided, by_bucket):
    aggregates = {
        "total": RunningSum("v"),
        "before": NearestNonNull("v", inclusive=False),
        "after": NearestNonNull("v", backward=True),
    }
    result = running(
        lopsided,
        ["key"],
        ["id"],
        F.floor(F.col("id") / 70) if by_bucket else None,
        **aggregates,
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = lopsided.select(
        "*",
        F.sum("v").over(window),
        F.last("v", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.last("v", True).over(Window.partitionBy("key").orderBy(F.desc("id"))),
    )
    assert collect_sorted(result) == collect_sorted(expected)


def test_running_balance_propagates_resets_across_partitions(lopsided):
    entry = Balance.entry(F.col("id") % 7 - 3, F.col("v").isNotNull())
    balances, expected = {}, []
    for row_id, key, reset in collect_sorted(lopsided):
        balances[key] = row_id % 7 - 3 + (balances.get(key, 0) if reset is None else 0)
        expected.append((row_id, balances[key]))
    assert (
        collect_sorted(
            running(lopsided, ["key"], ["id"], balance=entry), "id", "balance.amount"
        )
        == expected
    )


def test_hot_key_is_distributed_across_tasks(lopsided):
    partition_sizes = (
        running(lopsided, ["key"], ["id"], total=RunningSum("v"))
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_heavily_duplicated_rows_are_split_across_files_and_numbered(spark, tmp_path):
    skewed_df = spark.range(0, 4000, 1, 8).select(
        F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id")).alias("key")
    )
    rows_per_file = (
        write_sorted(skewed_df, ["key"], f"{tmp_path}/sorted")
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(size for _, size in rows_per_file.collect()) < 1200
    numbered = with_global_position(skewed_df, ["key"])
    assert collect_sorted(numbered.rows, "position", "key") == [
        (i, key) for i, (key,) in enumerate(collect_sorted(skewed_df))
    ]


def test_join_with_aggregated_side_allows_aqe_skew_join(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], "left")
        )


def test_top_n_applies_partial_limit_before_shuffle(lopsided):
    plan = executed_plan(top_n_per_key(lopsided, ["key"], ["id"], 3))
    assert "Partial" in plan.split("Exchange")[-1]


def test_descending_rank_matches_builtin_rank(lopsided):
    scores = lopsided.select(
        "id", (F.col("id") % 97).alias("a"), (F.col("id") % 2).alias("b")
    )
    expected = scores.select(
        "id", F.rank().over(Window.orderBy(F.desc("a"), F.desc("b")))
    )
    assert collect_sorted(
        with_descending_rank(scores, {"rank": ["a", "b"]}), "id", "rank"
    ) == collect_sorted(expected)


def test_median_is_exact_for_any_distribution(spark):
    rng = random.Random(5)
    groups = {
        "one": [-2.5],
        "far apart": [-1e300, 1e-300],
        "equal": [3.0] * 50,
        "one band": [1e12 + rng.random() for _ in range(3000)],
        "wide": [rng.gauss(0, 1) * 10.0 ** rng.randint(-9, 9) for _ in range(3001)],
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v double",
    )
    assert dict(compute_exact_median(df, ["key"], "v").collect()) == {
        key: median(values) for key, values in groups.items()
    }


def test_explode_range_emits_every_step_of_long_ranges(spark):
    ranges = spark.createDataFrame(
        [(0, 100_000), (5, 5), (9, 8)], "low bigint, high bigint"
    )
    steps = explode_range(ranges, "step", F.col("low"), F.col("high"), 10)
    assert collect_sorted(steps, "step") == sorted(
        (step,) for step in [*range(0, 100_001, 10), 5]
    )


def test_explode_range_distributes_long_range_across_tasks(spark):
    steps = explode_range(spark.range(1), "step", F.col("id"), F.col("id") + 1_000_000)
    assert (
        max(size for _, size in steps.groupBy(F.spark_partition_id()).count().collect())
        < 700_000
    )


def test_period_predicate_covers_all_periods_and_prunes_widest_gaps(spark):
    starts = [*range(0, 2000, 20), 9000, 9010]
    matched = {
        time
        for (time,) in spark.range(-10, 10_000)
        .where(build_period_predicate("id", starts, 10))
        .collect()
    }
    assert (
        {start + offset for start in starts for offset in range(10)}
        <= matched
        <= {*range(1990), *range(9000, 9020)}
    )


def test_find_descendants_follows_long_chains_and_terminates_on_cycles(spark):
    labeled_cycle = [
        (0, node, (node - 1) % 100, "ring" if node in (0, 60) else None)
        for node in range(100)
    ]
    unlabeled_cycle = [(0, 200, 201, None), (0, 201, 200, None)]
    nodes = spark.createDataFrame(
        labeled_cycle + unlabeled_cycle, "scope int, node int, parent int, label string"
    )
    descendants = find_descendants(nodes, ["scope"], "node", "parent", "label")
    assert collect_sorted(descendants, "node", "depth") == [
        (node, node % 60) for node in range(100)
    ]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_staging_dir(staged_df):
        return Path(staged_df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_staging_dir(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_dir = get_staging_dir(materialize(spark.range(1)))
    assert unscoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "spark://head:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "stage")
