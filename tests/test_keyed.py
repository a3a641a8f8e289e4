"""Tests for key range scans, as-of joins and membership filters."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetgauge.operators.bloom import BloomFilters
from fleetgauge.operators.counting_filter import CountingFilter
from fleetgauge.operators.keyed import asof_join, scan_key_range
from fleetgauge.session import session_settings
from fleetgauge.sources.guarded_datasets import GuardedDataset
from fleetgauge.sources.sorted_datasets import SortedDataset
from fleetgauge.sources.sorted_files import write_sorted
from fleetgauge.sources.stored_filters import save_bloom_filters, save_counting_filter
from tests.support import executed_plan, collect_sorted


def test_key_range_is_pushed_down_to_sorted_files(spark, tmp_path):
    scan = scan_key_range(
        write_sorted(spark.range(100), ["id"], f"{tmp_path}/sorted"), "id", end=2
    )
    assert "LessThan(id,2)" in executed_plan(scan) and collect_sorted(scan) == [
        (0,),
        (1,),
    ]


def read_rows_in_file_order(folder):
    return [
        tuple(row.values())
        for file in sorted(folder.glob("rows/part-*"))
        for row in _read_data_rows(file)
    ]


def _read_data_rows(file):
    return pq.read_table(file).drop_columns("_range").to_pylist()


def test_merge_recomputes_ranges_to_avoid_oversized_files(spark, tmp_path):
    dataset = SortedDataset.write(spark.range(0), ["id"], f"{tmp_path}/0")
    for step, new_df in enumerate(
        [spark.range(0, 400, 2), spark.range(-5, 405, 10), spark.range(1000, 2000)], 1
    ):
        dataset = dataset.merge(new_df, f"{tmp_path}/{step}", rows_per_file=50)
    expected = sorted(zip([*range(0, 400, 2), *range(-5, 405, 10), *range(1000, 2000)]))
    assert read_rows_in_file_order(tmp_path / "3") == expected
    assert (
        max(len(_read_data_rows(file)) for file in tmp_path.glob("3/rows/part-*"))
        <= 100
    )


def test_write_does_not_overwrite_existing_dataset(spark, tmp_path):
    dataset = SortedDataset.write(spark.range(3), ["id"], str(tmp_path))
    with pytest.raises(AnalysisException):
        SortedDataset.write(spark.range(9), ["id"], str(tmp_path))
    assert dataset.scan().count() == 3


def test_asof_join_finds_nearest_key_in_both_directions(spark):
    entries = spark.range(10, 100, 10).select(F.col("id").cast("string").alias("key"))
    probes = spark.range(1).select(
        F.explode(F.lit(["55", "20", "00", "99", None])).alias("key")
    )
    expected = [
        (None, None, None),
        ("00", None, "10"),
        ("20", "20", "20"),
        ("55", "50", "60"),
        ("99", "90", None),
    ]
    assert (
        collect_sorted(
            asof_join(probes, entries, "key"), "key", "before.key", "after.key"
        )
        == expected
    )


def test_large_bloom_filter_meets_false_positive_rate(spark, tmp_path):
    keys = spark.range(300_000).select(
        F.lit("f").alias("name"), F.concat(F.lit("key"), "id").alias("key"), "id"
    )
    filters = save_bloom_filters(
        BloomFilters.build(keys.where("id < 100000"), "name", "key"),
        f"{tmp_path}/filter",
    )
    positives = dict(
        filters.probe(keys, "key", "f")
        .where("maybe_member")
        .groupBy(F.col("id") < 100_000)
        .count()
        .collect()
    )
    assert positives[True] == 100_000 and positives[False] <= 0.005 * 200_000


@pytest.mark.parametrize("difference", [{"capacity": 5000}, {"n_hashes": 3}])
def test_combine_rejects_filters_with_different_shapes(spark, difference):
    keys = spark.range(3).withColumn("name", F.lit("f"))
    with pytest.raises(ValueError, match="different shapes"):
        BloomFilters.build(keys, "name", "id").combine(
            BloomFilters.build(keys, "name", "id", **difference), "union"
        )


def test_probe_all_covers_every_filter_across_multiple_passes(spark):
    keys = spark.range(5000).withColumn("name", F.col("id").cast("string"))
    results = BloomFilters.build(keys, "name", "id").probe_all(spark.range(2), "id")
    assert results.count() == 10_000
    assert collect_sorted(results.where("maybe_member"), "filter_name", "id") == [
        ("0", 0),
        ("1", 1),
    ]


def test_saved_counting_filter_applies_deletes_to_saturated_counters(spark, tmp_path):
    inserts = spark.createDataFrame(
        [("a", 20), ("b", 1), ("c", 40)], "key string, change bigint"
    )
    saved = save_counting_filter(
        CountingFilter.build(inserts, "key", capacity=100), f"{tmp_path}/counters"
    )
    updated = saved.updated(
        spark.createDataFrame([("a", -18), ("b", -1)], inserts.schema), "key"
    )
    assert collect_sorted(updated.estimate(inserts.select("key"), "key")) == [
        ("a", 2),
        ("b", 0),
        ("c", 15),
    ]


@pytest.fixture(scope="module")
def even_numbers(spark, tmp_path_factory):
    folder = f"{tmp_path_factory.mktemp('guarded')}/it's new"
    GuardedDataset.write(
        spark.range(0, 2000, 2).withColumn("half", F.col("id") / 2), "id", folder
    )
    return GuardedDataset.open(spark, folder)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_guarded_join_shuffles_only_probe_side_once(
    spark, even_numbers, max_blocks, how
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = even_numbers.join(spark.range(1000, 5000), how, max_blocks)
        plan = executed_plan(joined)
    left_join_rows = [
        (n, n / 2 if n < 2000 and n % 2 == 0 else None) for n in range(1000, 5000)
    ]
    assert collect_sorted(joined) == [
        row for row in left_join_rows if how == "left" or row[1]
    ]
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count(
        "Bucketed: true"
    ) >= 1 + (max_blocks == 1)
    assert ("BroadcastExchange" in plan) == (max_blocks > 1)


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_guarded_join_applies_bloom_filter_with_or_without_broadcast(
    spark, even_numbers, max_blocks
):
    # Zeroing one word per block drops about half the keys from the filter, so the row count shows it was applied.
    corrupted = replace(
        even_numbers,
        blocks=even_numbers.blocks.withColumn("word_0", F.lit(0).cast("bigint")),
    )
    assert (
        400
        < corrupted.join(spark.range(2000), max_broadcast_blocks=max_blocks).count()
        < 600
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_guarded_join_matches_plain_join_with_skewed_and_null_keys(
    spark, tmp_path, how
):
    df = spark.range(300).selectExpr(
        "CASE WHEN id < 100 THEN 7 WHEN id < 290 THEN id END AS key", "id AS row"
    )
    probes = spark.range(600).selectExpr(
        "int(CASE WHEN id < 200 THEN 150 WHEN id < 590 THEN id - 200 END) key", "id"
    )
    dataset = GuardedDataset.write(df, "key", f"{tmp_path}/stored", max_rows_in_task=50)
    assert dataset.crowded.count() == 100
    expected = collect_sorted(probes.join(df, "key", how), "id", "row")
    assert (
        collect_sorted(dataset.join(probes, how, max_rows_in_task=50), "id", "row")
        == expected
    )
