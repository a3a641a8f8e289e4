"""Tests for table upserts, retention and atomicity of failed writes."""

from pathlib import Path

import pytest

from fleetgauge.functions.times import DAY_MS, HOUR_MS
from fleetgauge.jobs.housekeeping import find_unused_paths
from fleetgauge.sources import key_access
from fleetgauge.sources.filesystem import FileSystemClient
from fleetgauge.sources.key_access import lookup_rows
from fleetgauge.sources.layouts import DatePartitioning, HashPartitioning
from fleetgauge.sources.stream_tables import ChangeLog
from fleetgauge.sources.table import MicroBatchId, Table
from tests.support import dying_before_commit, collect_sorted

SCHEMA = "name string, ts_ms bigint, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        f"{tmp_path}/readings",
        SCHEMA,
        keys=["name", "ts_ms"],
        order=["name"],
        layout=DatePartitioning("ts_ms"),
    )


def test_upsert_replaces_matching_keys_and_preserves_other_partitions(table, rows):
    before = table.upsert(
        rows(("a", 1, 1), (None, 1, 2), ("a", DAY_MS, 3))
    ).partitions()
    after = table.upsert(rows((None, 1, 20), ("b", 2, 4))).partitions()
    assert collect_sorted(table.read()) == [
        (None, 1, 20),
        ("a", 1, 1),
        ("a", DAY_MS, 3),
        ("b", 2, 4),
    ]
    assert after["day=1970-01-02"] == before["day=1970-01-02"]
    assert [Path(directory).name for directory in table.unused_data()] == [
        "day=1970-01-01"
    ]


def test_upsert_of_new_keys_does_not_rewrite_existing_data(table, rows):
    table.upsert(rows(("a", 1, 1))).upsert(rows(("b", 1, 2)))
    assert (table.read().count(), table.unused_data()) == (2, [])


def test_each_write_is_a_plain_parquet_directory(spark, table, rows):
    (write_dir,) = table.append(rows(("a", 1, 1))).partitions()["day=1970-01-01"]
    assert collect_sorted(
        spark.read.parquet(f"{table.path}/{write_dir}"), "name", "ts_ms", "value"
    ) == [("a", 1, 1)]


def test_concurrent_appends_are_both_committed(table, rows):
    pending_write = table._write(rows(("a", 1, 1)))
    table.append(rows(("b", 1, 2)))._publish(
        pending_write, "append", rows().schema, None
    )
    assert collect_sorted(table.read(), "name") == [("a",), ("b",)]


def test_upsert_deletes_stale_keys_without_replacement_rows(table, rows):
    table.upsert(rows(("a", 1, 1), ("a", DAY_MS, 2))).upsert(
        rows(), stale=rows(("a", DAY_MS, 0))
    )
    assert collect_sorted(table.read()) == [("a", 1, 1)]
    assert list(table.partitions()) == ["day=1970-01-01"]


def test_failed_write_leaves_rows_and_metadata_unchanged(table, rows):
    table.upsert(rows(("a", 1, 1)), notes={"done": 1})
    with dying_before_commit("readings"):
        table.upsert(rows(("a", 1, 2)), notes={"done": 2})
    assert (collect_sorted(table.read()), table.notes()) == ([("a", 1, 1)], {"done": 1})


def test_reads_are_snapshot_isolated(table, rows):
    snapshot_df = table.replace(rows(("a", 1, 1))).read()
    table.replace(rows(("b", 1, 1)))
    assert collect_sorted(snapshot_df, "name") == [("a",)]


def test_appends_skip_replayed_batches_and_existing_keys(table, rows):
    table.append(rows(("a", 1, 1)), MicroBatchId("stream", 0)).append(
        rows(("a", 1, 1)), MicroBatchId("stream", 0)
    )
    table.append_unseen(rows(("a", 1, 9), ("b", 1, 2)))
    assert collect_sorted(table.read()) == [("a", 1, 1), ("b", 1, 2)]


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), layout=DatePartitioning("ts_ms"))
    for value in range(3):
        before = table.append(
            rows(("a", 0, value), ("a", value * DAY_MS, -1))
        ).partitions()
    after = table.compact(max_writes=2).partitions()
    assert [len(write_dirs) for write_dirs in after.values()] == [
        1,
        1,
        1,
    ] and table.read().count() == 6
    assert [after[partition] == before[partition] for partition in after] == [
        False,
        True,
        True,
    ]


def test_expiry_rewrites_only_the_cutoff_partition(table, rows):
    timestamps = [-1, DAY_MS + 4, DAY_MS + 5, 2 * DAY_MS]
    before = table.replace(
        rows(*[("a", ts_ms, 0) for ts_ms in timestamps])
    ).partitions()
    after = table.expire(DAY_MS + 5).partitions()
    assert collect_sorted(table.read(), "ts_ms") == [(DAY_MS + 5,), (2 * DAY_MS,)]
    assert (
        "day=1969-12-31" not in after
        and after["day=1970-01-03"] == before["day=1970-01-03"]
    )
    assert table.expire(DAY_MS + 5).partitions() == after
    assert [Path(directory).name for directory in table.unused_data()] == [
        "day=1969-12-31",
        "day=1970-01-02",
    ]


def test_hourly_partitioning_prunes_range_reads_and_handles_extreme_timestamps(
    spark, tmp_path, rows
):
    timestamps = [-(2**62), HOUR_MS - 1, HOUR_MS, 10 * HOUR_MS, 2**62]
    table = Table(spark, str(tmp_path), layout=DatePartitioning("ts_ms", hourly=True))
    table.replace(rows(*[("a", ts_ms, 0) for ts_ms in timestamps]))
    range_df = table.read_span(HOUR_MS, 10 * HOUR_MS)
    assert (
        collect_sorted(range_df, "ts_ms") == [(HOUR_MS,)]
        and len(range_df.inputFiles()) == 1
    )
    assert set(table.partitions()) == set(map(table.layout.partition_at, timestamps))


def test_missing_table_reads_as_empty_only_with_a_schema(spark, table):
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()


def test_rows_written_after_expiry_are_visible_regardless_of_date(table, rows):
    table.append(rows(("old", 1, 1), ("new", 3 * DAY_MS, 2))).expire(2 * DAY_MS).append(
        rows(("late", 2, 3))
    )
    assert collect_sorted(table.read(), "name") == [("late",), ("new",)]
    assert collect_sorted(
        table.clear().append(rows(("next", 1, 1))).read(), "name"
    ) == [("next",)]


def test_change_log_keeps_latest_row_per_key_after_compaction_and_expiry(
    spark, tmp_path, rows
):
    change_log = ChangeLog(
        spark, str(tmp_path), SCHEMA, ["name"], layout=DatePartitioning("ts_ms")
    )
    for value in (5, 9, 7, 3):
        change_log.upsert(
            rows(("a", 1, value), ("b", 9, value), (None, DAY_MS, value))
        ).compact(max_writes=2)
        assert collect_sorted(change_log.read(), "value") == [(value,)] * 3
    change_log.expire(5).upsert(rows(("b", 9, 0)))
    assert collect_sorted(change_log.read()) == [(None, DAY_MS, 3), ("b", 9, 0)]


def test_unused_paths_can_be_deleted_individually_without_data_loss(
    spark, tmp_path, rows
):
    table = Table(
        spark,
        f"{tmp_path}/routes/all",
        keys=["name", "ts_ms"],
        layout=DatePartitioning("ts_ms"),
    )
    table.append(rows(("a", 1, 1), ("b", DAY_MS, 2), ("c", 5 * DAY_MS, 3))).expire(
        DAY_MS
    )
    table.upsert(rows(("b", DAY_MS, 4)))
    with dying_before_commit("all"):
        table.append(rows(("lost", 1, 1)))
    unused_paths = list(find_unused_paths(spark, str(tmp_path)))
    assert [Path(path).name[:10] for path in unused_paths] == [
        "day=1970-0",
        "day=1970-0",
        "0000000002",
        "0000000004",
    ]
    for path in unused_paths:
        FileSystemClient(spark, path).remove_tree(path)
        assert collect_sorted(table.read(), "name", "value") == [("b", 4), ("c", 3)]


def test_lookup_handles_special_characters_and_any_key_count(
    spark, tmp_path, rows, monkeypatch
):
    names = [None, "", "it's", "a\\b`", "é\n", "NULL"]
    table = Table(
        spark,
        str(tmp_path),
        SCHEMA,
        order=["name"],
        layout=HashPartitioning(["name", "ts_ms"], 3),
        lookup="name",
    )
    assert lookup_rows(table, rows(("a", 1, 1)), ["name"]).isEmpty()
    table.replace(
        rows(*[(name, ts_ms, 0) for name in [*names, "other"] for ts_ms in range(3)])
    )
    keys_df = rows(
        *[(name, ts_ms, 0) for name in [*names, "absent"] for ts_ms in range(2)]
    )
    monkeypatch.setattr(key_access, "_LEAST_ROW_BYTES", 0)
    for max_literals, max_listed_keys in ((256, 100), (2, 100), (2, 3)):
        monkeypatch.setattr(key_access, "MAX_LITERALS", max_literals)
        monkeypatch.setattr(key_access, "MAX_LISTED_KEYS", max_listed_keys)
        assert collect_sorted(
            lookup_rows(table, keys_df, ["name", "ts_ms"])
        ) == collect_sorted(keys_df.where("NOT name <=> 'absent'"))
