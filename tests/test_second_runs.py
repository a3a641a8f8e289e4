"""Tests that late data, reloads, runs after expiry and streams with a new checkpoint cause no data loss."""

from fleetgauge.functions.times import DAY_MS, HOUR_MS
from fleetgauge.jobs.collector import import_batches, run_collector
from fleetgauge.jobs.logs import load_log_events
from fleetgauge.jobs.metric_store import MetricStore
from fleetgauge.jobs.rollups import (
    backfill_slices,
    expire_metrics,
    roll_up_cluster_hours,
)
from fleetgauge.operators.records import Route
from fleetgauge.queries import NOW_MS
from fleetgauge.queries.metrics_sql import (
    CLUSTER_HOURLY_ROLLUP,
    CLUSTER_ROLLUP_BACKFILL,
)
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.table import Table
from fleetgauge.streaming.latency import expire_calls, stream_call_statistics
from fleetgauge.streaming.records import route_table, stream_routes
from tests.support import (
    assert_matches_sql,
    batch,
    write_inbox_file,
    collect_sorted,
    write_tables,
)
from tests.test_metrics import make_post
from tests.test_streams import make_call, record


def test_incremental_rollup_matches_single_run(spark, data_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    batches = load_table(spark, data_dir, "metric_records")
    for comparison in ("<", ">="):
        MetricStore(spark, output_dir).raw.append(
            batches.where(f"received_ms {comparison} {NOW_MS - HOUR_MS}")
        )
        backfill_slices(spark, output_dir, output_dir)
        store = roll_up_cluster_hours(spark, output_dir, output_dir)
    assert_matches_sql(store.slices.read(), data_dir, CLUSTER_ROLLUP_BACKFILL)
    sql = f"SELECT hour_ms, * EXCLUDE (hour_ms) FROM ({CLUSTER_HOURLY_ROLLUP})"
    assert_matches_sql(store.cluster_hourly.read().drop("slices"), data_dir, sql)
    partitions_before = store.cluster_hourly.partitions()
    assert (
        roll_up_cluster_hours(spark, output_dir, output_dir).cluster_hourly.partitions()
        == partitions_before
    )


def test_rollups_are_preserved_after_source_expiry_and_late_samples_are_reported(
    spark, tmp_path
):
    def load_and_roll_up(name, *rows):
        import_batches(
            spark, write_tables(tmp_path / name, metric_records=rows), output_dir
        )
        backfill_slices(spark, output_dir, output_dir)
        return roll_up_cluster_hours(spark, output_dir, output_dir)

    output_dir = f"{tmp_path}/out"
    load_and_roll_up("first", batch(1, [(0, 4)]), batch(2, [(0, 7)], hostname="h2"))
    expire_metrics(spark, output_dir, now_ms=2 * DAY_MS)
    store = load_and_roll_up(
        "late", batch(2 * DAY_MS, [(1, 1), (HOUR_MS, 9)], hostname="h3")
    )
    assert collect_sorted(
        store.slices.read(), "slice_ms", "metric_sum", "hosts_count"
    ) == [(0, 11, 2), (HOUR_MS, 9, 1)]
    run_collector(
        spark,
        write_tables(
            tmp_path / "posted", collector_posts=[make_post(1, 2 * DAY_MS, {"2": 3})]
        ),
        output_dir,
    )
    late_samples = collect_sorted(
        store.stragglers.read(), "hostname", "ts_ms", "reason"
    )
    assert late_samples == [("h1", 2, "slice_is_final"), ("h3", 1, "slice_is_final")]

    expire_metrics(spark, output_dir, now_ms=40 * DAY_MS)
    load_and_roll_up("later", batch(40 * DAY_MS, [(1, 1000)]))
    assert collect_sorted(store.cluster_hourly.read(), "hour_ms", "metric_avg") == [
        (0, 5.5),
        (HOUR_MS, 9),
    ]


def test_hourly_row_is_deleted_with_its_last_slice_and_backlog_can_be_skipped(
    spark, tmp_path
):
    store_dir = f"{tmp_path}/store"
    output_dir = f"{tmp_path}/hours"
    for post_id, hours in enumerate(([0, 5], [1, 5])):
        replacement = make_post(post_id, 10, {str(hour * HOUR_MS): 1 for hour in hours})
        run_collector(
            spark,
            write_tables(tmp_path / str(post_id), collector_posts=[replacement]),
            store_dir,
        )
        hourly_df = roll_up_cluster_hours(
            spark, store_dir, output_dir
        ).cluster_hourly.read()
        assert collect_sorted(hourly_df, "hour_ms") == [
            (hour * HOUR_MS,) for hour in hours
        ]
    no_backlog_store = roll_up_cluster_hours(
        spark, store_dir, f"{tmp_path}/hurried", skip_backlog=True
    )
    assert collect_sorted(no_backlog_store.cluster_hourly.read(), "hour_ms") == [
        (5 * HOUR_MS,)
    ]


def test_reloading_log_replaces_all_its_lines_and_rejects(spark, tmp_path):
    def load_logs(name, **contents):
        files = [
            {"path": f"/{path}", "log_type": "daemon", "content": content}
            for path, content in contents.items()
        ]
        return load_log_events(
            spark, write_tables(tmp_path / name, log_files=files), f"{tmp_path}/out"
        )

    # The logs, including their truncated lines, are synthetic.
    line_template = b"2024-01-0%d 00:00:00,000 INFO a.B: %b\n"
    old_line = line_template % (1, b"old")
    load_logs(
        "first",
        rotated=old_line * 2,
        cut=old_line[:14],
        emptied=old_line,
        locked=old_line,
    )
    events, rejects = load_logs(
        "second",
        rotated=line_template % (2, b"new"),
        cut=line_template % (1, b"whole"),
        emptied=b"",
        locked=None,
    )
    expected = [("/cut", 1, "whole"), ("/locked", 1, "old"), ("/rotated", 1, "new")]
    assert (
        collect_sorted(events.read(), "path", "line_no", "message") == expected
        and rejects.read().isEmpty()
    )


def test_two_streams_append_to_same_table(spark, tmp_path):
    table = route_table(spark, str(tmp_path), "all")
    for seq in (1, 2):
        inbox = write_inbox_file(
            tmp_path / f"inbox{seq}", "source_records", [record(seq, 0, 1)]
        )
        stream_routes(
            spark,
            inbox,
            f"{tmp_path}/stream{seq}",
            {"all": Route()},
            {"all": table.append},
        )
    assert collect_sorted(table.read(), "seq") == [(1,), (2,)]


def test_call_for_expired_minute_is_routed_to_late_calls(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    inbox = write_inbox_file(
        tmp_path / "inbox", "metric_updates", [make_call(1, 0), make_call(3, 1)]
    )
    stream_call_statistics(spark, inbox, output_dir)
    expire_calls(spark, output_dir, now_ms=2 * DAY_MS)
    write_inbox_file(tmp_path / "inbox", "metric_updates", [make_call(50, 2)])
    assert collect_sorted(
        stream_call_statistics(spark, inbox, output_dir).read(),
        "n_samples",
        "mean_value",
    ) == [(2, 2)]
    assert collect_sorted(Table(spark, f"{output_dir}/late_calls").read(), "seq") == [
        (50,)
    ]
