"""Tests for streaming watermarks, state eviction and failure recovery."""

import json
import os
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from queue import Queue
from statistics import fmean, stdev

import pytest

from fleetgauge.functions.times import HOUR_MS
from fleetgauge.operators.records import Route
from fleetgauge.sources.metric_json import parse_envelopes
from fleetgauge.sources.table import Table
from fleetgauge.streaming.batching import stream_batches
from fleetgauge.streaming.entities import stream_entities
from fleetgauge.streaming.envelopes import received_files
from fleetgauge.streaming.latency import (
    expire_calls,
    roll_up_call_statistics,
    stream_call_statistics,
)
from fleetgauge.streaming.liveness import stream_expiries
from fleetgauge.streaming.metrics import (
    stream_cluster_hours,
    stream_host_hours,
    stream_points,
)
from fleetgauge.streaming.records import (
    route_table,
    stream_latest_values,
    stream_routes,
)
from fleetgauge.streaming.runner import read_open_state
from fleetgauge.streaming.telemetry import run_telemetry
from tests import brute_force
from tests.support import (
    assert_within_rank_errors,
    batch,
    write_inbox_file,
    dying_before_commit,
    collect_sorted,
)
from tests.test_files import write_file_tree


def record(seq, ts_ms, value, context="jvm"):
    dimensions = {
        "hostname": "h",
        "app_id": "a",
        "source": "s",
        "context": context,
        "record_name": "r",
    }
    return {
        "seq": seq,
        "ts_ms": ts_ms,
        **dimensions,
        "tags": [],
        "metrics": [("m", "gauge", "int", value)],
    }


def make_call(seq, ts_ms):
    return {
        "seq": seq,
        "ts_ms": ts_ms,
        "record_name": "r",
        "metric": "m",
        "op": "sample",
        "value": seq,
    }


def test_slices_wait_for_two_minute_watermark_and_update_after_flush(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    rows = [
        batch(10, [(0, 10)]),
        batch(20_000, [(15_000, 1)]),
        batch(135_000, [(135_000, 5)]),
    ]
    inbox = write_inbox_file(tmp_path / "inbox", "metric_records", rows)
    with dying_before_commit("cluster_hourly"):
        stream_cluster_hours(spark, inbox, output_dir)
    store = stream_cluster_hours(spark, inbox, output_dir)
    assert collect_sorted(store.slices.read(), "slice_ms") == [(0,)]
    assert collect_sorted(
        read_open_state(spark, f"{output_dir}/checkpoints/cluster_hours"), "key.ts_ms"
    ) == [(15_000,), (135_000,)]

    stream_cluster_hours(spark, inbox, output_dir, flush=True)
    write_inbox_file(
        tmp_path / "inbox",
        "metric_records",
        [batch(135_000, [(14_999, 99), (15_000, 3)], hostname="h2")],
    )
    stream_cluster_hours(spark, inbox, output_dir, flush=True)
    assert collect_sorted(store.slices.read(), "slice_ms", "metric_sum") == [
        (0, 10),
        (15_000, 4),
        (135_000, 5),
    ]
    assert collect_sorted(store.cluster_hourly.read(), "slices.value") == [
        ([10, 2, 5],)
    ]


def test_closed_host_hours_are_evicted_from_state(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    inbox = write_inbox_file(
        tmp_path / "inbox",
        "metric_records",
        [batch(0, [(0, 1)]), batch(HOUR_MS, [(0, 2)])],
    )
    stream_host_hours(spark, inbox, output_dir)
    write_inbox_file(
        tmp_path / "inbox", "metric_records", [batch(HOUR_MS + 1, [(0, 4)])]
    )
    with dying_before_commit("host_hourly"):
        stream_host_hours(spark, inbox, output_dir)
    hourly_df = stream_host_hours(spark, inbox, output_dir).host_hourly.read()
    assert collect_sorted(hourly_df, "hour_ms", "n_batches", "metric_avg") == [
        (0, 1, 1),
        (HOUR_MS, 2, 3),
    ]
    assert read_open_state(spark, f"{output_dir}/checkpoints/host_hours").count() == 1


def test_pre_epoch_timestamps_are_not_dropped_as_late(spark, tmp_path):
    inbox = write_inbox_file(
        tmp_path / "inbox", "metric_records", [batch(-1, [(-2, 7)])]
    )
    stream_host_hours(spark, inbox, f"{tmp_path}/out")
    store = stream_cluster_hours(spark, inbox, f"{tmp_path}/out", flush=True)
    for table in (store.host_hourly, store.cluster_hourly):
        assert collect_sorted(table.read(), "hour_ms", "metric_avg") == [(-HOUR_MS, 7)]


def test_replayed_post_does_not_duplicate_points_or_rejects(spark, tmp_path):
    body = json.dumps({"metrics": [{"metricname": "m", "metrics": {"1": 1, "2": ""}}]})
    post = {"post_id": 1, "received_ms": 5, "endpoint": "metrics", "body": body}
    inbox = write_inbox_file(tmp_path / "inbox", "collector_posts", [post])
    for table_name in ("metric_rejects", "metric_points"):
        with dying_before_commit(table_name):
            stream_points(spark, inbox, f"{tmp_path}/out")
    store = stream_points(spark, inbox, f"{tmp_path}/out")
    assert (store.points.read().count(), store.rejects.read().count()) == (1, 1)


def test_inactive_member_expires_when_other_members_advance_event_time(spark, tmp_path):
    def process_heartbeats(*heartbeats):
        rows = [
            dict(zip(("seq", "ts_ms", "member_id", "op"), heartbeat))
            for heartbeat in heartbeats
        ]
        return collect_sorted(
            stream_expiries(
                spark,
                write_inbox_file(tmp_path / "inbox", "heartbeats", rows),
                f"{tmp_path}/out",
            ).read()
        )

    assert process_heartbeats((1, 0, "a", "register"), (2, 7, "a", "ping")) == []
    assert (
        process_heartbeats(
            (2, 7, "a", "ping"), (3, 7, "a", "ping"), (4, 300_007, "b", "ping")
        )
        == []
    )
    with dying_before_commit("expiries"):
        process_heartbeats((5, 300_008, "b", "ping"))
    assert process_heartbeats((6, 300_009, "a", "ping")) == [("a", 7, 300_007, 2)]


def test_expiries_are_independent_of_micro_batch_boundaries_with_a_hot_key(
    spark, tmp_path
):
    rng = random.Random(3)
    ops = ["ping"] * 4 + ["register"] * 2 + ["unregister"]
    heartbeats = [
        (rng.randrange(40) * 50_000, f"m{rng.randrange(40)}", rng.choice(ops))
        for _ in range(400)
    ]
    heartbeats += [
        (0, "flood", "register"),
        *[(n * 3 + 1, "flood", "ping") for n in range(51_000)],
    ]
    rows = [
        dict(zip(("seq", "ts_ms", "member_id", "op"), (seq, *heartbeat)))
        for seq, heartbeat in enumerate(sorted(heartbeats))
    ]
    for start, end in pairwise([0, 51_050, 51_090, 51_130, 51_300, len(rows)]):
        expiries = stream_expiries(
            spark,
            write_inbox_file(tmp_path / "inbox", "heartbeats", rows[start:end]),
            f"{tmp_path}/out",
        )
    assert collect_sorted(expiries.read()) == sorted(
        brute_force.heartbeat_expiry_stream(lambda _: rows)
    )


def make_envelope(samples, name="m", **labels):
    return json.dumps({"metrics": [{"metricname": name, **labels, "metrics": samples}]})


def test_envelope_files_are_ingested_exactly_once_across_restart(
    spark, tmp_path, mounted
):
    def write_envelope_files(**bodies):
        write_file_tree(
            tmp_path / "inbox", {name: body.encode() for name, body in bodies.items()}
        )

    # The truncated body is synthetic test data.
    write_envelope_files(
        a=make_envelope({"1": 1, "2": "n/a"}).replace(" ", "\n"),
        b='{"metrics": [',
        _unfinished=make_envelope({"9": 9}),
    )
    with dying_before_commit("received_files"):
        stream_points(spark, f"{mounted}/inbox", f"{tmp_path}/out", source="files")
    write_envelope_files(c=make_envelope({"1": 5, "3": 3}))
    os.utime(tmp_path / "inbox/c", (0, 1))
    store = stream_points(spark, f"{mounted}/inbox", f"{tmp_path}/out", source="files")
    assert collect_sorted(store.points.read(), "ts_ms", "value") == [(1, 1), (3, 3)]
    assert collect_sorted(store.rejects.read(), "post_id", "reason") == [
        (1, "bad_sample_value"),
        (2, "bad_body"),
    ]
    files = collect_sorted(
        received_files(spark, f"{tmp_path}/out").read(), "first_post_id", "path"
    )
    assert files == [
        (post_id, f"{mounted}/inbox/{name}") for post_id, name in enumerate("abc", 1)
    ]


def test_telemetry_buffers_open_minute_and_recovers_from_sender_and_collector_failures(
    spark, tmp_path, mounted
):
    def send_records(*records, flush=False):
        write_inbox_file(tmp_path / "records", "source_records", records)
        return run_telemetry(
            spark, f"{mounted}/hosts", f"{mounted}/records", f"{mounted}/out", flush
        )

    write_inbox_file(tmp_path / "hosts", "host_samples", [])
    with dying_before_commit("held_samples"):
        send_records(
            record(1, 0, 10),
            record(2, 1, 20),
            record(3, 2, float("nan")),
            record(4, 60_000, 7),
        )
    with dying_before_commit("cluster_slices"):
        send_records()
    # The truncated line is synthetic test data.
    lines = [make_envelope({"5": 5}, "jvm.r.m", hostname="other", appid="A"), "", "{"]
    write_file_tree(
        tmp_path / "out/senders/envelopes", {"stranger.json": "\n".join(lines).encode()}
    )
    store = send_records()
    assert collect_sorted(
        store.slices.read(), "slice_ms", "metric_sum", "hosts_count"
    ) == [(0, 20, 2)]

    send_records(record(5, 0, 40), record(6, 60_001, 9), flush=True)
    assert collect_sorted(
        store.slices.read(), "slice_ms", "metric_sum", "hosts_count"
    ) == [(0, 35, 2), (60_000, 8, 1)]
    assert collect_sorted(store.raw.read(), "points.value") == [
        ([10, 20],),
        ([40],),
        ([5],),
        ([7, 9],),
    ]
    assert collect_sorted(store.rejects.read(), "reason") == [("bad_body",)]
    invalid_df = Table(spark, f"{mounted}/out/senders/unusable_readings").read()
    assert collect_sorted(invalid_df, "seq", "reason") == [(3, "not_finite")]


def test_open_buffers_survive_restart_and_produce_valid_envelopes(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    inbox = write_inbox_file(
        tmp_path / "inbox", "source_records", [record(1, 1000, 1), record(2, 59_999, 2)]
    )
    outbox = stream_batches(spark, inbox, output_dir, flush=True)
    assert (
        outbox.closed.read().count(),
        collect_sorted(outbox.flushed.read(), "points.value"),
    ) == (0, [([1, 2],)])

    write_inbox_file(
        tmp_path / "inbox", "source_records", [record(3, 1000, 5), record(4, 60_000, 3)]
    )
    with dying_before_commit("closed_batches"):
        stream_batches(spark, inbox, output_dir)
    stream_batches(spark, inbox, output_dir, flush=True)
    parsed_df = parse_envelopes(outbox.closed.read().select("body"))
    assert collect_sorted(
        parsed_df, "reason", "metric_name", "start_ms", "points.value"
    ) == [(None, "jvm.r.m", 1000, [5, 2, 3])]
    assert outbox.flushed.read().isEmpty()


def test_route_committed_before_failure_is_not_written_twice(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    routes = {"all": Route(), "rpc": Route(context="rpc")}
    tables = {name: route_table(spark, output_dir, name) for name in routes}
    writers = {name: table.append for name, table in tables.items()}
    inbox = write_inbox_file(
        tmp_path / "inbox",
        "source_records",
        [record(1, 0, 1), record(2, 0, 1, context="rpc")],
    )
    with dying_before_commit("rpc"):
        stream_routes(spark, inbox, output_dir, routes, writers)
    stream_routes(spark, inbox, output_dir, routes, writers)
    assert [collect_sorted(table.read(), "seq") for table in tables.values()] == [
        [(1,), (2,)],
        [(2,)],
    ]


def test_polling_stream_picks_up_new_files_while_running(spark, tmp_path):
    received_batches = Queue()
    writers = {
        "all": lambda batch_df, _: received_batches.put(collect_sorted(batch_df, "seq"))
    }
    inbox = write_inbox_file(tmp_path / "inbox", "source_records", [record(1, 0, 1)])
    write_inbox_file(tmp_path / "waiting", "source_records", [record(2, 0, 1)])
    with ThreadPoolExecutor() as pool:
        pool.submit(
            stream_routes,
            spark,
            inbox,
            f"{tmp_path}/out",
            {"all": Route()},
            writers,
            every_seconds=1,
        )
        try:
            assert received_batches.get(timeout=120) == [(1,)]
            (tmp_path / "waiting/0000.parquet").rename(tmp_path / "inbox/0001.parquet")
            assert received_batches.get(timeout=120) == [(2,)]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def test_late_record_does_not_overwrite_newer_value(spark, tmp_path):
    for row in (record(1, 50, 1), record(2, 40, 2)):
        latest_values = stream_latest_values(
            spark,
            write_inbox_file(tmp_path / "inbox", "source_records", [row]),
            f"{tmp_path}/out",
        )
    assert collect_sorted(latest_values.read(), "ts_ms", "value") == [(50, 1)]


def test_late_and_duplicate_calls_are_counted_once(spark, tmp_path):
    inbox = write_inbox_file(
        tmp_path / "inbox",
        "metric_updates",
        [make_call(1, 0), make_call(2, 90 * HOUR_MS)],
    )
    for table_name in ("call_statistics", "calls"):
        with dying_before_commit(table_name):
            stream_call_statistics(spark, inbox, f"{tmp_path}/out")
    write_inbox_file(
        tmp_path / "inbox", "metric_updates", [make_call(1, 0), make_call(3, 1)]
    )
    statistics_df = stream_call_statistics(spark, inbox, f"{tmp_path}/out").read()
    assert collect_sorted(statistics_df, "period_ms", "n_samples", "mean_value") == [
        (0, 2, 2),
        (90 * HOUR_MS, 1, 2),
    ]


def test_merged_summaries_preserve_exact_moments_and_rank_error_bounds(spark, tmp_path):
    rng = random.Random(5)
    output_dir = f"{tmp_path}/out"
    calls = [
        make_call(n, n % 2 * 60_000) | {"value": 10**12 + int(rng.lognormvariate(9, 2))}
        for n in range(150_000)
    ]
    for start in range(0, len(calls), 50_000):
        inbox = write_inbox_file(
            tmp_path / "inbox", "metric_updates", calls[start : start + 60_000]
        )
        minute_rows = (
            stream_call_statistics(spark, inbox, output_dir)
            .read()
            .orderBy("period_ms")
            .collect()
        )
    expire_calls(spark, output_dir, now_ms=100 * HOUR_MS)
    (hour_row,) = (
        roll_up_call_statistics(spark, output_dir, output_dir).read().collect()
    )
    for row, period_calls in zip(
        [*minute_rows, hour_row], [calls[::2], calls[1::2], calls], strict=True
    ):
        values = sorted(call["value"] for call in period_calls)
        assert (row.n_samples, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert (row.mean_value, row.stddev_value) == pytest.approx(
            (fmean(values), stdev(values)), rel=1e-7
        )
        assert_within_rank_errors(row, values)
        assert len(row.sketch) < 8 * 50_000


def test_rejected_put_stays_rejected_on_batch_replay(spark, tmp_path):
    entity = {"inserted_ms": 0, "entity_type": "JOB", "entity_id": "j"}
    puts = [
        entity | {"seq": 1, "other_info": [("lost", "1")]},
        entity | {"seq": 2, "events": [(5, "E", None)]},
    ]
    inbox = write_inbox_file(tmp_path / "inbox", "entity_puts", puts)
    with dying_before_commit("entities"):
        stream_entities(spark, inbox, f"{tmp_path}/out")
    store = stream_entities(spark, inbox, f"{tmp_path}/out")
    assert [df.count() for df in store.read()] == [1, 1, 0, 0]
    assert collect_sorted(store.rejects.read(), "seq", "error_code") == [(1, 1)]
