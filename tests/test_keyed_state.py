"""Tests that stateful timers and buffers give complete results and that hot keys are pre-aggregated."""

import random
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.streaming.batching import stream_batches
from fleetgauge.streaming.buffers import (
    SeriesBuffer,
    split_into_segments,
    summarize_segment,
)
from fleetgauge.streaming.liveness import stream_expiries, build_heartbeat_runs
from fleetgauge.streaming.runner import read_open_state
from tests import brute_force
from tests.support import (
    arrow_table,
    assert_rows_equal,
    write_inbox_file,
    dying_before_commit,
    collect_sorted,
)
from tests.test_streams import record

TIMES = st.lists(st.integers(-10, 25), max_size=30)


@given(TIMES, TIMES.filter(len), st.integers(0, 20))
def test_applying_segment_summary_matches_adding_each_sample(
    earlier_times, segment, span_ms
):
    sample_buffer = SeriesBuffer(span_ms)
    values = [str(index) for index in range(len(segment))]
    list(sample_buffer.fill(earlier_times, ["earlier"] * len(earlier_times)))
    summary_buffer = SeriesBuffer(span_ms, *sample_buffer.contents())
    assert summary_buffer.leap(summarize_segment(segment, values, span_ms)) == len(
        list(sample_buffer.fill(segment, values))
    )
    assert summary_buffer.contents() == sample_buffer.contents()


def test_hot_series_batches_match_reference_across_restarts(spark, tmp_path):
    rng = random.Random(4)
    output_dir = f"{tmp_path}/out"
    rows = [
        record(seq, (seq // 4 + rng.randrange(-20, 5)) * 1000, seq)
        | {"hostname": f"h{seq % 2 and seq % 61}"}
        for seq in range(3000)
    ]
    for start, end in pairwise([0, 1300, 3000]):
        inbox = write_inbox_file(
            tmp_path / "inbox",
            "source_records",
            rng.sample(rows[start:end], end - start),
        )
        if start:
            with dying_before_commit("closed_batches"):
                stream_batches(spark, inbox, output_dir, short_piece=40)
        outbox = stream_batches(
            spark, inbox, output_dir, flush=bool(start), short_piece=40
        )
    batches = outbox.closed.read().unionByName(outbox.flushed.read())
    total = F.aggregate("points.value", F.lit(0.0), lambda acc, value: acc + value)
    summary_cols = [
        "batch_no",
        "start_ms",
        F.array_max("points.ts_ms"),
        F.size("points"),
        total,
        "closed",
    ]
    expected = brute_force.record_batching_stream(
        lambda name: arrow_table(name, rows).to_pylist()
    )
    assert_rows_equal(
        batches.select("metric_name", "hostname", "app_id", *summary_cols), expected
    )


def test_buffers_preserve_special_floats_and_nulls(spark, tmp_path):
    values = [None, float("nan"), float("-inf"), -0.0, 5e-324, 0.1 + 0.2]
    rows = [
        record(seq, seq - 3, value) | {"hostname": None}
        for seq, value in enumerate(values)
    ]
    rows += [
        row | {"seq": row["seq"] + 10, "ts_ms": row["ts_ms"] + 59_000} for row in rows
    ]
    outbox = stream_batches(
        spark,
        write_inbox_file(tmp_path / "inbox", "source_records", rows),
        f"{tmp_path}/out",
        flush=True,
    )
    assert repr(
        collect_sorted(outbox.closed.read(), "hostname", "points.value")
    ) == repr([(None, [*values, None])])
    assert repr(
        collect_sorted(outbox.flushed.read(), "hostname", "points.value")
    ) == repr([(None, values[1:])])


def test_record_metrics_share_state_row_but_are_batched_independently(spark, tmp_path):
    def make_snapshot(seq, ts_ms, *names, **labels):
        metrics = [(name, "gauge", "int", seq) for name in names]
        return record(seq, ts_ms, 0) | {"hostname": None, "metrics": metrics} | labels

    output_dir = f"{tmp_path}/out"
    first_records = [
        make_snapshot(1, 0, "a", "b", "c", "x.y"),
        make_snapshot(2, 59_000, "a"),
        make_snapshot(3, 59_001),
    ]
    stream_batches(
        spark,
        write_inbox_file(tmp_path / "inbox", "source_records", first_records),
        output_dir,
    )
    later_records = [
        make_snapshot(4, 60_000, "a", "b"),
        *[make_snapshot(5, 60_000, "y", record_name="r.x")] * 2,
    ]
    outbox = stream_batches(
        spark,
        write_inbox_file(tmp_path / "inbox", "source_records", later_records),
        output_dir,
        flush=True,
    )
    closed, flushed = (
        collect_sorted(table.read(), "metric_name", "batch_no", "points.value")
        for table in (outbox.closed, outbox.flushed)
    )
    assert closed == [
        ("jvm.r.a", 1, [1, 2]),
        ("jvm.r.b", 1, [1, 4]),
        ("jvm.r.x.y", 1, [1, 5]),
    ]
    assert flushed == [("jvm.r.a", 2, [4]), ("jvm.r.c", 1, [1]), ("jvm.r.x.y", 2, [5])]
    assert read_open_state(spark, f"{output_dir}/checkpoints/batches").count() == 2


def test_hot_series_sends_only_segment_summaries_to_state(spark):
    key_exprs = [
        "'m' AS metric_name",
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS hostname",
        "'a' AS app_id",
    ]
    points = spark.range(300_000).selectExpr(
        *key_exprs, "id AS seq", "1 AS position", "id * 500 AS ts_ms", "1d AS value"
    )
    by_lane = (
        split_into_segments(points, 59_000).where("hostname = 'hot'").groupBy("lane")
    )
    state_lane, *passthrough_lanes = collect_sorted(
        by_lane.agg(F.sum(F.size("times") + F.coalesce(F.size("peaks"), F.lit(0))))
    )
    assert (
        state_lane[1] < 3000
        and len(passthrough_lanes) >= 2
        and max(n_samples for _, n_samples in passthrough_lanes) < 60_000
    )


def test_high_volume_pings_registrations_and_duplicates_collapse_into_few_runs(spark):
    heartbeats = spark.range(300_000, numPartitions=12).selectExpr(
        "array('pings', 'registrations', 'copies')[int(id % 3)] AS member_id",
        "if(id % 3 = 2, 5, id) AS seq",
        "if(id % 3 = 0, id, 7) AS ts_ms",
        "if(id % 3 = 1, 'register', 'ping') AS op",
    )
    runs_per_member = collect_sorted(
        build_heartbeat_runs(heartbeats).groupBy("member_id").count(), "count"
    )
    assert len(runs_per_member) == 3
    assert all(
        2 <= count <= max(8, spark.sparkContext.defaultParallelism)
        for (count,) in runs_per_member
    )


def test_pre_epoch_timers_advance_on_any_op_and_keep_only_live_members(spark, tmp_path):
    heartbeats = [
        (1, -900_000, "silent", "register"),
        *[(2, -899_000, "silent", "ping")] * 3,
        (3, -899_000, "left", "register"),
        (4, -898_000, "left", "unregister"),
        (5, -700_000, "silent", "hello"),
        (6, -600_000, "just in time", "register"),
        (7, -600_000, None, "register"),
        (8, -300_000, "stranger", "hello"),
    ]
    rows = [
        dict(zip(("seq", "ts_ms", "member_id", "op"), heartbeat))
        for heartbeat in heartbeats
    ]
    write_inbox_file(tmp_path / "inbox", "heartbeats", rows[::-2])
    expiries = stream_expiries(
        spark,
        write_inbox_file(tmp_path / "inbox", "heartbeats", rows[::2]),
        f"{tmp_path}/out",
    )
    assert collect_sorted(expiries.read()) == [("silent", -899_000, -599_000, 1)]
    live_members = read_open_state(spark, f"{tmp_path}/out/checkpoints/expiries")
    assert collect_sorted(live_members, "key.member_id") == [("just in time",)]
