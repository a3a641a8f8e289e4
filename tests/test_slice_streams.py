"""Tests that the slice streams keep samples packed and off the executor heap."""

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import packed_slices, rollups
from fleetgauge.operators.samples import deduplicate_points, explode_points
from fleetgauge.session import session_settings
from fleetgauge.sources.layouts import ValuePartitioning
from fleetgauge.sources.table import Table
from fleetgauge.streaming.metrics import stream_cluster_hours, stream_cluster_rollup
from fleetgauge.streaming.runner import read_open_state
from tests.support import (
    assert_rows_equal,
    batch,
    write_inbox_file,
    dying_before_commit,
    make_df,
    collect_sorted,
)


def test_hourly_stream_state_does_not_grow_with_sample_count(spark, tmp_path):
    rows = [
        batch(20_000, [(ms, 2) for ms in range(0, 20_000, 1000)], hostname=f"h{n}")
        for n in range(50)
    ]
    inbox = write_inbox_file(tmp_path / "inbox", "metric_records", rows)
    output_dir = f"{tmp_path}/out"
    store = stream_cluster_hours(spark, inbox, output_dir, flush=True)
    assert collect_sorted(store.cluster_hourly.read(), "n_slices", "metric_avg") == [
        (2, 2)
    ]
    assert (
        read_open_state(spark, f"{output_dir}/checkpoints/cluster_hours").count() == 2
    )


@pytest.mark.parametrize("max_batches_in_task", [50, 1000])
def test_packed_batches_produce_same_slices_as_exploded_samples(
    spark, max_batches_in_task
):
    rng = random.Random(4)

    def random_point():
        value = rng.choice(
            [None, float("nan"), float("inf"), *(rng.random() for _ in range(9))]
        )
        return rng.choice(
            [None, (None, 1), *[(rng.randrange(-30, 30) * 2500, value)] * 9]
        )

    def random_batch(seq):
        points = rng.choice([None, [], *[[random_point() for _ in range(12)]] * 6])
        labels = {
            "hostname": rng.choice([None, "", "h"]),
            "instance_id": rng.choice([None, "1"]),
        }
        return batch(rng.randrange(-3, 9) * 10_000, points, **labels) | {"seq": seq}

    batches = make_df(
        spark, "metric_records", map(random_batch, rng.sample(range(400), 400))
    )
    is_on_time = (F.col("received_ms") - F.col("ts_ms")).between(0, 40_000) & F.col(
        "ts_ms"
    ).between(-45_000, 14_999)
    expected = collect_sorted(
        rollups.cluster_rollup(
            rollups.slice_series(
                deduplicate_points(explode_points(batches).where(is_on_time))
            )
        )
    )
    assert len(expected) == 8
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            rollups.on_time_cluster_slices(
                batches, 40_000, -45_000, 14_999, max_batches_in_task
            ),
            expected,
        )


def test_rollup_stream_evicts_finalized_slices_and_recovers_from_crash_before_eviction(
    spark, tmp_path
):
    def run(*rows, flush=False):
        return stream_cluster_rollup(
            spark,
            write_inbox_file(tmp_path / "inbox", "metric_records", rows),
            output_dir,
            flush,
        )

    output_dir = f"{tmp_path}/out"
    run(batch(10, [(0, 10), (1, 20), (2, 99)]))
    with dying_before_commit("held_for_slices", after=3):
        run(batch(20, [(2, 30)]), batch(300_001, [(300_000, 1), (300_001, 3)]))
    store = run(flush=True)
    assert collect_sorted(
        store.slices.read(), "slice_ms", "metric_sum", "hosts_count"
    ) == [(0, 22.5, 1), (300_000, 2, 1)]
    assert collect_sorted(
        Table(spark, f"{output_dir}/held_for_slices").read(), "received_ms"
    ) == [(20,), (300_001,)]
    assert collect_sorted(
        read_open_state(spark, f"{output_dir}/checkpoints/slices"), "key.ts_ms"
    ) == [(300_000,)]


def test_micro_batch_with_many_hosts_uses_few_buffer_rows_and_state_partitions(
    spark, tmp_path
):
    rows = [batch(20_000, [(0, n), (15_000, 1)], hostname=f"h{n}") for n in range(2000)]
    inbox = write_inbox_file(tmp_path / "inbox", "metric_records", rows)
    output_dir = f"{tmp_path}/out"
    with mock.patch.object(
        Table, "upsert", side_effect=AssertionError("searched the stored slices")
    ):
        slices = stream_cluster_rollup(
            spark, inbox, output_dir, flush=True
        ).slices.read()
    aggregates = collect_sorted(
        slices, "slice_ms", "hosts_count", "metric_sum", "metric_min", "metric_max"
    )
    assert aggregates == [
        (0, 2000, sum(range(2000)), 0, 1999),
        (15_000, 2000, 2000, 1, 1),
    ]
    assert Table(spark, f"{output_dir}/held_for_slices").read().count() == 16
    assert len(list((tmp_path / "out/checkpoints/slices/state/0").glob("[0-9]*"))) == 2


def test_repeatedly_resent_series_is_deduplicated_incrementally(spark):
    timestamps = range(299_000, 302_000)
    resent_batches = [
        batch(302_000 + n // 2, [(ms, n) for ms in timestamps]) | {"seq": n}
        for n in range(20)
    ]
    batches = make_df(
        spark, "metric_records", random.Random(5).sample(resent_batches, 20)
    )
    with mock.patch.multiple(packed_slices, _PACKS_AT_ONCE=3, _BYTES_AT_ONCE=1000):
        slices = rollups.on_time_cluster_slices(batches, 40_000, 0, 400_000)
        assert collect_sorted(slices, "slice_ms", "plain_sum", "hosts_count") == [
            (285_000, 19, 1),
            (300_000, 19, 1),
        ]


def test_batches_buffered_in_unpacked_format_are_not_lost(spark, tmp_path):
    initial_rows = [batch(10, [(0, 10), (1, 20)])]
    output_dir = f"{tmp_path}/out"
    stream_cluster_rollup(
        spark,
        write_inbox_file(tmp_path / "inbox", "metric_records", initial_rows),
        output_dir,
    )
    columns = {
        "end_ms": F.lit(None).cast("bigint"),
        "micro_batch": F.lit(0).cast("bigint"),
    }
    buffer_table = Table(
        spark,
        f"{output_dir}/held_for_slices",
        layout=ValuePartitioning({"arrival": "micro_batch"}),
    )
    buffer_table.replace(
        make_df(spark, "metric_records", initial_rows)
        .drop("start_ms")
        .withColumns(columns)
    )
    inbox = write_inbox_file(
        tmp_path / "inbox",
        "metric_records",
        [batch(20, [(2, 30)]), batch(300_001, [(300_000, 1)])],
    )
    assert collect_sorted(
        stream_cluster_rollup(spark, inbox, output_dir).slices.read(),
        "slice_ms",
        "metric_sum",
    ) == [(0, 22.5)]
