"""Tests for resource accounting and host load, using inputs with known results."""

from fleetgauge.functions.times import DAY_MS, HOUR_MS
from fleetgauge.jobs.history import account_usage
from fleetgauge.queries.history import application_host_load
from fleetgauge.sources.table import Table
from tests.support import batch, collect_sorted, write_tables
from tests.test_history import application, record


def container(container_no, start_ms, finish_ms=None, **fields):
    start_event = record(
        10 * container_no,
        "container",
        "start",
        f"c{container_no}",
        start_ms=start_ms,
        **fields,
    )
    return [
        start_event,
        record(
            10 * container_no + 1,
            "container",
            "finish",
            f"c{container_no}",
            finish_ms=finish_ms,
        ),
    ]


def test_usage_is_split_at_midnight_and_rerun_is_idempotent(spark, tmp_path):
    history = [
        application(1, "start", "app", queue="q", user_name="ann"),
        *container(1, DAY_MS - 2000, DAY_MS + 500, memory_mb=10, vcores=1),
        *container(2, DAY_MS - 1000, DAY_MS, memory_mb=5),
        *container(3, DAY_MS + 500, memory_mb=7, vcores=2),
        *container(4, 0),
        *container(5, 9, 9),
    ]
    for _ in range(2):
        input_dir = write_tables(tmp_path / "in", history_events=history)
        usage_table = account_usage(
            spark, input_dir, f"{tmp_path}/out", now_ms=DAY_MS + 1500
        )
        assert collect_sorted(usage_table.read()) == [
            (0, "q", "ann", 2, 25, 2, 15),
            (DAY_MS, "q", "ann", 2, 12, 2.5, 10),
        ]
    uncharged_df = Table(spark, f"{tmp_path}/out/uncharged_containers").read()
    assert collect_sorted(uncharged_df, "container_id", "reason") == [
        ("c4", "no_start_time"),
        ("c5", "no_running_time"),
    ]


def test_host_load_counts_sample_once_across_overlapping_containers(spark, tmp_path):
    history = [
        application(1, "finish", "app", finish_ms=3 * HOUR_MS),
        *container(1, 10, HOUR_MS, node_id="h1:1"),
        *container(2, 20, 2_000_000, node_id="h1:2"),
        *container(3, 2 * HOUR_MS, node_id="h2:1"),
    ]
    points = [
        (9, 99),
        (10, 1),
        (25, 2),
        (1_800_000, 6),
        (HOUR_MS, 99),
        (2 * HOUR_MS, 6),
        (3 * HOUR_MS, 99),
    ]
    batches = [
        batch(1, points, app_id="host"),
        batch(2, points, app_id="host", hostname="h2"),
    ]
    input_dir = write_tables(tmp_path, history_events=history, metric_records=batches)
    assert collect_sorted(application_host_load(spark, input_dir)) == [
        ("app", "m", 4, 2, 3.75, 6, 1_800_000, "h1")
    ]
