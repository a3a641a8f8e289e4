"""Tests for the metric store: rollup calculations, queries, checkpoints and recovery."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from fleetgauge.jobs.collector import (
    dashboard,
    import_batches,
    ingest_metrics,
    run_collector,
)
from fleetgauge.jobs.metric_store import MetricStore
from fleetgauge.jobs.rollups import (
    CHECKPOINT_KEY,
    expire_metrics,
    roll_up_cycles,
    roll_up_host_hours,
)
from fleetgauge.jobs.series import write_merged_series
from fleetgauge.operators.metric_reads import (
    MetricRequest,
    query_metrics,
    select_metrics,
)
from fleetgauge.operators.rollups import cluster_slices, custom_rollup, host_hourly
from fleetgauge.operators.samples import (
    split_late,
    summarize_batches,
    deduplicate_samples,
)
from fleetgauge.session import session_settings
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.sorted_files import number_sorted_scan
from tests.support import (
    assert_rows_equal,
    batch,
    dying_before_commit,
    executed_plan,
    make_df,
    read_rows,
    collect_sorted,
    write_tables,
)


def make_post(post_id, received_ms, samples, **labels):
    element = {
        "metricname": "m",
        "hostname": "h1",
        "appid": "App",
        "metrics": samples,
        **labels,
    }
    body = json.dumps({"metrics": [element]})
    return {
        "post_id": post_id,
        "received_ms": received_ms,
        "endpoint": "metrics",
        "body": body,
    }


def test_cluster_slices_average_samples_pairwise(spark):
    rows = [
        batch(1, [(0, 10), (5000, 20), (10_000, 30), (15_000, 7)]),
        batch(2, [(1000, 40)], hostname="h2"),
    ]
    slices = cluster_slices(make_df(spark, "metric_records", rows))
    actual = collect_sorted(
        slices,
        "slice_ms",
        "metric_sum",
        "hosts_count",
        "metric_max",
        "metric_min",
        "plain_sum",
    )
    assert actual == [(0, 62.5, 2, 40, 22.5, 60), (15_000, 7, 1, 7, 7, 7)]


def test_pairwise_hourly_mean_starts_from_zero(spark):
    summaries = summarize_batches(
        make_df(spark, "metric_records", [batch(n, [(0, 10 * n)]) for n in (3, 1, 2)])
    )
    assert collect_sorted(host_hourly(summaries, mean="pairwise"), "metric_avg") == [
        (21.25,)
    ]
    assert collect_sorted(host_hourly(summaries), "metric_avg") == [(20,)]


def test_sample_from_previous_cycle_is_late(spark):
    on_time, late = split_late(
        make_df(spark, "metric_records", [batch(125_000, [(110_000, 1), (121_000, 2)])])
    )
    assert (
        collect_sorted(on_time, "points.ts_ms"),
        collect_sorted(late, "points.ts_ms"),
    ) == ([([121_000],)], [([110_000],)])


def test_custom_rollup_accepts_pandas_udf(spark):
    @F.pandas_udf("double")
    def sum_of_squares(values: pd.Series) -> float:
        return (values**2).sum()

    samples = deduplicate_samples(
        make_df(spark, "metric_records", [batch(1, [(0, 1), (9, 2), (10, 3)])])
    )
    rollup = custom_rollup(
        samples, ["hostname"], 10, {"energy": sum_of_squares("value")}
    )
    assert collect_sorted(rollup) == [("h1", 0, 5), ("h1", 10, 9)]


@pytest.mark.parametrize(
    "arguments", [{}, {"hostname": "", "names": []}, {"names": ["m"], "limit": 0}]
)
def test_invalid_requests_are_rejected(arguments):
    with pytest.raises(ValueError):
        MetricRequest(**arguments)


def test_limit_counts_stored_rows_and_small_time_bounds_are_seconds(spark):
    rows = [
        batch(999, [(1, 1)]),
        batch(1000, None),
        batch(1001, [(2, 2), (3, 3)]),
        batch(1002, [(4, 4)]),
    ]
    batches = make_df(spark, "metric_records", rows)
    request = MetricRequest(hostname="", start=1, end=2, limit=2)
    assert collect_sorted(query_metrics(batches, request), "ts_ms", "received_ms") == [
        (2, 1000),
        (3, 1000),
    ]
    assert collect_sorted(
        query_metrics(batches, request, grouped=False), "received_ms"
    ) == [(1000,), (1001,)]


def test_request_filters_are_pushed_down_to_scan(spark, awkward_dir):
    request = MetricRequest(["a", "b"], "h", "App", start=5)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            select_metrics(load_table(spark, awkward_dir, "metric_records"), request)
        )
    for pushed_filter in (
        "In(metric_name",
        "EqualTo(hostname,h)",
        "EqualTo(app_id,app)",
        "OrEqual(received_ms,5000)",
    ):
        assert pushed_filter in plan


def test_ingest_quarantines_with_reasons_and_is_idempotent(spark, tmp_path):
    # The malformed request bodies are synthetic.
    posts = [
        make_post(1, DAY_MS, {"1": "2.5", "soon": 1, "2": "n/a"}),
        make_post(2, DAY_MS, {}, metricname=""),
        make_post(3, DAY_MS, {}) | {"body": '{"metrics": ['},
    ]
    input_dir = write_tables(
        tmp_path / "in",
        collector_posts=posts,
        metric_records=[batch(5, []), batch(DAY_MS, [(9, 9)])],
    )
    old_partition = import_batches(
        spark, input_dir, f"{tmp_path}/out"
    ).raw.partitions()["day=1970-01-01/hour=00"]
    for _ in range(2):
        store = ingest_metrics(spark, input_dir, f"{tmp_path}/out")
        assert collect_sorted(store.raw.read(), "received_ms", "points.value") == [
            (5, []),
            (DAY_MS, [2.5]),
        ]
        reasons = [
            (1, "bad_sample_time"),
            (1, "bad_sample_value"),
            (2, "no_metric_name"),
            (3, "bad_body"),
        ]
        assert collect_sorted(store.rejects.read(), "post_id", "reason") == reasons
    assert store.raw.partitions()["day=1970-01-01/hour=00"] == old_partition


def test_cycle_rollup_resumes_from_last_committed_checkpoint(spark, tmp_path):
    rows = [
        batch(minute * MINUTE_MS, [(minute * MINUTE_MS, minute)])
        for minute in (0, 2, 3, 30)
    ]
    input_dir = write_tables(tmp_path / "in", metric_records=rows)
    output_dir = f"{tmp_path}/out"
    slices = roll_up_cycles(
        spark, input_dir, output_dir, until_ms=3 * MINUTE_MS + 1
    ).slices
    with dying_before_commit("cluster_slices"):
        roll_up_cycles(spark, input_dir, output_dir)
    assert (
        collect_sorted(slices.read(), "metric_sum"),
        slices.notes()[CHECKPOINT_KEY],
    ) == ([(0,)], 2 * MINUTE_MS)

    revised_input_dir = write_tables(
        tmp_path / "later", metric_records=[batch(0, [(0, 99)]), *rows[1:]]
    )
    roll_up_cycles(spark, revised_input_dir, output_dir)
    assert sorted(collect_sorted(slices.read(), "metric_sum")) == [
        (0,),
        (2,),
        (3,),
        (30,),
    ]
    no_backlog_store = roll_up_cycles(
        spark, input_dir, f"{tmp_path}/hurried", skip_backlog=True
    )
    assert collect_sorted(no_backlog_store.slices.read(), "metric_sum") == [(30,)]


def test_host_hourly_rollup_keeps_batch_detail_and_recovers_from_crash(spark, tmp_path):
    rows = [batch(1, [(0, -1), (1, -3)]), batch(2, [(0, -8)]), batch(HOUR_MS, [])]
    input_dir = write_tables(tmp_path / "in", metric_records=rows)
    output_dir = f"{tmp_path}/out"
    with dying_before_commit("host_hourly"):
        roll_up_host_hours(spark, input_dir, output_dir)
    store = roll_up_host_hours(spark, input_dir, output_dir)
    assert collect_sorted(
        store.host_hourly.read(), "n_batches", "metric_avg", "metric_max"
    ) == [(2, -5, -1)]
    assert collect_sorted(
        store.host_detail.read(), "hour_ms", "received_ms", "batch_avg"
    ) == [(0, 1, -2), (0, 2, -8)]


def test_interrupted_incremental_load_matches_full_load(spark, awkward_dir, tmp_path):
    posts = sorted(
        read_rows(awkward_dir, "collector_posts"), key=lambda row: row["post_id"]
    )
    first_dir = write_tables(tmp_path / "first", collector_posts=posts[:130])
    second_dir = write_tables(tmp_path / "second", collector_posts=posts[130:])
    run_collector(spark, first_dir, f"{tmp_path}/pieces")
    with dying_before_commit("cluster_hourly"):
        run_collector(spark, second_dir, f"{tmp_path}/pieces")
    incremental_store = run_collector(spark, second_dir, f"{tmp_path}/pieces")
    full_store = run_collector(spark, awkward_dir, f"{tmp_path}/whole")
    for name in ("slices", "host_hourly", "host_detail", "rejects"):
        assert_rows_equal(
            getattr(incremental_store, name).read(),
            getattr(full_store, name).read().collect(),
        )
    assert_rows_equal(dashboard(incremental_store), dashboard(full_store).collect())


def test_slices_are_deleted_on_batch_replacement_but_not_on_raw_expiry(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    later_ms = 3 * DAY_MS
    posts = [make_post(1, 10, {"0": 1}), make_post(2, later_ms, {str(later_ms): 2})]
    run_collector(
        spark, write_tables(tmp_path / "first", collector_posts=posts), output_dir
    )
    expire_metrics(spark, output_dir, now_ms=later_ms)
    replacement = make_post(3, later_ms, {"1": 50, str(later_ms + HOUR_MS): 3})
    store = run_collector(
        spark,
        write_tables(tmp_path / "second", collector_posts=[replacement]),
        output_dir,
    )
    expected = [(0, 1), (later_ms + HOUR_MS, 3)]
    assert (
        collect_sorted(store.query(MetricRequest(["m"])), "ts_ms", "value") == expected
    )
    assert (
        collect_sorted(store.cluster_hourly.read(), "hour_ms", "metric_avg") == expected
    )
    assert collect_sorted(
        MetricStore(spark, output_dir).query(MetricRequest(["m"], "h1")), "ts_ms"
    ) == [(1,), (later_ms + HOUR_MS,)]


def test_merged_series_are_stored_in_time_order(spark, tmp_path):
    rows = [batch(2, [(5, 1), (1, 2)]), batch(1, [(5, 9), (3, 3)])]
    _, samples = write_merged_series(
        spark, write_tables(tmp_path / "in", metric_records=rows), f"{tmp_path}/out"
    )
    stored_df = number_sorted_scan(samples.read()).rows
    assert collect_sorted(stored_df, "position", "ts_ms", "value") == [
        (0, 1, 2),
        (1, 3, 3),
        (2, 5, 1),
    ]


def test_cluster_query_filters_time_range_before_first_shuffle(spark, tmp_path):
    points = [(14_999, 1), (15_000, 2), (29_999, 4), (30_000, 8)]
    batches = load_table(
        spark,
        write_tables(tmp_path, metric_records=[batch(1, points)]),
        "metric_records",
    )
    result_df = query_metrics(batches, MetricRequest(start=1, end=16))
    pre_shuffle_plan = executed_plan(result_df).split("Exchange")[-1]
    assert ">= 15000" in pre_shuffle_plan and "< 30000" in pre_shuffle_plan
    assert collect_sorted(result_df, "ts_ms", "value") == [(15_000, 3)]
