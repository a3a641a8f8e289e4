"""Tests for the history store, application search, queues and process trees, using inputs with known results."""

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs.history import load_history, trim_history
from fleetgauge.operators.applications import (
    ApplicationSearch,
    count_by_state_and_type,
    visible_applications,
)
from fleetgauge.operators.history import attempt_details, merge_lifecycle
from fleetgauge.operators.liveness import find_lost_containers
from fleetgauge.operators.nodes import with_sender_admission
from fleetgauge.operators.processes import (
    MIB,
    find_memory_breaches,
    process_activity,
    tree_memory,
)
from fleetgauge.operators.queues import (
    dominant_shares,
    resource_timeline,
    user_overview,
)
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.table import Table
from tests.support import (
    dying_before_commit,
    executed_plan,
    make_df,
    collect_sorted,
    write_tables,
)


def record(seq, level, phase, record_id, **fields):
    return {
        "seq": seq,
        "level": level,
        "phase": phase,
        "record_id": record_id,
        "application_id": "app",
        **fields,
    }


def application(seq, phase, app_id, **fields):
    return record(seq, "application", phase, app_id, application_id=app_id, **fields)


def test_incremental_load_upserts_rows_after_crash(spark, tmp_path):
    initial_events = [
        record(1, "attempt", "start", "try"),
        record(2, "container", "start", "c1", attempt_id="try", memory_mb=1),
        record(3, "container", "start", "c2", attempt_id="other"),
        record(4, "task", "start", "t"),
    ]
    new_events = [
        record(5, "container", "finish", "c1", exit_status=3),
        record(6, "container", "pause", "c1"),
    ]
    output_dir = f"{tmp_path}/out"
    new_events_dir = write_tables(tmp_path / "second", history_events=new_events)
    load_history(
        spark,
        write_tables(tmp_path / "first", history_events=initial_events),
        output_dir,
    )
    with dying_before_commit("containers"):
        load_history(spark, new_events_dir, output_dir)
    store = load_history(spark, new_events_dir, output_dir)
    assert collect_sorted(
        store.containers_of("try"), "memory_mb", "exit_status", "n_records"
    ) == [(1, 3, 2)]
    assert collect_sorted(store.attempts_of("app"), "attempt_id", "final_status") == [
        ("try", "UNDEFINED")
    ]
    assert collect_sorted(store.rejects.read(), "seq", "reason") == [
        (4, "unknown_level"),
        (6, "unknown_phase"),
    ]
    assert store.levels["container"].read().count() == 2


def test_trim_retains_unfinished_and_latest_finished_applications(spark, tmp_path):
    history = [
        application(1, "finish", "app", finish_ms=5),
        record(2, "container", "start", "c1"),
        application(3, "finish", "new", finish_ms=6),
        application(4, "finish", "undated"),
        application(5, "start", "running"),
    ]
    trim_history(
        spark,
        write_tables(tmp_path / "in", history_events=history),
        f"{tmp_path}/once",
        max_finished=1,
    )
    trim_history(spark, f"{tmp_path}/once", f"{tmp_path}/twice", max_finished=1)
    for subdir, expected_dropped in (("once", [("app",), ("undated",)]), ("twice", [])):
        assert collect_sorted(
            load_table(spark, f"{tmp_path}/{subdir}", "history_events"), "seq"
        ) == [(3,), (5,)]
        assert (
            collect_sorted(
                Table(spark, f"{tmp_path}/{subdir}/dropped_applications").read(),
                "application_id",
            )
            == expected_dropped
        )


def test_merge_lifecycle_supports_column_pruning(spark, awkward_dir):
    containers_df = merge_lifecycle(
        load_table(spark, awkward_dir, "history_events"), "container"
    )
    plan = executed_plan(containers_df.select("node_id"))
    assert (
        "ReadSchema: struct<seq:bigint,level:string,phase:string,record_id:string,node_id:string>"
        in plan
    )


@pytest.mark.parametrize(
    "arguments", [{"limit": 0}, {"started": (2, 1)}, {"finished": (2, 1)}]
)
def test_search_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        ApplicationSearch(**arguments)


@pytest.fixture
def applications(spark):
    rows = [
        application(1, "start", "own", user_name="ann", app_type="SQL"),
        application(2, "start", "shared", view_acl="bob staff"),
        application(3, "start", "closed"),
    ]
    return merge_lifecycle(make_df(spark, "history_events", rows), "application")


@pytest.mark.parametrize(("scope", "count"), [("own", 1), ("viewable", 2), ("all", 3)])
def test_visible_applications_filters_by_scope(applications, scope, count):
    assert (
        visible_applications(
            applications, {"ann": ["staff"]}, admins=[], scope=scope
        ).count()
        == count
    )


def test_counts_are_zero_filled_for_requested_states_and_types(applications):
    counts_df = count_by_state_and_type(applications, ["running"], ["Sql", "batch"])
    assert collect_sorted(counts_df) == [("RUNNING", "batch", 0), ("RUNNING", "sql", 1)]


def test_allocation_reduces_pending_resources_by_allocated_size(spark):
    operations = [("request", 5, 3), ("allocate", 3, 2), ("release", 1, 2)]
    rows = [
        {
            "seq": n,
            "ts_ms": n,
            "queue": "q",
            "op": op,
            "was_pending": True,
            "containers": count,
            "vcores": cores,
        }
        for n, (op, count, cores) in enumerate(operations)
    ]
    timeline_df = resource_timeline(make_df(spark, "queue_events", rows), period_ms=1)
    actual = collect_sorted(
        timeline_df,
        "period_ms",
        "allocated_vcores",
        "pending_vcores",
        "pending_containers",
    )
    assert actual == [(0, 0, 15, 5), (1, 6, 9, 2), (2, 4, 9, 2)]


def test_empty_include_list_admits_all_non_excluded_hosts(spark):
    nodes_df = make_df(
        spark,
        "cluster_nodes",
        [{"node_id": "a:1", "hostname": "a", "ip": "1", "state": "RUNNING"}],
    )
    senders_df = spark.range(1).select(F.explode(F.lit(["a", "b"])).alias("hostname"))
    admission_df = with_sender_admission(
        senders_df, nodes_df, include=senders_df.limit(0), exclude=nodes_df.select("ip")
    )
    assert collect_sorted(admission_df, "hostname", "admitted") == [
        ("a", False),
        ("b", True),
    ]


def test_newly_forked_processes_may_use_up_to_twice_the_memory_limit(spark):
    def make_process(pid, ppid, rss_mib, container_id=None):
        return {
            "pid": pid,
            "ppid": ppid,
            "rss": int(rss_mib * MIB),
            "vmem": 0,
            "container_id": container_id,
        }

    processes = [
        make_process(1, 0, 0.2, "huge"),
        make_process(2, 1, 1.9),
        make_process(3, 0, 0.4, "lasting"),
        make_process(4, 3, 0.7),
    ]
    processes += [make_process(5, 0, 0.5, "modest"), make_process(6, 5, 0.5)]
    rows = [
        row | {"hostname": "h", "snapshot": snapshot}
        for snapshot in (1, 2)
        for row in processes
    ]
    memory_df = tree_memory(make_df(spark, "process_samples", rows))
    limits_df = memory_df.select("container_id", F.lit(1).alias("memory_mb")).distinct()
    assert collect_sorted(
        find_memory_breaches(memory_df, limits_df), "container_id", "snapshot"
    ) == [("huge", 1), ("lasting", 2)]


def test_process_age_counts_consecutive_host_snapshots(spark):
    snapshots_by_pid = {1: [1, 2, 4095, 9000, 9001], 2: [1, 4095, 9000, 9001]}
    rows = [
        {
            "hostname": "h",
            "snapshot": snapshot,
            "pid": pid,
            "ppid": 1,
            "vmem": 10**pid,
            "container_id": "c",
        }
        for pid, snapshots in snapshots_by_pid.items()
        for snapshot in snapshots
    ]
    memory_df = tree_memory(make_df(spark, "process_samples", rows), older_than=2)
    assert collect_sorted(memory_df, "snapshot", "aged_vmem") == [
        (1, 0),
        (2, 0),
        (4095, 10),
        (9000, 10),
        (9001, 110),
    ]


def test_lookup_prunes_cohort_partitions(spark, tmp_path):
    old_app_id = "application_1_0001"
    new_app_id = "application_1_200000"
    mismatched_attempt_id = "appattempt_1_900000_000001"
    history = [
        application(1, "start", old_app_id, queue="q"),
        application(2, "start", new_app_id),
        record(
            3,
            "attempt",
            "start",
            "appattempt_1_200000_000001",
            application_id=new_app_id,
        ),
        record(
            4, "attempt", "finish", mismatched_attempt_id, application_id=old_app_id
        ),
        record(5, "container", "start", "c1", node_id="n"),
        record(6, "container", "finish", "c1", attempt_id="lost"),
    ]
    store = load_history(
        spark, write_tables(tmp_path / "in", history_events=history), f"{tmp_path}/out"
    )
    result_df = store.get("application", old_app_id)
    assert collect_sorted(result_df, "relation", "record_id", "location") == [
        ("child", mismatched_attempt_id, None),
        ("self", old_app_id, "q"),
    ]
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        "cohort=0",
        "cohort=9",
    }
    assert collect_sorted(
        store.get("application", new_app_id, with_children=False), "relation"
    ) == [("self",)]
    assert collect_sorted(store.get("attempt", "lost"), "relation", "location") == [
        ("child", "n"),
        ("missing", None),
    ]


def test_rpc_port_defaults_to_minus_one_only_without_start_event(spark):
    history = [
        record(1, "attempt", "start", "a", host="h"),
        record(2, "attempt", "finish", "b", diagnostics=""),
    ]
    attempts_df = attempt_details(
        merge_lifecycle(make_df(spark, "history_events", history), "attempt")
    )
    assert collect_sorted(attempts_df, "host", "rpc_port", "diagnostics") == [
        (None, -1, ""),
        ("h", None, None),
    ]


def test_allocations_roll_up_to_parent_queues_and_users(spark):
    def make_allocation(seq, queue, memory_mb):
        fields = {"containers": 2, "memory_mb": memory_mb, "was_pending": True}
        return {
            "seq": seq,
            "queue": queue,
            "user_name": "ann",
            "op": "allocate",
            **fields,
        }

    events_df = make_df(
        spark,
        "queue_events",
        [make_allocation(1, "root.a.x", 10), *[make_allocation(2, "root.b", 15)] * 2],
    )
    nodes_df = make_df(
        spark, "cluster_nodes", [{"state": "RUNNING", "memory_mb": 100, "vcores": 1}]
    )
    shares = collect_sorted(
        dominant_shares(events_df, nodes_df, "queue"),
        "queue",
        "dominant_share",
        "share_rank",
    )
    assert shares == [
        ("root", 0.5, 1),
        ("root.a", 0.2, 3),
        ("root.a.x", 0.2, 3),
        ("root.b", 0.3, 2),
    ]
    assert collect_sorted(user_overview(events_df)) == [
        ("ann", 0, 0, 0, 0, 0, 0, 4, 0, -4, 50, 0, -50)
    ]


def test_process_is_tracked_across_snapshot_blocks(spark):
    def make_sample(snapshot, pid):
        return {
            "hostname": "h",
            "snapshot": snapshot,
            "pid": pid,
            "ts_ms": snapshot,
            "cpu_ms": snapshot // 2,
        }

    samples = [
        make_sample(4094, 1),
        make_sample(4094, 2),
        make_sample(4096, 1),
        make_sample(90_000, 1),
        make_sample(90_000, 2),
    ]
    activity_df = process_activity(make_df(spark, "process_samples", samples)).where(
        "cpu_pct > 0"
    )
    assert collect_sorted(activity_df, "snapshot", "pid", "cpu_pct") == [
        (4096, 1, 50),
        (90_000, 1, 50),
    ]


def test_container_is_lost_at_first_heartbeat_expiry_while_running(spark):
    expiries_df = spark.createDataFrame(
        [("n", 10), ("n", 50), ("t", 50), ("u", 20)],
        "member_id string, deadline_ms long",
    )
    applications_df = spark.createDataFrame(
        [("done", "ann", 50)], "application_id string, user_name string, finish_ms long"
    )
    container_rows = [
        ("at_its_start", "n", None, None, 10, 11),
        ("at_its_end", "n", None, None, 5, 10),
        ("never_started", "n", "t", None, 0, None),
        ("tie", "n", "t", None, 11, None),
        ("master_first", "n", "u", "done", 11, 60),
        ("ended_with_its_application", "n", "t", "done", 11, None),
    ]
    id_schema = (
        "container_id string, node_id string, attempt_id string, application_id string"
    )
    containers_df = spark.createDataFrame(
        container_rows, f"{id_schema}, start_ms long, finish_ms long"
    ).selectExpr("*", "1 memory_mb")
    lost_df = find_lost_containers(containers_df, applications_df, expiries_df)
    expected = [
        ("at_its_start", "node", 10, None),
        ("master_first", "attempt", 20, "ann"),
        ("tie", "node", 50, None),
    ]
    assert (
        collect_sorted(lost_df, "container_id", "cause", "deadline_ms", "user_name")
        == expected
    )
