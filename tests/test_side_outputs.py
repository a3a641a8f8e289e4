"""Tests for the jobs' quarantined records and other side outputs. The malformed inputs are synthetic."""

import json

from fleetgauge.jobs.entities import screen_puts
from fleetgauge.jobs.exports import emit_host_envelopes
from fleetgauge.jobs.logs import (
    load_application_summaries,
    load_audit_log,
    trace_log_lineage,
)
from fleetgauge.jobs.series import admit_senders
from fleetgauge.operators.log_parsing import SUMMARY_KEYS
from fleetgauge.operators.samples import explode_points
from fleetgauge.sources.envelope_files import read_envelopes, write_envelopes
from fleetgauge.sources.metric_json import parse_envelopes
from fleetgauge.sources.table import Table
from tests.support import batch, collect_sorted, write_tables
from tests.test_entities import put


def test_only_batches_from_admitted_hosts_are_written(spark, tmp_path):
    states = {"h1": "RUNNING", "h2": "DECOMMISSIONED"}
    nodes = [
        {"node_id": f"{host}:1", "hostname": host, "ip": host, "state": state}
        for host, state in states.items()
    ]
    batches = [batch(n, [], hostname=f"h{n}") for n in (1, 2, 3)]
    admit_senders(
        spark,
        write_tables(tmp_path / "in", metric_records=batches, cluster_nodes=nodes),
        f"{tmp_path}/out",
    )
    assert collect_sorted(
        Table(spark, f"{tmp_path}/out/admitted_batches").read(), "hostname"
    ) == [("h1",)]


def test_first_caller_is_stored_as_owner(spark, tmp_path):
    puts = [
        put(1, "job/a", caller="ann"),
        put(2, "job/a", caller="bo"),
        put(3, "job/a"),
    ]
    _, denied = screen_puts(
        spark, write_tables(tmp_path / "in", entity_puts=puts), f"{tmp_path}/out"
    )
    assert collect_sorted(
        Table(spark, f"{tmp_path}/out/entity_owners").read(), "entity_id", "owner"
    ) == [("a", "ann")]
    assert collect_sorted(denied.read(), "seq", "reason") == [
        (2, "not_owner"),
        (3, "no_caller"),
    ]


def test_malformed_container_ids_are_reported(spark, tmp_path):
    files = [
        {"path": "/good", "container_id": "container_1_2_3_4"},
        {"path": "/bad", "container_id": "container_1_x"},
    ]
    trace_log_lineage(
        spark,
        write_tables(tmp_path / "in", log_files=files, history_events=[]),
        f"{tmp_path}/out",
    )
    assert collect_sorted(
        Table(spark, f"{tmp_path}/out/malformed_container_ids").read()
    ) == [("/bad", "container_1_x")]


def test_emits_one_envelope_per_host_and_quarantines_invalid_readings_with_reason(
    spark, tmp_path
):
    reading = {
        "ts_ms": 1,
        "app_instance": "a\t]}",
        "mem_free": 1,
        "mem_total": 2,
        "load_one": "n/a",
    }
    input_dir = write_tables(
        tmp_path / "in",
        host_samples=[reading | {"seq": n, "hostname": f"h{n}"} for n in range(3)],
    )
    assert emit_host_envelopes(spark, input_dir, f"{tmp_path}/out").count() == 6
    lines = [
        line
        for file in tmp_path.glob("out/envelopes/part-*")
        for line in file.read_text().split("\n")
        if line
    ]
    hosts_per_envelope = sorted(
        [element["hostname"] for element in json.loads(line)["metrics"]]
        for line in lines
    )
    assert hosts_per_envelope == [[f"h{n}"] * 2 for n in range(3)]
    invalid_df = Table(spark, f"{tmp_path}/out/unusable_readings").read()
    assert (
        invalid_df.where("metric_name = 'load_one' AND reason IS NOT NULL").count() == 3
    )


def test_hot_host_is_serialized_across_tasks_as_one_json_value(
    spark, tmp_path, many_partitions
):
    points = spark.range(3000).selectExpr(
        """concat('m{"', id % 2, '}') AS metric_name""",
        "if(id < 1000, 'hot', concat('h', id div 50)) AS hostname",
        "'a' AS app_id",
        "string(NULL) AS instance_id",
        "id * 10 - 50 AS ts_ms",
        "id / 8 AS value",
    )
    write_envelopes(
        points, ["hostname"], f"{tmp_path}/out", span_ms=200, file_bytes=2000
    )
    file_contents = [file.read_text() for file in sorted(tmp_path.glob("out/part-*"))]
    assert (
        sum('"hot"' in text or not text.startswith("\n") for text in file_contents) > 1
    )
    assert (
        max(len(fragment) for text in file_contents for fragment in text.split("\t"))
        < 300
    )

    envelopes = [
        json.loads(line)["metrics"] for line in "".join(file_contents).split("\n")[1:]
    ]
    assert [
        len({element["hostname"] for element in elements}) for elements in envelopes
    ] == [1] * 41
    elements = [element for elements in envelopes for element in elements]
    assert len(elements) == 82 and all(
        element["starttime"] == min(map(int, element["metrics"]))
        for element in elements
    )
    written_points = [
        (e["metricname"], e["hostname"], "a", None, int(t), v)
        for e in elements
        for t, v in e["metrics"].items()
    ]
    round_trip_df = explode_points(
        parse_envelopes(read_envelopes(spark, f"{tmp_path}/out"))
    )
    assert (
        sorted(written_points)
        == collect_sorted(points)
        == collect_sorted(round_trip_df, *points.columns)
    )


def test_audit_and_summary_rejects_include_reason(spark, tmp_path):
    line_prefix = "2024-01-01 00:00:00,000 INFO a.B: "
    summary = ",".join(f"{key}=x" for key in SUMMARY_KEYS.values())
    logs = {"audit": "USER=u\tOPERATION=o\tTARGET=t\tRESULT=MAYBE", "summary": summary}
    files = [
        {
            "path": f"/{log_type}",
            "log_type": log_type,
            "content": f"cut\n{line_prefix}nothing\n{line_prefix}{line}".encode(),
        }
        for log_type, line in logs.items()
    ]
    input_dir = write_tables(tmp_path / "in", log_files=files)
    for loader, last_reason in (
        (load_audit_log, "bad_result"),
        (load_application_summaries, "bad_time"),
    ):
        rejects = loader(spark, input_dir, f"{tmp_path}/out").rejects.read()
        assert collect_sorted(rejects, "line_no", "reason") == [
            (1, "no_line_head"),
            (2, "missing_key"),
            (3, last_reason),
        ]
