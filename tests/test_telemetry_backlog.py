"""Tests that telemetry backlog cost scales with input size, regardless of the number of micro-batches."""

import json

from fleetgauge.session import session_settings
from fleetgauge.streaming.envelopes import received_files
from fleetgauge.streaming.telemetry import (
    run_telemetry,
    stream_collector,
    stream_senders,
)
from tests.support import write_inbox_file, dying_before_commit, collect_sorted
from tests.test_files import write_file_tree
from tests.test_incremental_cost import measured
from tests.test_streams import make_envelope, record


def test_envelope_files_are_written_in_event_time_order(
    spark, tmp_path, many_partitions
):
    records = [
        record(n, n // 10 * 60_000, n) | {"hostname": f"h{n % 10}"} for n in range(200)
    ]
    inboxes = write_inbox_file(
        tmp_path / "hosts", "host_samples", []
    ), write_inbox_file(tmp_path / "records", "source_records", records)
    stream_senders(spark, *inboxes, f"{tmp_path}/out")
    files = sorted(
        tmp_path.glob("out/envelopes/*/part-*"),
        key=lambda file: (file.stat().st_mtime_ns, file.name),
    )
    start_times = [
        json.loads(line)["metrics"][0]["starttime"]
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert len(files) > 1
    assert start_times == [row["ts_ms"] for row in records[:190]]


def test_post_ids_follow_line_order_across_file_splits(spark, tmp_path):
    inbox = write_file_tree(
        tmp_path / "inbox",
        {"a": "\n\n".join(make_envelope({"1": n}) for n in range(1, 31)).encode()},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        store = stream_collector(spark, inbox, f"{tmp_path}/out")
    assert collect_sorted(store.raw.read(), "seq", "points.value") == [
        (n, [n]) for n in range(1, 31)
    ]
    assert collect_sorted(
        store.slices.read(), "slice_ms", "metric_sum", "hosts_count"
    ) == [(0, 30, 1)]
    assert collect_sorted(
        received_files(spark, f"{tmp_path}/out").read(), "first_post_id", "last_post_id"
    ) == [(1, 30)]


def test_backlog_processing_avoids_redundant_scans(spark, tmp_path):
    records = [
        record(n, n // 50 * 15_000, n) | {"hostname": f"h{n % 50}"} for n in range(8000)
    ]
    inboxes = write_inbox_file(
        tmp_path / "hosts", "host_samples", []
    ), write_inbox_file(tmp_path / "records", "source_records", records)
    n_records = spark.read.parquet(inboxes[1]).count()
    with session_settings(spark, {"parquet.page.row.count.limit": "100"}):
        with measured(spark, tmp_path) as sender_cost:
            outbox = stream_senders(spark, *inboxes, f"{tmp_path}/senders", flush=True)
        with measured(spark, tmp_path) as collector_cost:
            store = stream_collector(spark, outbox, f"{tmp_path}/out")
    n_envelopes = store.raw.read().count()
    assert collect_sorted(store.slices.read(), "hosts_count") == [(50,)] * 160
    assert sender_cost.read < 3.5 * n_records
    assert collector_cost.read < 7.5 * n_envelopes


def test_late_and_duplicate_samples_are_merged_into_stored_slices_once(spark, tmp_path):
    def write_envelope_file(name, *lines):
        return write_file_tree(tmp_path / "inbox", {name: "\n".join(lines).encode()})

    output_dir = f"{tmp_path}/out"
    inbox = write_envelope_file(
        "a",
        make_envelope({"1": 10, "2": 20, "15000": 1}),
        make_envelope({"1": 4}, hostname="h"),
    )
    stream_collector(spark, inbox, output_dir)
    # The truncated line and the invalid value are synthetic test data.
    inbox = write_envelope_file(
        "b",
        make_envelope({"2": 30, "3": "n/a"}),
        "{",
        make_envelope({"4": 1}, name=""),
        make_envelope({"60000": 7}),
    )
    with dying_before_commit("cluster_slices"):
        stream_collector(spark, inbox, output_dir)
    store = stream_collector(spark, inbox, output_dir)
    slices = collect_sorted(
        store.slices.read(), "slice_ms", "metric_sum", "hosts_count"
    )
    assert slices == [(0, 24, 2), (15_000, 1, 1), (60_000, 7, 1)]
    rejects = collect_sorted(store.rejects.read(), "post_id", "reason")
    assert rejects == [(3, "bad_sample_value"), (4, "bad_body"), (5, "no_metric_name")]


def test_records_without_metrics_or_timestamps_produce_no_output(spark, tmp_path):
    def send_records(*records, flush=False):
        inbox = write_inbox_file(tmp_path / "records", "source_records", records)
        return run_telemetry(spark, hosts_inbox, inbox, f"{tmp_path}/out", flush)

    hosts_inbox = write_inbox_file(tmp_path / "hosts", "host_samples", [])
    send_records(record(1, None, 1))
    send_records(record(2, -1, 2) | {"hostname": None})
    assert send_records(record(3, 120_000, 3) | {"metrics": []}).slices.read().isEmpty()
    assert collect_sorted(
        send_records(flush=True).slices.read(), "slice_ms", "metric_sum"
    ) == [(-15_000, 2)]
