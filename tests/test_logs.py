"""Tests for the log ingestion, bundling and retention jobs."""

import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.pieces import split_chunks
from fleetgauge.jobs.log_service import print_logs, run_log_service
from fleetgauge.jobs.logs import bundle_logs, load_log_events, load_log_tree, sweep_logs
from fleetgauge.operators.container_logs import fetch_logs, select_bundles
from fleetgauge.operators.log_dumps import dump_logs
from fleetgauge.operators.log_parsing import audit_entries, log_events
from fleetgauge.operators.log_segments import parse_chunks
from fleetgauge.queries import NOW_MS
from fleetgauge.session import session_settings
from fleetgauge.sources.inputs import load_table
from tests import brute_force
from tests.support import (
    dying_before_commit,
    executed_plan,
    read_rows,
    collect_sorted,
    write_tables,
)
from tests.test_files import write_file_tree


def log(container, content=b"0123456789", node="w:1"):
    location = {
        "path": f"/{node}/app/{container}/out",
        "node_id": node,
        "container_id": container,
    }
    return {**location, "owner": "ann", "log_type": "out", "content": content}


@pytest.mark.parametrize(
    ("policy", "kept"), [("master", "1"), ("master_and_failed", "12"), ("all", "123")]
)
def test_bundles_follow_policy_and_can_be_fetched(spark, tmp_path, policy, kept):
    files = [
        log("c_01"),
        log("c_02"),
        log("c_03"),
        log("c_01", None, "w:2"),
        log("c_01", node="w:10"),
    ]
    failure = {
        "seq": 1,
        "level": "container",
        "phase": "finish",
        "record_id": "c_02",
        "exit_status": 1,
    }
    data_dir = write_tables(tmp_path / "in", log_files=files, history_events=[failure])
    bundles, unreadable = bundle_logs(spark, data_dir, f"{tmp_path}/out", policy)
    bundle = select_bundles(bundles.read(), "ann", "app", "w:1")
    assert collect_sorted(bundle, "container_id") == [
        (f"c_0{number}",) for number in kept
    ]
    assert collect_sorted(unreadable.read(), "node_id") == [("w:2",)]
    assert collect_sorted(
        fetch_logs(bundle, application="app", container="c_01", start=-3, end=-1),
        "excerpt",
    ) == [(b"78",)]


def test_load_log_events_preserves_stack_traces_and_is_idempotent(spark, tmp_path):
    # Synthetic log with a truncated first line.
    content = b"cut\n2024-01-01 00:00:00,000 ERROR a.B: boom\nfault\n\n\tat here"
    data_dir = write_tables(
        tmp_path / "in",
        log_files=[{"path": "/p", "log_type": "daemon", "content": content}],
    )
    with dying_before_commit("log_events_rejects"):
        load_log_events(spark, data_dir, f"{tmp_path}/out")
    events, rejects = load_log_events(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted(events.read(), "line_no", "stack") == [
        (2, ["fault", "\tat here"])
    ]
    assert collect_sorted(rejects.read()) == [("/p", 1, "no_line_head", "cut")]
    assert list(events.partitions()) == ["day=2024-01-01"]


def test_sweep_removes_expired_directories_from_listing_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    expired = collect_sorted(
        sweep_logs(spark, awkward_dir, f"{tmp_path}/once", NOW_MS)
        .read()
        .where("expired"),
        "path",
    )
    expired_prefixes = tuple(f"{path}/" for (path,) in expired)
    remaining = [
        (file["path"],)
        for file in read_rows(awkward_dir, "log_files")
        if not f"{file['path']}/".startswith(expired_prefixes)
    ]
    assert expired and collect_sorted(
        load_table(spark, f"{tmp_path}/once", "log_files"), "path"
    ) == sorted(remaining)
    assert (
        sweep_logs(spark, f"{tmp_path}/once", f"{tmp_path}/twice", NOW_MS)
        .read()
        .where("expired")
        .isEmpty()
    )


def random_messy_log(seed, n_lines):
    """Generate a synthetic log of events, stack frames, JSON, blank lines and invalid UTF-8 with mixed line endings."""
    rng = random.Random(seed)
    prefix = b"2024-01-01 00:00:00,000 INFO a.B: "
    lines = [
        prefix + "é😀".encode(),
        prefix + b"USER=u\tOPERATION=o\tTARGET=t\tRESULT=SUCCESS",
        b'{"time":1,"level":"X"}',
    ]
    lines += [b"\tat here", b"\tat there " * 12, b"", b"", b"\xf0\x9f", b"\xff x"]
    terminated_lines = [
        line + rng.choice([b"\n", b"\r\n", b"\r"])
        for line in rng.choices(lines, k=n_lines)
    ]
    return (
        b"cut\n\nshort\r"
        + b"".join(terminated_lines)
        + rng.choice([b"", b"no end", prefix])
    )


@pytest.mark.parametrize("parse", [log_events, audit_entries])
def test_chunked_parsing_matches_whole_file_parsing_at_any_chunk_size(
    spark, many_partitions, parse
):
    log_types = ["daemon", "syslog", "daemon", "daemon_json"]
    sizes = [1, 2, 3, 7, 64, 1000, 100_000]
    rows = [
        (f"/{size}/{n}", size, log_type, random_messy_log(n, 60))
        for size in sizes
        for n, log_type in enumerate(log_types)
    ]
    files = spark.createDataFrame(
        rows, "path string, size int, log_type string, content binary"
    ).coalesce(1)
    unsplit_df = files.withColumn("byte_offset", F.lit(0))
    chunks = reduce(
        DataFrame.union,
        [split_chunks(unsplit_df.where(f"size = {size}"), size) for size in sizes],
    )
    expected_df = parse(files)
    columns = ["path", "line_no", *expected_df.drop("path", "line_no").columns]
    assert collect_sorted(parse_chunks(chunks, parse), *columns) == collect_sorted(
        expected_df, *columns
    )


def test_large_log_is_parsed_in_parallel_from_table_or_file(
    spark, tmp_path, mounted, many_partitions
):
    def parse_with_partition_id(segments):
        return log_events(segments).withColumn("task", F.spark_partition_id())

    files = {
        "n/long.log": random_messy_log(1, 3000),
        "n/short.log": random_messy_log(2, 9),
    }
    listing = [
        dict(path=f"/{path}", log_type="daemon", length=len(text), content=text)
        for path, text in files.items()
    ]
    data_dir = write_tables(tmp_path / "in", log_files=listing)
    write_file_tree(tmp_path / "tree", files)
    expected = [
        collect_sorted(table.read())
        for table in load_log_events(spark, data_dir, f"{tmp_path}/whole")
    ]
    assert [
        collect_sorted(table.read())
        for table in load_log_events(spark, data_dir, f"{tmp_path}/cut", 5000)
    ] == expected
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        loaded = load_log_tree(
            spark, f"{mounted}/tree", f"{mounted}/out", "/*/*.log", piece_bytes=5000
        )
    assert [collect_sorted(table.read()) for table in loaded] == expected

    chunks = split_chunks(
        load_table(spark, data_dir, "log_files").withColumn("byte_offset", F.lit(0)),
        5000,
    )
    assert (
        parse_chunks(chunks.where("length > 5000"), parse_with_partition_id)
        .select("task")
        .distinct()
        .count()
        > 2
    )


def test_log_service_dumps_files_of_any_size_and_recovers_from_crash(
    spark, tmp_path, mounted, capfdbinary
):
    logs = [
        log("c_2", random_messy_log(3, 400)),
        log("c_😀", b""),
        log("c_1", node="w:10"),
        log("c_1"),
        log("c_9", None),
    ]
    logs += [
        log("c_1") | {"path": "/w:1/app/c_1/_err", "log_type": "_err"},
        log("c_1") | {"path": "/w/other/c_1/out"},
    ]
    logs = [{"is_dir": False, **file} for file in logs]
    write_file_tree(
        tmp_path / "tree",
        {
            file["path"][1:]: file["content"]
            for file in logs
            if file["content"] is not None
        },
    )
    data_dir = write_tables(
        tmp_path / "in", log_files=[file | {"content": None} for file in logs]
    )
    with dying_before_commit("log_dumps"):
        run_log_service(spark, data_dir, f"{mounted}/tree", f"{mounted}/out")
    archive = run_log_service(
        spark, data_dir, f"{mounted}/tree", f"{mounted}/out", piece_bytes=1000
    )

    expected = brute_force.log_dumps(logs)
    assert {
        (row.owner, row.application): row.content
        for row in archive.dumps.read().collect()
    } == expected
    assert collect_sorted(archive.unreadable.read(), "container_id") == [("c_9",)]
    assert archive.bundles.read().agg(F.max(F.length("content"))).first() == (1000,)
    chunks = collect_sorted(
        dump_logs(archive.bundles.read().where("application = 'app'"), 77),
        "byte_offset",
        "content",
    )
    assert chunks == [
        (offset, expected["ann", "app"][offset : offset + 77])
        for offset in range(0, len(expected["ann", "app"]), 77)
    ]

    assert "EqualTo(application,other)" in executed_plan(archive.dump("other"))
    capfdbinary.readouterr()
    print_logs(spark, f"{mounted}/out", "app", "c_😀")
    header = "\n\nContainer: c_😀 on w_1\n" + "=" * 24
    assert (
        capfdbinary.readouterr().out.decode()
        == f"{header}\nLogType: out\nLogLength: 0\nLog Contents:\n\n"
    )
