"""Tests that the log service lists its directory tree once, on executors, and minimizes shuffling of log content."""

import random
from unittest import mock

import pytest

from fleetgauge.jobs.log_service import run_log_service
from fleetgauge.operators.log_dumps import dump_logs
from fleetgauge.sources.files import FileTree
from tests import brute_force
from tests.support import collect_sorted, write_tables
from tests.test_files import write_file_tree
from tests.test_incremental_cost import rows_scanned
from tests.test_logs import log


def test_file_source_loads_only_large_logs_by_explicit_path(spark, tmp_path):
    files = {"app/c/stderr": b"e", "app/c/stdout": b"a long line\n" * 5}
    metadata = {"is_dir": False, "owner": "o", "container_id": "c", "node_id": "n"}
    listing = [
        {"path": f"/{path}", "log_type": path.rpartition("/")[2], **metadata}
        for path in files
    ]
    data_dir = write_tables(tmp_path / "tables", log_files=listing)
    root = write_file_tree(tmp_path / "in", files)
    with mock.patch.object(
        FileTree, "_load", autospec=True, side_effect=FileTree._load
    ) as load_spy:
        dumps = run_log_service(
            spark, data_dir, root, f"{tmp_path}/out", piece_bytes=16
        ).dumps.read()
    assert [url for call in load_spy.call_args_list for url in call.args[1]] == [
        f"file:{root}/app/c/stdout"
    ]
    header = b"\n\nContainer: c on n\n" + b"=" * 19 + b"\n"
    stderr_section = b"LogType: stderr\nLogLength: 1\nLog Contents:\ne\n"
    stdout_section = (
        b"LogType: stdout\nLogLength: 60\nLog Contents:\n"
        + files["app/c/stdout"]
        + b"\n"
    )
    assert collect_sorted(dumps, "content") == [
        (header + stderr_section + stdout_section,)
    ]


def build_archive_and_expected_dumps(spark, base_dir, logs, **options):
    """Run the log service on the given logs and return the archive and its expected dumps."""
    logs = [{"is_dir": False, **file} for file in logs]
    root = write_file_tree(
        base_dir / "in",
        {
            file["path"][1:]: file["content"]
            for file in logs
            if file["content"] is not None
        },
    )
    data_dir = write_tables(
        base_dir / "tables", log_files=[file | {"content": None} for file in logs]
    )
    return run_log_service(
        spark, data_dir, root, f"{base_dir}/out", **options
    ), brute_force.log_dumps(logs)


def test_small_log_content_is_shuffled_once(spark, tmp_path):
    # Use synthetic random bytes so that the shuffle cannot compress them.
    logs = [
        log(f"c_{n}", random.Random(n).randbytes(50_000), f"w:{n % 7}")
        for n in range(40)
    ]
    spark.range(1).collect()
    stage_id, _ = rows_scanned(spark)
    archive, expected = build_archive_and_expected_dumps(spark, tmp_path, logs)
    assert rows_scanned(spark, stage_id, "shuffleWriteBytes")[1] < 1.2 * 40 * 50_000
    chunks = collect_sorted(archive.dumps.read(), "byte_offset", "content")
    assert b"".join(content for _, content in chunks) == expected["ann", "app"]


@pytest.mark.parametrize("max_bytes_in_task", [0, 1000, 100_000])
def test_dump_content_is_independent_of_task_size_limit(
    spark, tmp_path, many_partitions, max_bytes_in_task
):
    logs = [
        log("c_1", b"a long line\n" * 9),
        log("c_2"),
        log("c_😀", b"", "w:2"),
        log("c_3", None, "w:2"),
    ]
    logs += [
        log("c_1") | {"path": "/w/app/c_1/err", "log_type": "err"},
        log("c_4") | {"owner": None},
    ]
    archive, expected = build_archive_and_expected_dumps(
        spark, tmp_path, logs, piece_bytes=16
    )
    chunks = dump_logs(archive.bundles.read(), 50, max_bytes_in_task).collect()
    assert len(chunks) == sum(-(-len(text) // 50) for text in expected.values())
    assert {
        (row.owner, row.application, row.byte_offset): row.content for row in chunks
    } == {
        (*key, offset): text[offset : offset + 50]
        for key, text in expected.items()
        for offset in range(0, len(text), 50)
    }
    assert collect_sorted(archive.unreadable.read(), "container_id") == [("c_3",)]
