"""Tests that listing and reading a mounted directory tree on executors matches Spark's file system client."""

import hashlib
from unittest import mock

from pyspark.sql import functions as F

from fleetgauge.sources import mounted_files
from fleetgauge.sources.files import FileTree
from fleetgauge.sources.filesystem import FileSystemClient
from fleetgauge.sources.inventory import build_file_inventory
from tests.support import collect_sorted
from tests.test_files import EDGE_CASE_FILE_NAMES, write_file_tree


def test_inventory_does_not_list_files_on_driver(spark, tmp_path):
    files = {f"{n % 70}/{n}/file": str(n).encode() for n in range(200)}
    with mock.patch.object(
        FileSystemClient,
        "other_files",
        side_effect=AssertionError("walked on Spark's driver"),
    ):
        actual = collect_sorted(
            build_file_inventory(spark, write_file_tree(tmp_path, files)),
            "path",
            "content_md5",
        )
    assert actual == sorted(
        (f"/{path}", hashlib.md5(content).hexdigest())
        for path, content in files.items()
    )


def test_directories_deferred_by_a_task_are_listed_once(spark, tmp_path):
    files = {f"{n % 5}/{n}/deep/file": b"x" for n in range(30)}
    with mock.patch.multiple(mounted_files, _FIRST_FOLDERS=1, _FOLDERS_PER_TASK=2):
        actual = collect_sorted(
            FileTree(spark, write_file_tree(tmp_path, files)).files, "path"
        )
    assert actual == sorted((f"/{path}",) for path in files)


def test_mounted_and_remote_reads_return_same_files(spark, tmp_path, mounted):
    files = {
        name: name.encode()
        for name in [*EDGE_CASE_FILE_NAMES, "a b/k=v/c%20+é", "_k=v/in", "a/_metadata"]
    } | {"empty": b""}
    root = write_file_tree(tmp_path / "in", files)
    FileSystemClient(spark, root).write_bytes(f"{root}/with_checksum", b"sum")
    (tmp_path / "in/link").symlink_to(tmp_path / "in/a")
    local_rows, remote_rows = (
        collect_sorted(FileTree(spark, url).read(F.lit(True)))
        for url in (root, f"{mounted}/in")
    )
    assert local_rows == remote_rows and len(local_rows) == len(files) + 2
