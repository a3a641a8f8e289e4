"""List and read directory trees on a file system mounted on every executor. Both run in tasks, so the file listing
is never collected to the driver. Paths are relative to the root and start with a slash.
"""

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.plans.staging import materialize

LISTING = pa.schema(
    {"path": pa.string(), "n_bytes": pa.int64(), "modified_ms": pa.int64()}
)
# Maximum directories a task scans before returning the rest for repartitioning. The first round runs as a single task.
_FIRST_FOLDERS, _FOLDERS_PER_TASK = 64, 50_000
_TASKS_PER_CORE = 2
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20
# Match Spark's file system client, which hides its own checksum files and names that are not valid UTF-8.
_CHECKSUM = re.compile(r"(?s)(\..*)?\.crc")
_NOT_UTF8 = re.compile(r"[\udc80-\udcff]")


def list_mounted_files(spark: SparkSession, root: str, below: str = "") -> DataFrame:
    """Recursively list the ``path``, ``n_bytes`` and ``modified_ms`` of every file in the subdirectory ``below``."""
    pending_df = spark.range(1, numPartitions=1).select(F.lit(below).alias("path"))
    n_folders = _FIRST_FOLDERS
    file_dfs = []
    is_directory = F.col("n_bytes").isNull()
    max_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    while True:
        entries_df = materialize(
            pending_df.mapInArrow(
                partial(_walk_directories, root, n_folders), from_arrow_schema(LISTING)
            )
        )
        file_dfs.append(entries_df.where(~is_directory))
        if not (n_pending := entries_df.where(is_directory).count()):
            return reduce(DataFrame.union, file_dfs)
        pending_df = (
            entries_df.where(is_directory)
            .select("path")
            .repartition(min(n_pending, max_tasks))
        )
        n_folders = _FOLDERS_PER_TASK


def read_mounted_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with the bytes of the file at ``path``. Files listed as empty are not opened."""
    return files_df.mapInArrow(
        partial(_read, root), StructType([*files_df.schema]).add("content", "binary")
    )


def _walk_directories(
    root: str, n_folders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the files in up to ``n_folders`` directories, plus the unvisited directories with a null size."""

    def iter_entries() -> Iterator[tuple]:
        pending_dirs = deque(
            path for batch in batches for path in batch["path"].to_pylist()
        )
        for _ in range(n_folders):
            if not pending_dirs:
                break
            for path, n_bytes, modified_ms in _children(root, pending_dirs.popleft()):
                if n_bytes is None and len(pending_dirs) < n_folders:
                    pending_dirs.append(path)
                else:
                    yield path, n_bytes, modified_ms
        yield from ((path, None, None) for path in pending_dirs)

    entries = iter_entries()
    while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=LISTING)


def _children(root: str, directory: str) -> Iterator[tuple]:
    """Yield a directory's entries, following symlinks. Broken links and entries deleted during listing are skipped."""
    try:
        entries = os.scandir(f"{root}{directory}/")
    except NotADirectoryError:
        yield from _file(root, directory)
        return
    except FileNotFoundError:
        return
    with entries:
        for entry in entries:
            if _NOT_UTF8.search(entry.name):
                continue
            if entry.is_dir():
                yield f"{directory}/{entry.name}", None, None
            elif not _CHECKSUM.fullmatch(entry.name):
                yield from _file(root, f"{directory}/{entry.name}")


def _file(root: str, path: str) -> list[tuple]:
    try:
        file_stat = os.stat(root + path)
    except (FileNotFoundError, NotADirectoryError):
        return []
    return [(path, file_stat.st_size, file_stat.st_mtime_ns // 1_000_000)]


def _read(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, (path, size) in enumerate(
            zip(batch["path"].to_pylist(), batch["n_bytes"].to_numpy()), 1
        ):
            contents.append(_read_file_bytes(root + path) if size else b"")
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                input_columns = batch.slice(end - len(contents), len(contents)).columns
                yield pa.record_batch(
                    [*input_columns, pa.array(contents, pa.binary())],
                    [*batch.schema.names, "content"],
                )
                contents, buffered_bytes = [], 0


def _read_file_bytes(path: str) -> bytes:
    with open(path, "rb", buffering=0) as file:
        return file.readall()
