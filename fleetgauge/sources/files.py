"""List and read directory trees on any file system Spark supports. Paths are root-relative and start with a slash.

On a mounted file system, tasks list the tree and read whole files directly. All other reads use Spark's file sources,
which keep their listing on the driver. Those sources skip empty and hidden files and, on some file systems, cannot
open names containing a colon. Files with such names are copied on demand to the scratch directory under a safe name.
"""

import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import integer_divide
from fleetgauge.functions.patterns import glob_to_regex, matches
from fleetgauge.functions.pieces import CHUNK_BYTES, split_chunks, concat_chunks
from fleetgauge.plans.hot_keys import apply_by_group_size
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.staging import materialize
from fleetgauge.session import new_scratch_path, session_settings
from fleetgauge.sources.filesystem import FileSystemClient
from fleetgauge.sources.mounted_files import (
    LISTING,
    list_mounted_files,
    read_mounted_files,
)

_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, in bytes read. It is lower when a task opens the file on a mounted file system.
_OPENING_BYTES = 1 << 16
_MOUNTED_OPENING_BYTES = 1 << 13
_MAX_CONCURRENT_REQUESTS = 16
_LISTING_TASKS_PER_CORE = 4
# Maximum number of paths passed explicitly to a scan to avoid listing the whole tree again.
_MAX_EXPLICIT_FILES = 1000
# Maximum number of file names pushed into a scan's filter to avoid opening other files.
_MAX_NAMES = 1000
# Paths that Spark's file sources skip or cannot open.
_SPECIAL_PATH_PATTERN = r"/\.|/_[^/=]*(?![^/])|\._COPYING_(?![^/])|:(?![^/]*/)"
# File extensions that Spark's text source decompresses automatically.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


class FileTree:
    """A snapshot of the file listing under a root or its ``subdir``. A missing directory is treated as empty.

    ``files`` holds the ``path``, ``n_bytes`` and ``modified_ms`` of every file, regardless of name or size. The read
    methods take a predicate on these columns and only open matching files.
    """

    def __init__(self, spark: SparkSession, root: str, subdir: str = ""):
        self.spark = spark
        self._storage = FileSystemClient(spark, root)
        self._root = self._storage.qualified(root).rstrip("/")
        self._root_path = self._storage.absolute(root).rstrip("/")
        self._below = subdir.rstrip("/")
        self._folders = (
            [self._root + subdir] if self._storage.exists(self._root + subdir) else []
        )
        self._renamed_dir = new_scratch_path(spark, "renamed")
        self._renamed = {}
        self._is_mounted = self._root.startswith("file:")
        self.files = (
            list_mounted_files(spark, self._root_path, self._below)
            if self._is_mounted
            else self._list_remote()
        )

    @classmethod
    def around(
        cls, spark: SparkSession, root: str, glob: str
    ) -> tuple["FileTree", Column]:
        """Return the tree at a glob's base directory and a predicate for its matches. ``*`` does not match ``/``."""
        base_dir = re.match(r"[^*?[{\\]*", glob)[0].rpartition("/")[0]
        return cls(spark, root, base_dir), matches(
            "path", glob_to_regex(glob, within="[^/]"), "regex"
        )

    def paths(self, predicate: Column) -> list[str]:
        return self.files.where(predicate).select("path").toArrow()["path"].to_pylist()

    def read(self, predicate: Column) -> DataFrame:
        """Read matching files into ``content``, which must fit in one value. ``n_bytes`` is set to the bytes read."""
        if self._is_mounted:
            repartitioned = self.files.where(
                predicate & (F.col("n_bytes") > 0)
            ).repartition(self._n_tasks, "path")
            non_empty = read_mounted_files(
                repartitioned.sortWithinPartitions("path"), self._root_path
            )
        else:
            non_empty = self._scan(predicate, "binaryFile").select(
                *LISTING.names, "content"
            )
        empty = self.files.where(predicate & (F.col("n_bytes") == 0)).withColumn(
            "content", F.lit(b"")
        )
        return non_empty.withColumn(
            "n_bytes", F.length("content").cast("bigint")
        ).union(empty)

    def read_text(self, predicate: Column, **options: object) -> DataFrame:
        """Read matching files into ``value`` rows with Spark's text source. ``split`` and ``line`` give their order."""
        return self._scan(predicate, "text", **options)

    def read_pieces(
        self, predicate: Column, piece_bytes: int = CHUNK_BYTES
    ) -> DataFrame:
        """Read the raw bytes of matching files in chunks of at most ``piece_bytes``. An empty file yields one chunk.

        Larger files are split across tasks, each holding at most one chunk plus one line. Only compressed files must
        fit in a single value, since Spark cannot split them without decompressing them.
        """
        should_split = (F.col("n_bytes") > max(piece_bytes, len(BOM_UTF8))) & ~F.col(
            "path"
        ).rlike(_COMPRESSED_SUFFIX_PATTERN)
        chunks = self.read(predicate & ~should_split).withColumn(
            "byte_offset", F.lit(0).cast("bigint")
        )
        if self.paths(predicate & should_split):
            chunks = chunks.unionByName(
                self._runs_of_lines(predicate & should_split, piece_bytes)
            )
        return split_chunks(chunks, piece_bytes)

    def read_in_ranges(
        self,
        selected: DataFrame,
        group_cols: Sequence[str],
        sort_cols: Sequence[str],
        piece_bytes: int = CHUNK_BYTES,
    ) -> DataFrame:
        """Read the ``selected`` files like :meth:`read_pieces`, range-partitioned by ``group_cols`` then ``sort_cols``.

        ``selected`` must have each file's listed ``path`` and ``n_bytes``. It is evaluated several times, and its
        columns are kept. In a mounted tree, each file is read by the task that owns its range, so its content is not
        shuffled. Groups containing a multi-chunk file are the exception and are range-partitioned separately.
        """
        range_cols = [*group_cols, *sort_cols]
        size = F.col("n_bytes")
        cores = self.spark.sparkContext.defaultParallelism
        needs_scan = size > piece_bytes if self._is_mounted else F.lit(True)

        def read_directly(files: DataFrame) -> DataFrame:
            (cost_bytes,) = files.agg(F.sum(size + _MOUNTED_OPENING_BYTES)).first()
            repartitioned = files.repartitionByRange(
                cores * ((cost_bytes or 0) // (cores * _BYTES_PER_TASK) + 1),
                *range_cols,
            )
            contents = read_mounted_files(repartitioned, self._root_path).withColumn(
                "n_bytes", F.length("content").cast("bigint")
            )
            return split_chunks(
                contents.withColumn("byte_offset", F.lit(0)), piece_bytes
            )

        def read_with_shuffle(files: DataFrame) -> DataFrame:
            files_to_scan = files.where(needs_scan).drop("n_bytes")
            file_name = F.substring_index("path", "/", -1)
            names = [
                name
                for (name,) in files_to_scan.select(file_name)
                .distinct()
                .take(_MAX_NAMES + 1)
            ]
            predicate = (
                needs_scan & file_name.isin(names)
                if len(names) <= _MAX_NAMES
                else needs_scan
            )
            chunks = null_safe_join(
                self.read_pieces(predicate, piece_bytes), files_to_scan, ["path"]
            )
            chunks = chunks.select(*files.columns, "byte_offset", "content")
            chunks = (
                chunks.union(read_directly(files.where(~needs_scan)))
                if self._is_mounted
                else chunks
            )
            # Range partitioning evaluates its input twice, so materialize first to open each file only once.
            return materialize(chunks).repartitionByRange(*range_cols, "byte_offset")

        if not self._is_mounted:
            return read_with_shuffle(selected)
        if selected.where(needs_scan).isEmpty():
            return read_directly(selected)
        return apply_by_group_size(
            selected,
            group_cols,
            0,
            read_directly,
            read_with_shuffle,
            weight=needs_scan.cast("int"),
        )

    def has_byte_order_mark(self, predicate: Column) -> Column:
        """Return a predicate for matching files that start with a UTF-8 BOM, which Spark strips when reading lines."""

        def starts_with_bom(url: str) -> bool:
            return (
                FileSystemClient(self.spark, url).read_head(
                    url, len(BOM_UTF8), decompress=True
                )
                == BOM_UTF8
            )

        paths = self.paths(predicate)
        bom_paths = [
            path
            for path, has_bom in zip(
                paths, _map_concurrently(starts_with_bom, self._readable(paths))
            )
            if has_bom
        ]
        return F.col("path").isin(bom_paths)

    def _runs_of_lines(self, predicate: Column, piece_bytes: int) -> DataFrame:
        """Concatenate lines into chunks within each input split, then derive file offsets from the split sizes."""
        split_keys = ["path", "split"]
        lines = self.read_text(predicate, lineSep="\n")
        line_window = Window.partitionBy(*split_keys).orderBy("line")
        needs_bom = (
            self.has_byte_order_mark(predicate)
            & (F.col("split") == 0)
            & (F.row_number().over(line_window) == 1)
        )
        content = F.concat(
            F.when(needs_bom, BOM_UTF8.decode()).otherwise(""), "value", F.lit("\n")
        ).cast("binary")
        size = F.length("content")
        offset_in_split = (
            F.sum(size).over(line_window.rowsBetween(Window.unboundedPreceding, 0))
            - size
        )
        with_offsets = lines.withColumn("content", content).withColumn(
            "byte_offset", offset_in_split
        )
        by_chunk = with_offsets.groupBy(
            *LISTING.names,
            "split",
            integer_divide("byte_offset", piece_bytes).alias("run"),
        )
        chunks = materialize(
            by_chunk.agg(
                F.min("byte_offset").alias("within"),
                F.sum(size).alias("size"),
                concat_chunks(),
            )
        )

        # A file has roughly one split per 100 MB, so this window stays small.
        split_start = F.sum("size").over(
            Window.partitionBy("path").orderBy("split")
        ) - F.col("size")
        split_offsets = (
            chunks.groupBy(*split_keys)
            .agg(F.sum("size").alias("size"))
            .select(*split_keys, split_start.alias("start"))
        )
        offset = F.col("start") + F.col("within")
        # Truncate to the listed size: an unterminated last line got a newline above, and the file may have grown.
        truncated = F.col("content").substr(
            F.lit(1), F.least("size", F.col("n_bytes") - offset).cast("int")
        )
        joined = null_safe_join(chunks, split_offsets, split_keys).where(
            offset < F.col("n_bytes")
        )
        return joined.select(
            *LISTING.names, offset.alias("byte_offset"), truncated.alias("content")
        )

    @cached_property
    def _binary(self) -> DataFrame:
        return self._load(self._folders, "binaryFile")

    @cached_property
    def _n_tasks(self) -> int:
        (cost_bytes,) = self.files.agg(F.sum(F.col("n_bytes") + _OPENING_BYTES)).first()
        return max(
            (cost_bytes or 0) // _BYTES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )

    def _list_remote(self) -> DataFrame:
        """Combine the listing from Spark's file source with the files it skipped."""
        listed = (
            self._binary.select(*LISTING.names)
            .coalesce(self.spark.sparkContext.defaultParallelism)
            .toArrow()
        )
        known_urls = {self._root + path for path in listed["path"].to_pylist()}
        skipped = [
            file
            for directory in self._folders
            for file in self._storage.other_files(directory, known_urls)
        ]
        skipped_rows = [
            dict(zip(LISTING.names, (url.removeprefix(self._root), *status)))
            for url, *status in skipped
        ]
        listing = pa.concat_tables(
            [listed.cast(LISTING), pa.Table.from_pylist(skipped_rows, LISTING)]
        )
        return self.spark.createDataFrame(listing.combine_chunks())

    def _load(self, urls: Sequence[str], source: str, **options: object) -> DataFrame:
        escaped_urls = [re.sub(r"[*?[\]{}\\]", r"\\\g<0>", url) for url in urls]
        # Cap listing parallelism; otherwise Spark launches one task per directory in a wide tree.
        n_tasks = str(
            _LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        with session_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks},
        ):
            df = self.spark.read.load(
                escaped_urls, source, recursiveFileLookup=True, **options
            )
        url = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        return df.where(~F.substring_index(url, "/", -1).contains(":")).select(
            F.substr(
                F.regexp_replace(url, r"\A[^/]*:(//[^/]*)?", ""),
                F.lit(len(self._root_path) + 1),
            ).alias("path"),
            F.col("_metadata.file_size").alias("n_bytes"),
            F.unix_millis("_metadata.file_modification_time").alias("modified_ms"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_name").alias("name"),
            df.columns[-1],
        )

    def _scan(self, predicate: Column, source: str, **options: object) -> DataFrame:
        predicate &= F.col("n_bytes") > 0
        is_special = F.substr("path", F.lit(len(self._below) + 1)).rlike(
            _SPECIAL_PATH_PATTERN
        )
        df = (
            self._binary
            if source == "binaryFile"
            else self._load(self._urls(predicate & ~is_special), source, **options)
        )
        # Coalesce; otherwise Spark launches a task for every few dozen small files.
        df = df.where(predicate & ~is_special).coalesce(self._n_tasks)
        df = df.withColumn("line", line_id := F.monotonically_increasing_id())
        if special_paths := self.paths(predicate & is_special):
            urls = self._readable(special_paths)
            name_mapping = self.spark.createDataFrame(
                pa.table(
                    {
                        "path": special_paths,
                        "name": [url.split("/")[-1] for url in urls],
                    }
                )
            )
            copies = (
                self._load(urls, source, **options)
                .drop(*LISTING.names)
                .withColumn("line", line_id)
            )
            df = df.unionByName(
                copies.join(name_mapping.join(self.files, "path"), "name")
            )
        return df.drop("name")

    def _urls(self, predicate: Column) -> list[str]:
        """Return the URLs to scan for the matching files. Spark cannot handle a colon in a name that needs escaping."""
        paths = [
            path
            for (path,) in self.files.where(predicate)
            .select("path")
            .take(_MAX_EXPLICIT_FILES + 1)
        ]
        if len(paths) > _MAX_EXPLICIT_FILES or any(
            ":" in self._root_path + path for path in paths
        ):
            return self._folders
        return [self._root + path for path in paths]

    def _readable(self, paths: Sequence[str]) -> list[str]:
        """Return URLs that Spark can open, copying files with special paths to the scratch directory."""

        def to_readable_url(path: str) -> str:
            if (
                re.search(_SPECIAL_PATH_PATTERN, path[len(self._below) :])
                and path not in self._renamed
            ):
                suffix = re.search(r"(\.[0-9A-Za-z]+)?\Z", path)[0]
                self._storage.copy(
                    self._root + path,
                    copy_url := f"{self._renamed_dir}/{uuid.uuid4().hex}{suffix}",
                )
                self._renamed[path] = copy_url
            return self._renamed.get(path, self._root + path)

        return _map_concurrently(to_readable_url, paths)


def is_data_file() -> Column:
    """Return a predicate for non-empty files with no path segment starting with ``.`` or ``_``."""
    return (F.col("n_bytes") > 0) & ~F.col("path").rlike("/[._]")


def _map_concurrently(func: Callable, items: Sequence) -> list:
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))
