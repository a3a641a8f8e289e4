"""Plain Parquet tables with one directory per write.

Overwriting Parquet in place loses data if a job fails between the delete and the write. Each write therefore goes to
a new directory, which becomes visible only once its commit marker exists::

    <table>/0000000007-<id>/day=2024-10-04/part-*.parquet
    <table>/0000000007-<id>/_overwrite.json

The marker's name is the write mode, which determines the existing rows that are superseded: none (``append``), those
in the written partitions (``overwrite``), those in all partitions up to the last one written (``trim``), or all
(``replace`` and ``clear``). The marker stores the schema and the writers' progress metadata (``notes``). Files are
never deleted, and a table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.plans.joins import null_safe_join
from fleetgauge.sources.filesystem import FileSystemClient
from fleetgauge.sources.layouts import Layout

# Maps each partition to the IDs of the writes that contain its rows, oldest first.
Partitions = dict[str, list[str]]

MAX_WRITES = 30
_PAGE_ROW_LIMIT_OPTION = "parquet.page.row.count.limit"
# Directory name suffix for a tombstone, which records that a write left the partition empty.
_EMPTIED_MARKER = ".emptied"


class MicroBatchId(NamedTuple):
    """Micro-batch identifier. Numbers increase within a stream, and a new checkpoint counts as a new stream."""

    stream: str
    number: int


@dataclass(frozen=True)
class Table:
    """A Parquet-backed table.

    ``keys`` are the upsert keys and must determine the partition. ``order`` is the sort order of each write, which
    lets filters on those columns skip most of the data. ``lookup`` is a column used for point lookups; setting it
    enables Parquet Bloom filters and small pages. ``rebalance`` consolidates each partition into a few files when the
    input is spread over many. ``schema`` allows a table that has never been written to be read as empty.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    keys: Sequence[str] = ()
    order: Sequence[Column | str] = ()
    layout: Layout = Layout()
    rebalance: bool = False
    lookup: str | None = None

    def exists(self) -> bool:
        return bool(self._finished())

    def notes(self) -> dict:
        """Return the progress metadata that writers committed along with their data."""
        return self._last_marker(self._finished()).get("notes", {})

    def partitions(self) -> Partitions:
        return self._current()[0]

    def expired_before_ms(self) -> int | None:
        """Return the retention cutoff before which rows were dropped, or None if none have expired."""
        return self.notes().get("expired_before_ms")

    def rows_per_page(self) -> int:
        """Return the Parquet page row limit. A point lookup on ``lookup`` reads at least one page per key."""
        return int(self.spark.conf.get(_PAGE_ROW_LIMIT_OPTION, "256"))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all partitions, or only the given ones. Later writes do not affect the result."""
        selected_partitions, schema = self._chosen(partitions)
        return self._rows(selected_partitions, schema).select(*schema.names)

    def read_span(self, start_ms: int | None, end_ms: int | None) -> DataFrame:
        """Read rows with ``start_ms <= time < end_ms`` from a date-partitioned table.

        Other partitions are pruned without listing their files.
        """
        df = self.read(self.partitions_in(start_ms, end_ms))
        time_col = F.col(self.layout.time_col)
        df = df if start_ms is None else df.where(time_col >= start_ms)
        return df if end_ms is None else df.where(time_col < end_ms)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that the rows of ``df`` belong to."""
        return self.read(self.partitions_of(df) if self.partitions() else [])

    def partitions_in(self, start_ms: int | None, end_ms: int | None) -> list[str]:
        """Return the date partitions that overlap ``[start_ms, end_ms)``, in sorted order."""
        first = "" if start_ms is None else self.layout.partition_at(start_ms)
        last = "" if end_ms is None else self.layout.partition_at(end_ms - 1)
        return [
            name
            for name in self.partitions()
            if first <= name and name[: len(last)] <= last
        ]

    def partitions_of(self, df: DataFrame) -> set[str]:
        if not self.layout.columns():
            return {""}
        return {
            name for (name,) in df.select(self.layout.partition()).distinct().collect()
        }

    def replace(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        batch: MicroBatchId | None = None,
    ) -> "Table":
        """Replace the whole table with ``df``. Streaming writers pass ``batch`` to record the micro-batch."""
        return self._publish(
            self._write(self._dealt(df)),
            "replace",
            df.schema,
            _with_batch_metadata(notes, batch),
        )

    def replace_as_dealt(self, df: DataFrame) -> "Table":
        """Like :meth:`replace` but without the shuffle, for data already range-partitioned by the sort order."""
        return self._publish(self._write(df), "replace", df.schema, None)

    def clear(self) -> "Table":
        """Truncate the table."""
        return self._publish(self._next_write(), "clear", self._chosen([])[1], None)

    def last_batch(self, stream: str) -> int:
        """Return the number of the stream's last committed micro-batch, or -1 if there is none."""
        return self.notes().get(f"batch:{stream}", -1)

    def has_batch(self, batch: MicroBatchId | None) -> bool:
        return batch is not None and batch.number <= self.last_batch(batch.stream)

    def append(
        self,
        df: DataFrame,
        batch: MicroBatchId | None = None,
        notes: Mapping | None = None,
    ) -> "Table":
        """Append ``df``, sorting only within each file. Replaying a committed micro-batch is a no-op."""
        if self.has_batch(batch):
            return self
        return self._publish(
            self._write(self._gathered(df)),
            "append",
            df.schema,
            _with_batch_metadata(notes, batch),
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table yet."""
        if not self.partitions():
            return df
        return null_safe_join(
            df, self.read_near(df).select(*self.keys), self.keys, "left_anti"
        )

    def append_unseen(self, df: DataFrame) -> "Table":
        """Append only rows with new keys, leaving existing rows unchanged."""
        return self.append(self.unseen(df))

    def upsert(
        self,
        df: DataFrame,
        stale: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> "Table":
        """Upsert ``df`` by key, overwriting the affected partitions.

        Existing rows whose keys are in ``stale`` are deleted too. If no existing row is replaced or deleted, the
        write is a plain append and nothing is rewritten.
        """
        existing_partitions = self.partitions()
        schema = df.schema
        write_id = self._write(self._dealt(df))
        written_partitions = self._written(write_id)
        partition_names = written_partitions.keys() | (
            self.partitions_of(stale)
            if stale is not None and existing_partitions
            else ()
        )
        if affected_partitions := {
            name: existing_partitions[name]
            for name in partition_names & existing_partitions.keys()
        }:
            delete_keys_df = self._rows(written_partitions, schema).select(*self.keys)
            delete_keys_df = (
                delete_keys_df
                if stale is None
                else delete_keys_df.union(stale.select(*self.keys))
            ).distinct()
            existing_df = self._rows(affected_partitions, schema)
            if not null_safe_join(
                existing_df, delete_keys_df, self.keys, "left_semi"
            ).isEmpty():
                self._write(
                    self._gathered(
                        null_safe_join(
                            existing_df, delete_keys_df, self.keys, "left_anti"
                        )
                    ),
                    write_id,
                )
                self._mark_emptied(write_id, affected_partitions)
                return self._publish(write_id, "overwrite", schema, notes)
        return self._publish(write_id, "append", schema, notes)

    def expire(self, cutoff_ms: int) -> "Table":
        """Drop rows older than the cutoff from a date-partitioned table, rewriting only the cutoff's day or hour."""
        cutoff_partition = self.layout.partition_at(cutoff_ms)
        boundary_partitions = self.partitions_in(cutoff_ms, cutoff_ms + 1)
        boundary_df = self.read(boundary_partitions)
        is_expired = F.col(self.layout.time_col) < cutoff_ms
        if (
            min(self.partitions(), default=cutoff_partition) >= cutoff_partition
            and boundary_df.where(is_expired).isEmpty()
        ):
            return self
        write_id = self._write(boundary_df.where(~is_expired))
        previous_cutoff_ms = self.notes().get("expired_before_ms", cutoff_ms)
        self._mark_emptied(write_id, self.partitions_in(None, cutoff_ms + 1)[-1:])
        return self._publish(
            write_id,
            "trim",
            boundary_df.schema,
            {"expired_before_ms": max(previous_cutoff_ms, cutoff_ms)},
        )

    def drop(self, partitions: Iterable[str], notes: Mapping | None = None) -> "Table":
        """Drop whole partitions without rewriting any data."""
        write_id = self._next_write()
        self._mark_emptied(write_id, partitions)
        return self._publish(write_id, "overwrite", self._chosen([])[1], notes)

    def compact(self, max_writes: int = MAX_WRITES) -> "Table":
        """Compact the partitions that are spread over more than ``max_writes`` write directories."""
        if not (
            fragmented_partitions := [
                name
                for name, write_ids in self.partitions().items()
                if len(write_ids) > max_writes
            ]
        ):
            return self
        df = self.read(fragmented_partitions)
        return self._publish(self._write(self._dealt(df)), "overwrite", df.schema, None)

    def unused_data(self) -> list[str]:
        """List directories with no live rows. They can be deleted, in this order, while no job has the table open."""
        (partitions, marker), latest_write_id = self._current(), max(
            self._finished(), default=""
        )
        live_write_ids = {
            latest_write_id,
            *(write_id for write_ids in partitions.values() for write_id in write_ids),
        }
        unused_dirs = [
            (write_id, "")
            for write_id, _ in self._folders(0)
            if write_id not in live_write_ids
        ]
        for write_id, name in self._folders(marker.get("depth", 0)):
            if (
                write_id in live_write_ids
                and name
                and not name.endswith(_EMPTIED_MARKER)
                and write_id not in partitions.get(name, ())
            ):
                unused_dirs.append((write_id, name))
        return [self._folder(write_id, name) for write_id, name in sorted(unused_dirs)]

    def _storage(self) -> FileSystemClient:
        return FileSystemClient(self.spark, self.path)

    def _folder(self, write_id: str, partition: str = "") -> str:
        return f"{self.path}/{write_id}/{partition}".rstrip("/")

    def _folders(
        self, depth: int, write_glob: str = "[0-9]*-*"
    ) -> list[tuple[str, str]]:
        """List sorted ``(write_id, partition)`` pairs for the directories ``depth`` levels below matching writes."""
        path_parts = [
            path.split("/")[-1 - depth :]
            for path in self._storage().glob(self._folder(write_glob) + "/*=*" * depth)
        ]
        return sorted(
            (write_id, "/".join(partition_parts))
            for write_id, *partition_parts in path_parts
        )

    def _finished(self) -> dict[str, str]:
        """Return the mode of each committed write by write ID, oldest first."""
        markers = sorted(
            path.split("/")[-2:]
            for path in self._storage().glob(f"{self.path}/[0-9]*-*/_*.json")
        )
        return {
            write_id: marker[1:].removesuffix(".json") for write_id, marker in markers
        }

    def _last_marker(self, commits: dict[str, str]) -> dict:
        if not commits:
            return {}
        write_id = max(commits)
        return json.loads(
            self._storage().read_text(
                f"{self._folder(write_id)}/_{commits[write_id]}.json"
            )
        )

    def _current(self) -> tuple[Partitions, dict]:
        commits, partitions = self._finished(), {}
        marker = self._last_marker(commits)
        base_write_id = max(
            (
                write_id
                for write_id, mode in commits.items()
                if mode in ("replace", "clear")
            ),
            default="",
        )
        for write_id, partition_dir in (
            self._folders(marker["depth"]) if commits else ()
        ):
            mode, name = commits.get(write_id), partition_dir.removesuffix(
                _EMPTIED_MARKER
            )
            if write_id < base_write_id or mode in (None, "clear"):
                continue
            if mode == "trim":
                partitions = {
                    other: write_ids
                    for other, write_ids in partitions.items()
                    if other > name or write_id in write_ids
                }
            elif mode == "overwrite":
                partitions.pop(name, None)
            if name == partition_dir:
                partitions.setdefault(name, []).append(write_id)
        return dict(sorted(partitions.items())), marker

    def _chosen(
        self, partition_names: Iterable[str] | None
    ) -> tuple[Partitions, StructType]:
        existing, marker = self._current()
        if not marker and self.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        selected = (
            existing
            if partition_names is None
            else {
                name: existing[name]
                for name in sorted(existing.keys() & set(partition_names))
            }
        )
        return selected, (
            StructType.fromJson(marker["schema"])
            if marker
            else StructType.fromDDL(self.schema)
        )

    def _rows(self, partitions: Partitions, schema: StructType) -> DataFrame:
        if not (
            paths := [
                self._folder(write_id, name)
                for name, write_ids in partitions.items()
                for write_id in write_ids
            ]
        ):
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        return (
            self._placed(df).hint("rebalance", *self.layout.columns())
            if self.rebalance
            else df
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` evenly by the table's sort order, if it has one."""
        if not self.order:
            return self._gathered(df)
        return self._placed(df).repartitionByRange(*self.layout.columns(), *self.order)

    def _placed(self, df: DataFrame) -> DataFrame:
        partition_cols = [
            expr.alias(name)
            for name, expr in self.layout.columns().items()
            if name not in df.columns
        ]
        return df.select("*", *partition_cols)

    def _next_write(self) -> str:
        return f"{write_number(max(self._finished(), default='0')) + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _write(self, df: DataFrame, write_id: str | None = None) -> str:
        """Add files to an uncommitted write (a new one by default) without a shuffle, and return its ID."""
        write_id = write_id or self._next_write()
        partition_cols = list(self.layout.columns())
        df = self._placed(df)
        writer = (
            df.sortWithinPartitions(*partition_cols, *self.order) if self.order else df
        ).write
        if self.lookup:
            writer = writer.options(**_bloom_filter_options(self.lookup)).option(
                _PAGE_ROW_LIMIT_OPTION, self.rows_per_page()
            )
        writer.partitionBy(*partition_cols).parquet(
            self._folder(write_id), mode="append"
        )
        return write_id

    def _written(self, write_id: str) -> Partitions:
        return {
            name: [write_id]
            for _, name in self._folders(len(self.layout.columns()), write_id)
        }

    def _mark_emptied(self, write_id: str, partitions: Iterable[str]) -> None:
        for name in set(partitions) - self._written(write_id).keys():
            self._storage().make_folder(self._folder(write_id, name + _EMPTIED_MARKER))

    def _publish(
        self, write_id: str, mode: str, schema: StructType, notes: Mapping | None
    ) -> "Table":
        notes = {**self.notes(), **(notes or {})}
        marker = {
            "schema": schema.jsonValue(),
            "depth": len(self.layout.columns()),
            "notes": notes,
        }
        self._storage().publish_text(
            f"{self._folder(write_id)}/_{mode}.json", json.dumps(marker)
        )
        return self


def write_number(write_id: str) -> int:
    return int(write_id.partition("-")[0])


def _bloom_filter_options(column: str) -> dict:
    """Return the writer options for an adaptive Bloom filter on ``column``.

    Parquet picks the smallest of nine candidate filters that meets a false positive rate of 1 in 10,000. The largest
    candidate is big enough for a full row group.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 0.0001,
        f"parquet.bloom.filter.candidates.number#{column}": 9,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.block.row.count.limit": 300_000,
    }


def _with_batch_metadata(
    notes: Mapping | None, batch: MicroBatchId | None
) -> Mapping | None:
    return (
        notes
        if batch is None
        else {**(notes or {}), f"batch:{batch.stream}": batch.number}
    )
