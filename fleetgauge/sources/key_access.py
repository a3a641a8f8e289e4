"""Look up rows by key, at a cost that scales with the number of keys rather than the table size.

The table is sorted by its ``lookup`` string column. Keys are batched into scans by partition directory, and each scan
pushes down only its own keys. Parquet then skips files and row groups using min/max statistics and Bloom filters, and
within the remaining ones reads only the pages that contain a key.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.pushdown import (
    MAX_LITERALS,
    build_in_predicate,
    to_sql_string_literal,
)
from fleetgauge.sources.filesystem import FileSystemClient
from fleetgauge.sources.table import Table

_MAX_SCANS = 64
# Above this limit, keys are joined against whole partitions instead of being pushed down. The result is the same.
MAX_LISTED_KEYS = _MAX_SCANS * MAX_LITERALS
_LEAST_ROW_BYTES = 8


class KeyLocations(NamedTuple):
    """The leaf partition directories for a set of keys, and the (directory, SQL literal) pairs, or None if too many."""

    folders: Collection[str]
    keys: list[tuple[str, str]] | None


def locate_keys(table: Table, keys_df: DataFrame) -> KeyLocations:
    """Find the keys' partitions. ``keys_df`` needs the ``lookup`` column and those the layout locates keys by."""
    partition_expr = table.layout.of_key().partition()
    if (
        keys := _collect_keys_within_limit(
            keys_df.select(partition_expr, to_sql_string_literal(table.lookup))
        )
    ) is None:
        return KeyLocations(
            {name for (name,) in keys_df.select(partition_expr).distinct().collect()},
            None,
        )
    return KeyLocations({name for name, _ in keys}, keys)


def read_key_locations(
    table: Table, locations: KeyLocations, partitions: Collection[str] | None = None
) -> DataFrame:
    """Read a superset of the rows with these keys. If ``partitions`` is given, search all of them for every key."""
    keys = locations.keys
    table_partitions = table.partitions()

    def read_partitions(directories: Collection[str]) -> DataFrame:
        suffixes = tuple({f"/{name}" for name in directories})
        matching_partitions = [
            name for name in table_partitions if f"/{name}".endswith(suffixes)
        ]
        return table.read(
            partitions
            if partitions is not None and directories
            else matching_partitions
        )

    def scan_batch(batch: list[tuple[str, str]]) -> DataFrame:
        directories, literals = zip(*batch)
        return read_partitions(directories).where(
            build_in_predicate(table.lookup, literals)
        )

    prefer_full_scan = (
        keys is not None and len(keys) > 1 and _is_full_scan_cheaper(table, len(keys))
    )
    if not keys or (prefer_full_scan and len(keys) > MAX_LITERALS):
        return read_partitions(locations.folders)
    n_scans = 1 if prefer_full_scan or partitions is not None else _MAX_SCANS
    return reduce(DataFrame.union, map(scan_batch, _shares(keys, len(keys) / n_scans)))


def lookup_rows(
    table: Table,
    keys_df: DataFrame,
    on: Sequence[str],
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Return rows matching ``keys_df`` in the ``on`` columns. Pass ``partitions`` if the keys do not determine them."""
    if partitions is None:
        locations = locate_keys(table, keys_df)
    else:
        locations = KeyLocations(
            partitions,
            _collect_keys_within_limit(
                keys_df.select(F.lit(""), to_sql_string_literal(table.lookup))
            ),
        )
    return null_safe_join(
        read_key_locations(table, locations, partitions),
        keys_df.select(*on).distinct(),
        on,
        "left_semi",
    )


def _shares(keys: list[tuple[str, str]], least: float) -> list[list[tuple[str, str]]]:
    """Split keys into one batch per scan. A batch ends when full, or at a new directory once it has ``least`` keys.

    All directories for the same key value go into the same batch, so no row is read twice.
    """
    batches, batch_by_literal = [[]], {}
    for directory, literal in keys:
        if literal not in batch_by_literal:
            if len(current := batches[-1]) >= MAX_LITERALS or (
                len(current) >= least and current[-1][0] != directory
            ):
                batches.append([])
            batch_by_literal[literal] = batches[-1]
        batch_by_literal[literal].append((directory, literal))
    return batches


def _collect_keys_within_limit(keys: DataFrame) -> list[tuple[str, str]] | None:
    rows = keys.distinct().limit(MAX_LISTED_KEYS + 1).collect()
    return sorted(map(tuple, rows)) if len(rows) <= MAX_LISTED_KEYS else None


def _is_full_scan_cheaper(table: Table, n_keys: int) -> bool:
    """Check whether there are roughly as many keys as Parquet pages, making a single full scan cheaper."""
    n_bytes = (
        FileSystemClient(table.spark, table.path).size(table.path)
        if table.exists()
        else 0
    )
    return n_keys * table.rows_per_page() * _LEAST_ROW_BYTES > n_bytes
