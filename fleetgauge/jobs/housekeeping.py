"""Find storage that is no longer referenced after retention and updates."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from fleetgauge.sources.filesystem import FileSystemClient
from fleetgauge.sources.table import Table

# Directory depths at which a store's tables can be nested, e.g. ``routes/<name>``.
_TABLE_DEPTHS = (0, 1, 2)


def find_unused_paths(spark: SparkSession, store_dir: str) -> Iterator[str]:
    """Yield the paths of expired, overwritten and uncommitted data for each table in a store, oldest first."""
    for depth in _TABLE_DEPTHS:
        markers = FileSystemClient(spark, store_dir).glob(
            f"{store_dir}{'/*' * depth}/[0-9]*-*/_*.json"
        )
        for table_path in sorted({marker.rsplit("/", 2)[0] for marker in markers}):
            yield from Table(spark, table_path).unused_data()


def list_unused(spark: SparkSession, store_dir: str) -> None:
    """Print the store's unused directories. Delete them in this order, and only while no job is using the store."""
    for path in find_unused_paths(spark, store_dir):
        print(path)
