"""Read and write Parquet directories hash-bucketed by one column, so joins on that column avoid a shuffle.

Spark only gets bucketing metadata from its catalog, so each directory is registered under a unique temporary table
name for as long as it takes to plan the write or scan. The table is external: dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.sources.filesystem import FileSystemClient

# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000


def write_bucketed(
    df: DataFrame, bucket_col: str, n_buckets: int, path: str, sort_cols: Sequence[str]
) -> None:
    """Write sorted, bucketed files to a new directory: one file per bucket, provided no bucket spans partitions."""
    writer = (
        df.write.bucketBy(n_buckets, bucket_col)
        .sortBy(*sort_cols)
        .option("maxRecordsPerFile", 0)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=FileSystemClient(df.sparkSession, path).qualified(path),
        )


def read_bucketed(
    spark: SparkSession,
    schema: StructType,
    bucket_col: str,
    n_buckets: int,
    path: str,
    sort_cols: Sequence[str],
) -> DataFrame:
    location = (
        FileSystemClient(spark, path)
        .qualified(path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        bucket_spec = f"CLUSTERED BY (`{bucket_col}`) SORTED BY (`{'`, `'.join(sort_cols)}`) INTO {n_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"fleetgauge_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
