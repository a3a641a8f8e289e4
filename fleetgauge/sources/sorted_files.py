"""Datasets stored as globally sorted Parquet files."""

import re
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class NumberedRows(NamedTuple):
    """A DataFrame with a contiguous, zero-based ``position`` column, and its row count."""

    rows: DataFrame
    n_rows: int


def write_sorted(
    df: DataFrame, sort_cols: Sequence[Column | str], path: str
) -> DataFrame:
    """Write files to a new directory, globally sorted by ``sort_cols`` in file name order, and return their scan."""
    # Break ties by source partition ID so that a heavily skewed key is still split across several files.
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    tagged_df.repartitionByRange(*sort_cols, "_origin").drop(
        "_origin"
    ).sortWithinPartitions(*sort_cols).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_order(name: str) -> list[int]:
    """Return the sort key for a part file of a single write: task number, then file number within the task."""
    return [
        int(number)
        for number in re.search(r"part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$", name).groups()
    ]


def number_sorted_scan(scan_df: DataFrame) -> NumberedRows:
    """Assign global row numbers to a scan of sorted files without shuffling the rows.

    A row's position is its index within its file plus the row counts of all preceding files. Only one count per
    file is collected to the driver and joined back.
    """
    indexed_df = scan_df.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            "position": F.col("_metadata.row_index"),
        }
    )
    row_counts = dict(indexed_df.groupBy("_file").count().collect())
    file_names = sorted(row_counts, key=file_order)
    *offsets, n_rows = accumulate((row_counts[name] for name in file_names), initial=0)
    offsets_df = scan_df.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array(file_names, pa.string()),
                "_offset": pa.array(offsets, pa.int64()),
            }
        )
    )
    numbered_df = indexed_df.join(offsets_df, "_file").withColumn(
        "position", F.col("position") + F.col("_offset")
    )
    return NumberedRows(numbered_df.drop("_file", "_offset"), n_rows)
