"""Replay historical data through a stream, to backfill a new table or validate a change against known results."""

import time
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetgauge.session import new_scratch_path
from fleetgauge.sources.filesystem import FileSystemClient
from fleetgauge.sources.sorted_files import file_order

# Micro-batches read whole files, so files must stay small.
_ROWS_PER_FILE = 250_000


class Delivery(NamedTuple):
    inbox: str
    is_last: bool


def replay(
    df: DataFrame, order_cols: Sequence[str], num_deliveries: int = 2
) -> Iterator[Delivery]:
    """Write all rows, unchanged, to a new inbox in ``num_deliveries`` groups of files, yielding after each group.

    Each file holds one range of ``order_cols`` and the files arrive in sorted order, so a stream sees the ranges in
    order regardless of micro-batch boundaries.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    fs = FileSystemClient(spark, scratch_dir)
    staging_dir = f"{scratch_dir}/waiting"
    inbox = f"{scratch_dir}/inbox"
    configured_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or 0
    )
    num_partitions = max(
        configured_partitions, spark.sparkContext.defaultParallelism * num_deliveries
    )
    sorted_df = df.repartitionByRange(num_partitions, *order_cols).sortWithinPartitions(
        *order_cols
    )
    sorted_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(staging_dir)

    files = sorted(fs.glob(f"{staging_dir}/part-*"), key=file_order)
    base_mtime_ms = int(time.time() * 1000) - len(files)
    fs.make_folder(inbox)
    for delivery_index in range(num_deliveries):
        for file_index in range(
            len(files) * delivery_index // num_deliveries,
            len(files) * (delivery_index + 1) // num_deliveries,
        ):
            fs.set_modified(files[file_index], base_mtime_ms + file_index)
            fs.move(files[file_index], f"{inbox}/{file_index:010d}.parquet")
        yield Delivery(inbox, delivery_index == num_deliveries - 1)
