"""Build an inventory of the data files in a directory tree, with their MD5 digests."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.sources.files import FileTree, is_data_file

# Larger files are read in chunks rather than loaded into memory as a single value.
MAX_WHOLE_FILE_BYTES = 64 << 20


def build_file_inventory(
    spark: SparkSession,
    root: str,
    digests: bool = True,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """List data files under ``root`` with size, MD5 and modification time. Without ``digests``, no file is opened."""
    tree = FileTree(spark, root)
    is_large = F.col("n_bytes") > whole_file_bytes
    if not digests:
        return tree.files.where(is_data_file())
    columns = ["path", "n_bytes", "content_md5", "modified_ms"]
    inventory = (
        tree.read(is_data_file() & ~is_large)
        .withColumn("content_md5", F.md5("content"))
        .select(columns)
    )
    if not tree.paths(is_data_file() & is_large):
        return inventory
    chunks = tree.read_pieces(is_data_file() & is_large, max(1, whole_file_bytes // 16))
    sorted_chunks = (
        chunks.repartition("path")
        .sortWithinPartitions("path", "byte_offset")
        .select("path", "content")
    )
    large_file_digests = sorted_chunks.mapInArrow(
        _compute_md5, "path string, content_md5 string"
    )
    return inventory.union(large_file_digests.join(tree.files, "path").select(columns))


def _compute_md5(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each file's MD5 by streaming its chunks through one task, since MD5 cannot be parallelized."""
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["path"].to_pylist(), batch["content"])
    )
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        md5 = hashlib.md5(usedforsecurity=False)
        for _, content in file_chunks:
            md5.update(content.as_buffer())
        yield pa.record_batch({"path": [path], "content_md5": [md5.hexdigest()]})
