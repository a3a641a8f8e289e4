"""Compaction of many small files into a few large ones."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetgauge.plans.running import RunningSum, running
from fleetgauge.plans.staging import materialize
from fleetgauge.sources.files import FileTree
from fleetgauge.sources.table import Table


def _output_file_index(path: Column, boundary_paths: list[str]) -> Column:
    """Binary-search the sorted ``boundary_paths`` for the index of the last entry that is <= ``path``."""
    boundaries = F.lit(boundary_paths).cast("array<string>")
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(boundary_paths).bit_length()))]
    ).cast("array<int>")
    return F.aggregate(
        strides,
        F.lit(0),
        lambda idx, stride: F.when(
            F.get(boundaries, idx + stride) <= path, idx + stride
        ).otherwise(idx),
    )


def compact_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    n_outputs: int,
    compression: str = "none",
) -> Table:
    """Merge the non-empty files under ``input_dir`` into at most ``n_outputs`` files of similar size.

    Output is written to a new ``merged`` directory. Read in name order, the output files contain every source file
    in path order, unmodified and followed by a newline. The returned index records each source's start offset.
    Sources are read only once, so the index stays consistent even if they are appended to during the job.
    """
    if n_outputs < 1:
        raise ValueError(f"there must be at least one output, not {n_outputs}")
    sources_df = materialize(FileTree(spark, input_dir).read(F.col("n_bytes") > 0))
    merged_size = F.col("n_bytes") + 1
    metadata_df = sources_df.select(
        "path", "n_bytes", F.md5("content").alias("content_md5")
    )
    index_df = running(metadata_df, [], ["path"], end=RunningSum(merged_size))
    index_df = index_df.select(
        "path",
        "n_bytes",
        (F.col("end") - merged_size).alias("byte_offset"),
        "content_md5",
    )

    bucket = F.floor(
        F.col("byte_offset")
        / (sources_df.agg(F.sum(merged_size)).first()[0] or 1)
        * n_outputs
    )
    boundary_paths = [
        min_path
        for _, min_path in sorted(index_df.groupBy(bucket).agg(F.min("path")).collect())
    ]
    output_no = _output_file_index(F.col("path"), boundary_paths)

    partitioned_df = sources_df.withColumn("output_no", output_no).repartitionById(
        n_outputs, "output_no"
    )
    # Casting binary to string reinterprets the bytes without decoding them.
    text_df = partitioned_df.sortWithinPartitions("path").select(
        F.col("content").cast("string")
    )
    text_df.write.option("maxRecordsPerFile", 0).text(
        f"{output_dir}/merged", compression=compression, lineSep="\n"
    )
    return Table(spark, f"{output_dir}/index").replace(
        index_df.withColumn("output_no", output_no)
    )
