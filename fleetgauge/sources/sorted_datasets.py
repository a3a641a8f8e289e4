"""Globally sorted datasets that can merge in new rows without shuffling the existing ones.

Each file holds one key range and is also a Spark bucket: its rows carry a label that hashes to the file's bucket ID.
New rows are assigned a range, and its label, from each file's minimum key. A single shuffle of only the new rows then
co-locates them with the task that reads their file.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.plans.staging import materialize
from fleetgauge.sources.bucketed import MAX_BUCKETS, read_bucketed, write_bucketed
from fleetgauge.sources.filesystem import FileSystemClient

ROWS_PER_FILE = 2_000_000
_RANGE_LABEL_COLUMN = "_range"


@dataclass(frozen=True)
class SortedDataset:
    """Parquet files in ``<folder>/rows`` that are globally sorted by ``order`` when read in file name order."""

    spark: SparkSession
    folder: str
    order: Sequence[str]
    n_files: int
    schema: StructType

    @classmethod
    def write(
        cls,
        df: DataFrame,
        sort_cols: Sequence[str],
        path: str,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> "SortedDataset":
        """Sort the rows and write them to a new directory."""
        spark = df.sparkSession
        shuffle_partitions = int(
            spark.conf.get("spark.sql.shuffle.partitions", None) or 0
        )
        min_files = -(-df.count() // rows_per_file)
        n_files = min(
            max(spark.sparkContext.defaultParallelism, shuffle_partitions, min_files),
            MAX_BUCKETS,
        )
        # Break ties by source partition ID so that a heavily skewed key is still split across several files.
        partitioned_df = df.withColumn(
            _RANGE_LABEL_COLUMN, F.spark_partition_id()
        ).repartitionByRange(n_files, *sort_cols, _RANGE_LABEL_COLUMN)
        labeled_df = partitioned_df.withColumn(
            _RANGE_LABEL_COLUMN,
            _find_bucket_labels(spark, n_files)[F.spark_partition_id()],
        )
        return cls._stored(labeled_df, sort_cols, n_files, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SortedDataset":
        """Open a fully written dataset."""
        metadata = json.loads(
            FileSystemClient(spark, path).read_text(f"{path}/shape.json")
        )
        return cls(
            spark,
            path,
            metadata["order"],
            metadata["n_files"],
            StructType.fromJson(metadata["schema"]),
        )

    def scan(self) -> DataFrame:
        """Read the dataset. Filters on the leading sort column skip files outside the filtered range."""
        data_schema = StructType(
            [field for field in self.schema if field.name != _RANGE_LABEL_COLUMN]
        )
        return self.spark.read.schema(data_schema).parquet(f"{self.folder}/rows")

    def merge(
        self, df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
    ) -> "SortedDataset":
        """Write the union of this dataset and ``df`` to a new directory, keeping duplicates.

        If any file would exceed twice ``rows_per_file``, the ranges are rebalanced with a full sort.
        """
        sort_key = F.struct(*self.order)
        files_df = self.spark.read.schema(self.schema).parquet(f"{self.folder}/rows")
        ranges_df = materialize(
            files_df.groupBy(_RANGE_LABEL_COLUMN).agg(
                F.min(sort_key).alias("first"), F.count("*").alias("n")
            )
        )
        labeled_df = self._labelled(df, ranges_df)
        row_counts_df = (
            labeled_df.select(_RANGE_LABEL_COLUMN, F.lit(1).alias("n"))
            .union(ranges_df.drop("first"))
            .groupBy(_RANGE_LABEL_COLUMN)
            .sum("n")
        )
        if not row_counts_df.where(
            F.col(_RANGE_LABEL_COLUMN).isNull() | (F.col("sum(n)") > 2 * rows_per_file)
        ).isEmpty():
            return self.write(
                self.scan().unionByName(df), self.order, path, rows_per_file
            )

        existing_df = read_bucketed(
            self.spark,
            self.schema,
            _RANGE_LABEL_COLUMN,
            self.n_files,
            f"{self.folder}/rows",
            self.order,
        )
        combined_df = existing_df.unionByName(
            labeled_df.repartition(self.n_files, _RANGE_LABEL_COLUMN)
        )
        # The window forces each range into one task. Both sides are already co-partitioned, so Spark adds no shuffle.
        row_number = F.row_number().over(
            Window.partitionBy(_RANGE_LABEL_COLUMN).orderBy(*self.order)
        )
        merged_df = (
            combined_df.withColumn("_place", row_number)
            .where(F.col("_place") > 0)
            .drop("_place")
        )
        return self._stored(merged_df, self.order, self.n_files, path)

    def _labelled(self, df: DataFrame, ranges_df: DataFrame) -> DataFrame:
        """Label each row with the last range starting at or before its key, by binary search over per-file bounds."""
        sort_key = F.struct(*self.order)
        index = F.col("_at")
        bounds = ranges_df.agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "first", _bucket_id_for_label(self.n_files), _RANGE_LABEL_COLUMN
                    )
                )
            )
        ).scalar()
        df = df.withColumn("_at", F.lit(0))
        for stride in (1 << bit for bit in reversed(range(self.n_files.bit_length()))):
            df = df.withColumn(
                "_at",
                F.when(
                    F.get(bounds, index + stride)["first"] <= sort_key, index + stride
                ).otherwise(index),
            )
        return df.withColumn(
            _RANGE_LABEL_COLUMN, F.get(bounds, index)[_RANGE_LABEL_COLUMN]
        ).drop("_at")

    @classmethod
    def _stored(
        cls, labeled_df: DataFrame, sort_cols: Sequence[str], n_files: int, path: str
    ) -> "SortedDataset":
        write_bucketed(
            labeled_df, _RANGE_LABEL_COLUMN, n_files, f"{path}/rows", sort_cols
        )
        metadata = {
            "order": list(sort_cols),
            "n_files": n_files,
            "schema": labeled_df.schema.jsonValue(),
        }
        FileSystemClient(labeled_df.sparkSession, path).publish_text(
            f"{path}/shape.json", json.dumps(metadata)
        )
        return cls.open(labeled_df.sparkSession, path)


def _bucket_id_for_label(n_files: int) -> Column:
    """Return the ID of the Spark bucket that a range label hashes to."""
    return F.pmod(F.hash(_RANGE_LABEL_COLUMN), F.lit(n_files)).alias("file")


def _find_bucket_labels(spark: SparkSession, n_files: int) -> Column:
    """Return an array of range labels indexed by bucket ID. Trying 40 candidates per bucket covers every bucket."""
    min_labels_df = (
        spark.range(40 * n_files)
        .toDF(_RANGE_LABEL_COLUMN)
        .groupBy(_bucket_id_for_label(n_files))
        .agg(F.min(_RANGE_LABEL_COLUMN).alias(_RANGE_LABEL_COLUMN))
    )
    return min_labels_df.agg(
        F.sort_array(F.collect_list(F.struct("file", _RANGE_LABEL_COLUMN)))[
            _RANGE_LABEL_COLUMN
        ]
    ).scalar()
