"""Keyed datasets co-bucketed with their Bloom filter.

Rows and filter blocks are both bucketed by block number. Each probe row is therefore shuffled once, to the task that
holds its block and all of its candidate matches. The dataset is never shuffled, regardless of its size or the filter's.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.operators.bloom import (
    ERROR_RATE,
    N_HASHES,
    BloomFilters,
    block_index,
    set_bits,
)
from fleetgauge.plans.hot_keys import MAX_ROWS_IN_TASK, find_hot_keys
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.session import run_concurrently
from fleetgauge.sources.bucketed import MAX_BUCKETS, read_bucketed, write_bucketed
from fleetgauge.sources.filesystem import FileSystemClient

# A 64 MB filter, enough for 40 million keys.
MAX_BROADCAST_BLOCKS = 1 << 20
_ROWS_PER_BUCKET = 2_000_000
_BLOCK_COLUMN = "block_no"
# Hot probe keys are detected by sampling. This is the expected number of sampled rows for a key at the threshold.
_SAMPLES_PER_HOT_KEY = 50


@dataclass(frozen=True)
class GuardedDataset:
    """Bucketed ``rows`` and Bloom filter ``blocks``. Rows of hot keys, if any, are stored separately in ``crowded``."""

    key: str
    n_blocks: int
    n_hashes: int
    blocks: DataFrame
    rows: DataFrame
    crowded: DataFrame | None

    @classmethod
    def write(
        cls,
        df: DataFrame,
        key: str,
        path: str,
        error_rate: float = ERROR_RATE,
        max_rows_in_task: int = MAX_ROWS_IN_TASK,
    ) -> "GuardedDataset":
        """Write the rows with a non-null key, and a Bloom filter of those keys, to a new directory."""
        spark, df = df.sparkSession, df.dropna(subset=key)
        filters, hot_keys, n_rows = run_concurrently(
            spark,
            lambda: BloomFilters.build(
                df.select(key, F.lit("").alias("_name")), "_name", key, error_rate
            ),
            lambda: find_hot_keys(df, [key], max_rows_in_task),
            df.count,
        )
        n_blocks = filters.shapes.first()["n_blocks"] if n_rows else 1
        n_buckets = min(
            max(spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_BUCKET),
            MAX_BUCKETS,
        )
        if hot_keys is not None:
            null_safe_join(df, hot_keys, [key], "left_semi").write.parquet(
                f"{path}/crowded"
            )
            df = null_safe_join(df, hot_keys, [key], "left_anti")
        blocks, df = filters.blocks.drop("filter_name"), df.withColumn(
            _BLOCK_COLUMN, block_index(key, F.lit(n_blocks))
        )

        def save(output_df: DataFrame, name: str) -> None:
            write_bucketed(
                output_df.repartition(n_buckets, _BLOCK_COLUMN),
                _BLOCK_COLUMN,
                n_buckets,
                f"{path}/{name}",
                [_BLOCK_COLUMN],
            )

        run_concurrently(
            spark, lambda: save(blocks, "blocks"), lambda: save(df, "rows")
        )
        metadata = {
            "key": key,
            "n_blocks": n_blocks,
            "n_hashes": N_HASHES,
            "n_buckets": n_buckets,
        }
        schemas = {"blocks": blocks.schema.jsonValue(), "rows": df.schema.jsonValue()}
        FileSystemClient(spark, path).publish_text(
            f"{path}/shape.json", json.dumps(metadata | schemas)
        )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "GuardedDataset":
        """Open a fully written dataset."""
        fs = FileSystemClient(spark, path)
        metadata = json.loads(fs.read_text(f"{path}/shape.json"))

        def scan(name: str) -> DataFrame:
            schema = StructType.fromJson(metadata[name])
            return read_bucketed(
                spark,
                schema,
                _BLOCK_COLUMN,
                metadata["n_buckets"],
                f"{path}/{name}",
                [_BLOCK_COLUMN],
            )

        hot_rows = (
            spark.read.parquet(f"{path}/crowded")
            if fs.exists(f"{path}/crowded")
            else None
        )
        return cls(
            metadata["key"],
            metadata["n_blocks"],
            metadata["n_hashes"],
            scan("blocks"),
            scan("rows"),
            hot_rows,
        )

    def join(
        self,
        probes: DataFrame,
        how: str = "inner",
        max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
        max_rows_in_task: int = MAX_ROWS_IN_TASK,
    ) -> DataFrame:
        """Run an exact ``inner`` or ``left`` join on the key, matching only probe rows that pass the Bloom filter.

        A filter of up to ``max_broadcast_blocks`` is broadcast, so the probe rows it rejects are never shuffled.
        Buckets cannot be split, so keys that are hot on either side use a regular join, whose partitions can be.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a join must be inner or left, not {how!r}")
        keys = [self.key]
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max_rows_in_task)
        probes = probes.withColumn(
            self.key, F.col(self.key).cast(self.rows.schema[self.key].dataType)
        )
        keyed_probes = probes.dropna(subset=keys)
        null_key_probes = probes.where(F.col(self.key).isNull())
        hot_keys = find_hot_keys(
            keyed_probes.select(*keys).sample(fraction, seed=0),
            keys,
            int(max_rows_in_task * fraction),
        )
        hot_rows = (
            None
            if hot_keys is None
            else null_safe_join(
                self.rows.drop(_BLOCK_COLUMN), hot_keys, keys, "left_semi"
            )
        )
        if self.crowded is not None:
            hot_rows = (
                self.crowded if hot_rows is None else hot_rows.unionByName(self.crowded)
            )
            hot_keys = (
                self.crowded.select(*keys)
                if hot_keys is None
                else hot_keys.union(self.crowded.select(*keys))
            ).distinct()

        blocks = (
            F.broadcast(self.blocks)
            if self.n_blocks <= max_broadcast_blocks
            else self.blocks
        )
        joined = self._in_buckets(
            (
                keyed_probes
                if hot_keys is None
                else null_safe_join(keyed_probes, hot_keys, keys, "left_anti")
            ),
            blocks,
            how,
        )
        if hot_keys is not None:
            joined = joined.unionByName(
                null_safe_join(
                    null_safe_join(keyed_probes, hot_keys, keys, "left_semi"),
                    hot_rows,
                    keys,
                    how,
                )
            )
        return (
            joined
            if how == "inner"
            else joined.unionByName(null_key_probes, allowMissingColumns=True)
        )

    def _in_buckets(self, probes: DataFrame, blocks: DataFrame, how: str) -> DataFrame:
        key = F.col(self.key)
        stored_key = F.col("_stored_key")
        with_blocks = probes.withColumn(
            _BLOCK_COLUMN, block_index(self.key, F.lit(self.n_blocks))
        ).join(blocks, _BLOCK_COLUMN, how)
        passes_filter = set_bits(self.key, self.n_hashes) == self.n_hashes
        flagged_probes = with_blocks.select(
            *probes.columns, _BLOCK_COLUMN, passes_filter.alias("_passes")
        )
        stored_rows = self.rows.withColumnsRenamed(
            {self.key: "_stored_key", _BLOCK_COLUMN: "_stored_block"}
        )
        # Compare keys with >= and <=: an equality would make Spark shuffle both sides by block and key.
        # This stays cheap because a block holds only about 40 keys.
        join_condition = (
            (F.col(_BLOCK_COLUMN) == F.col("_stored_block"))
            & (key >= stored_key)
            & (key <= stored_key)
        )
        joined = flagged_probes.join(
            stored_rows, F.col("_passes") & join_condition, how
        )
        return joined.drop(_BLOCK_COLUMN, "_passes", "_stored_key", "_stored_block")
