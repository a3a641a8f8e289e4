"""Helpers for reading a corpus, building document keys and staging intermediate results."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.plans.staging import materialize
from fleetgauge.session import session_settings

WHITE_SPACE = r"\x20\x09-\x0D"
# Each Arrow batch sent to Python is held in several off-heap copies, so small batches save a lot of memory.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_INPUT_BYTES_PER_FILE = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def ensure_min_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition a stored table that has fewer partitions than the cluster has cores; otherwise return it as is."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(n_cores) if docs.rdd.getNumPartitions() < n_cores else docs


def compact_small_output(rows: DataFrame) -> DataFrame:
    """Repartition the result of a small input to avoid writing one tiny file per shuffle partition.

    Adaptive query execution already coalesces partitions, so this only applies when that is disabled.
    """
    spark = rows.sparkSession
    aqe_flags = ("enabled", "coalescePartitions.enabled")
    if all(
        spark.conf.get(f"spark.sql.adaptive.{name}") == "true" for name in aqe_flags
    ):
        return rows
    plan_leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(plan_leaves.apply(i).stats().sizeInBytes())
        for i in range(plan_leaves.size())
    )
    n_files = max(
        spark.sparkContext.defaultParallelism, n_bytes // _INPUT_BYTES_PER_FILE
    )
    return (
        rows.repartition(n_files)
        if n_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
        else rows
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory, then clean up the upstream shuffle files."""
    with session_settings(
        rows.sparkSession, SMALL_ARROW_BATCH_CONF | _SHUFFLE_CLEANUP_CONF
    ):
        return materialize(compact_small_output(rows))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return a key that distinguishes documents even if their IDs are null or duplicated. Sorts by ID, nulls last."""
    id_is_null = F.col("doc_id").isNull().alias("no_id")
    return F.struct(
        id_is_null,
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``n_folds`` equals ``fold``. A null ID belongs to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


class PassthroughColumns:
    """Input columns to carry through a transformation, except those in ``exclude``, which new columns will replace.

    ``hidden`` selects them under aliases that avoid collisions with intermediate columns, and ``restored`` selects
    them under their original names again.
    """

    def __init__(self, rows: DataFrame, exclude: Iterable[str] = ()):
        excluded_names = {name.lower() for name in exclude}
        self.aliases = {
            name: f"carried_{i}"
            for i, name in enumerate(rows.columns)
            if name.lower() not in excluded_names
        }
        self.plain = [
            F.col("`" + name.replace("`", "``") + "`") for name in self.aliases
        ]
        self.hidden = [
            column.alias(alias)
            for column, alias in zip(self.plain, self.aliases.values())
        ]
        self.restored = [
            F.col(alias).alias(name) for name, alias in self.aliases.items()
        ]

    def first_rows(self, rows: DataFrame, key: str, *order_by: str) -> DataFrame:
        """Keep the first row per ``key`` in ``order_by`` order, breaking ties on the passthrough columns."""
        # Sort by a hash of the text, since sorting by the text itself would shuffle a second copy of it.
        tie_breakers = [
            F.col(alias).cast("string")
            for name, alias in self.aliases.items()
            if name != "text"
        ]
        tie_breakers.append(F.xxhash64(self.aliases["text"]))
        row_number = F.row_number().over(
            Window.partitionBy(key).orderBy(*order_by, *tie_breakers)
        )
        return rows.withColumn("place", row_number).where("place = 1").drop("place")
