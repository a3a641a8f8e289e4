"""Load input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.schemas import INPUT_TABLE_SCHEMAS
from fleetgauge.sources.table import Table


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, or the stored table ``<name>`` if a job has written one there.

    Set ``spread`` for jobs with expensive per-row work: a Parquet input with fewer partitions than the cluster has
    cores is repartitioned to one partition per core. Larger inputs are not shuffled.
    """
    stored_table = Table(spark, f"{data_dir}/{name}")
    if stored_table.exists():
        return stored_table.read().select(
            *StructType.fromDDL(INPUT_TABLE_SCHEMAS[name]).names
        )
    df = spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )
    cores = spark.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, df.columns[0])
    return df
