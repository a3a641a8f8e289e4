"""Materialize intermediate results to avoid recomputing them."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetgauge.session import new_scratch_path


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back, using the ``reader`` session if given.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps column pruning and
    accurate size statistics for join planning.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column, reader: SparkSession | None = None
) -> tuple[DataFrame, list]:
    """Call :func:`materialize` and also return ``aggregates``, observed during the write to avoid an extra scan."""
    observation = Observation()
    metrics = {f"_{i}": value for i, value in enumerate(aggregates)}
    materialized = materialize(
        rows.observe(
            observation, *[value.alias(name) for name, value in metrics.items()]
        ),
        reader,
    )
    return materialized, [observation.get[name] for name in metrics]


def with_non_inlined_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression the optimizer will not inline into downstream filters."""
    return rows.withColumn(name, F.explode_outer(F.array(value)))
