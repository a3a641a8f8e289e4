"""Save and load membership filters together with their sizing parameters."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.bloom import BloomFilters
from fleetgauge.operators.counting_filter import CountingFilter
from fleetgauge.sources.table import Table


def save_bloom_filters(filters: BloomFilters, path: str) -> BloomFilters:
    """Save the filters and return them reloaded. Shapes and blocks share one table, so they update atomically."""
    spark = filters.blocks.sparkSession
    df = filters.shapes.unionByName(filters.blocks, allowMissingColumns=True)
    Table(spark, path).replace(df, {"n_hashes": filters.n_hashes})
    return load_bloom_filters(spark, path)


def load_bloom_filters(spark: SparkSession, path: str) -> BloomFilters:
    table = Table(spark, path)
    df = table.read()
    is_shape = F.col("block_no").isNull()
    shapes_df = df.where(is_shape).select("filter_name", "n_blocks", "n_hashes")
    return BloomFilters(
        shapes_df,
        df.where(~is_shape).drop("n_blocks", "n_hashes"),
        table.notes()["n_hashes"],
    )


def save_counting_filter(counting_filter: CountingFilter, path: str) -> CountingFilter:
    """Save the counting filter and return it reloaded from storage."""
    spark = counting_filter.counters.sparkSession
    Table(spark, path).replace(
        counting_filter.counters,
        {"n_slots": counting_filter.n_slots, "n_hashes": counting_filter.n_hashes},
    )
    return load_counting_filter(spark, path)


def load_counting_filter(spark: SparkSession, path: str) -> CountingFilter:
    table = Table(spark, path)
    return CountingFilter(table.read(), **table.notes())
