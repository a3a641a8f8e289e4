"""Summaries of integer values that can be stored and merged later: exact moments and a KLL quantile sketch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.statistics import PERCENTILES

# ``squares`` is the sum of squared deviations from the mean, which is numerically stable even for large values.
SUMMARY_SCHEMA = "n_samples bigint, mean_value double, squares double, min_value bigint, max_value bigint, sketch binary"
# The sketch is exact up to this many values. Beyond that, the rank error is at most 0.02 percent with 99 percent
# confidence, a fifth of the p99 tolerance, and the sketch retains about three times this many values.
SKETCH_SIZE = 16_384


def summarize(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``value`` into one summary per key."""
    return samples.groupBy(*keys).agg(
        F.count("*").alias("n_samples"),
        F.avg("value").alias("mean_value"),
        (F.var_pop("value") * F.count("*")).alias("squares"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.kll_sketch_agg_bigint("value", SKETCH_SIZE).alias("sketch"),
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the summaries of each key into one. The input has one row per period, not per sample."""
    n = F.col("n_samples")
    mean = F.col("mean_value")
    key_window = Window.partitionBy(*keys)
    with_pooled_mean = summaries.withColumn(
        "centre", F.sum(n * mean).over(key_window) / F.sum(n).over(key_window)
    )
    return with_pooled_mean.groupBy(*keys).agg(
        F.sum(n).alias("n_samples"),
        F.first("centre").alias("mean_value"),
        F.sum(F.col("squares") + n * (mean - F.col("centre")) ** 2).alias("squares"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    )


def with_stddev_and_percentiles(summaries: DataFrame) -> DataFrame:
    """Add the sample standard deviation (0 for one sample) and the percentiles, which are always observed values."""
    stddev = F.sqrt(F.col("squares") / F.greatest(F.col("n_samples") - 1, F.lit(1)))
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in PERCENTILES])
    )
    percentiles = {f"p{percent}": quantiles[i] for i, percent in enumerate(PERCENTILES)}
    return summaries.withColumns({"stddev_value": stddev, **percentiles})
