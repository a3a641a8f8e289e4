"""Exact row numbers, ranks and order statistics that scale to any number of rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import integer_divide
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.running import RunningSum, running
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.sorted_files import (
    NumberedRows,
    number_sorted_scan,
    write_sorted,
)

# Each histogram bin is about three percent wide.
_BINS_PER_LOG_UNIT = 32


def with_global_position(
    rows: DataFrame, order: Sequence[Column | str]
) -> NumberedRows:
    """Assign global row numbers by ``order`` using a range-partitioned sort."""
    return number_sorted_scan(
        write_sorted(rows, order, new_scratch_path(rows.sparkSession, "sorted"))
    )


def with_descending_rank(
    rows: DataFrame, rankings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a 1-based descending rank for each named list of score columns. Ties are handled as in SQL ``RANK``."""
    result = rows
    for name, score_cols in rankings.items():
        score_counts = running(
            rows.groupBy(*score_cols).count(),
            [],
            score_cols,
            ahead=RunningSum("count", inclusive=False, backward=True),
        )
        result = null_safe_join(
            result,
            score_counts.select(
                *score_cols, (F.coalesce("ahead", F.lit(0)) + 1).alias(name)
            ),
            score_cols,
        )
    return result


def compute_values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute ``n_samples`` and the exact values at the given ranks for each key.

    Each function in ``rank_fns`` maps the group size to a 1-based rank in ascending order. Unlike
    the built-in exact percentiles, this never holds a group's values in memory.
    """
    counts = rows.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    ranked = running(
        counts,
        keys,
        [value_col],
        up_to=RunningSum("count"),
        from_here=RunningSum("count", backward=True),
    )
    group_size = F.col("up_to") + F.col("from_here") - F.col("count")
    aggregates = [
        F.min(F.when(F.col("up_to") >= rank_fn(group_size), F.col(value_col))).alias(
            name
        )
        for name, rank_fn in rank_fns.items()
    ]
    return ranked.groupBy(*keys).agg(F.sum("count").alias("n_samples"), *aggregates)


def compute_exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of finite values per key, averaging the middle two if the count is even.

    A log-scale histogram, which has a bounded number of bins, locates the bins that contain the middle values. Only
    the values in those bins are ranked.
    """
    value = F.col(value_col)
    group_size = F.col("_size")
    cumulative_count = F.col("_up_to")
    median_ranks = {
        "lower": integer_divide(group_size + 1, 2),
        "upper": integer_divide(group_size, 2) + 1,
    }
    bin_index = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned = rows.where(value.isNotNull()).select(
        *keys, value_col, bin_index.alias("_band")
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_band")
    key_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_bins = (
        binned.groupBy(*keys, "_band")
        .count()
        .withColumns(
            {
                "_up_to": F.sum("count").over(cumulative_window),
                "_size": F.sum("count").over(key_window),
            }
        )
        .where(
            (cumulative_count >= median_ranks["lower"])
            & (cumulative_count - F.col("count") < median_ranks["upper"])
        )
        .select(
            *keys,
            "_band",
            "_size",
            F.min(cumulative_count - F.col("count")).over(key_window).alias("_below")
        )
    )
    rank_fns = {
        name: lambda _, rank=rank: rank - F.col("_below")
        for name, rank in median_ranks.items()
    }
    middle_values = compute_values_at_ranks(
        null_safe_join(binned, median_bins, [*keys, "_band"]),
        [*keys, "_size", "_below"],
        value_col,
        rank_fns,
    )
    return middle_values.select(
        *keys, (F.col("lower") / 2 + F.col("upper") / 2).alias("median")
    )
