"""Isolate hot keys so that the remaining keys can use a cheaper plan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.staging import materialize

# A single task can easily process a group of this many rows.
MAX_ROWS_IN_TASK = 50_000
# Up to this many hot keys are broadcast; larger sets are materialized and joined.
MAX_BROADCAST_KEYS = 10_000

DataFrameTransform = Callable[[DataFrame], DataFrame]


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int, weight: Column | None = None
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows, or None if there are none.

    Group sizes are computed eagerly, scanning only the key columns. Pass ``weight`` to account for rows that will
    be exploded into many.
    """
    group_size = F.count("*") if weight is None else F.sum(weight)
    hot_keys = (
        rows.groupBy(*keys)
        .agg(group_size.alias("_size"))
        .where(F.col("_size") > max_rows)
        .select(*keys)
    )
    collected_keys = hot_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected_keys) > MAX_BROADCAST_KEYS:
        return materialize(hot_keys)
    return (
        F.broadcast(rows.sparkSession.createDataFrame(collected_keys, hot_keys.schema))
        if len(collected_keys)
        else None
    )


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    small: DataFrameTransform,
    large: DataFrameTransform,
    weight: Column | None = None,
) -> DataFrame:
    """Apply ``small`` to groups of up to ``max_rows`` rows and ``large`` to the rest, then union the results.

    The two transforms must be logically equivalent; only ``small`` may process an entire group in one task.
    """
    if (hot_keys := find_hot_keys(rows, keys, max_rows, weight)) is None:
        return small(rows)
    normal_rows, hot_rows = (
        null_safe_join(rows, hot_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return small(normal_rows).unionByName(large(hot_rows))
