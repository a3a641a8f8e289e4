"""Select first, last and top-N rows. Each task reduces its rows before the shuffle, so hot keys add no extra cost."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_fn: Callable
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in rows.columns if name not in keys])
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    # This is a sort-based aggregate; grouping by the hash first avoids most string comparisons.
    selected = rows.groupBy(F.xxhash64(*keys), *keys).agg(
        agg_fn(non_key_struct, sort_key).alias("_row")
    )
    return selected.select(
        *[
            name if name in keys else F.col("_row")[name].alias(name)
            for name in rows.columns
        ]
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order``."""
    return _select_row_per_key(rows, keys, order, F.max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order``."""
    return _select_row_per_key(rows, keys, order, F.min_by)


def validate_limit(limit: int) -> int:
    if limit < 1:
        raise ValueError(f"a limit must be at least 1, not {limit}")
    return limit


def top(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``position``. The unpartitioned window runs after the limit."""
    top_rows = rows.orderBy(*order).limit(validate_limit(limit))
    return top_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key with a 1-based ``position``."""
    numbered = rows.withColumn(
        "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.where(F.col("position") <= validate_limit(limit))
