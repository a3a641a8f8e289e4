"""Equi-join for join keys that may be skewed or null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality.

    The keys must have the same names and types on both sides, and ``how`` must be inner or a left join variant.

    Adaptive query execution splits a skewed partition of ``left`` only if both sides come directly from a shuffle,
    which is not true of a side that was just grouped by the keys. Adding the key hash to the join condition forces
    a separate shuffle on each side. It also lets the sort compare a number first, which matters for IDs with a long
    common prefix. Spark still broadcasts ``right`` when its measured size is small enough.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.xxhash64(*keys) == F.xxhash64(*aliases.values())
    for key, alias in aliases.items():
        condition &= F.col(key).eqNullSafe(F.col(alias))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
