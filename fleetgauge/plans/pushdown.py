"""Bounded-size pushdown predicates that let Parquet scans skip data a join would drop. They allow false positives."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# With up to this many literals, Spark's generated comparison code is small enough to compile efficiently.
MAX_LITERALS = 256
_MAX_RANGES = 32
# Longer IN lists are pushed down to Parquet pages only as a min/max range.
_MAX_IN_LIST_SIZE = 10


def build_period_predicate(
    time_col: str, period_starts: Sequence[int], period_length: int
) -> Column:
    """Build a predicate matching timestamps in the given periods. Only the widest gaps between them are excluded."""
    if not period_starts:
        return F.lit(False)
    gaps = [
        (start + period_length - 1, next_start)
        for start, next_start in pairwise(sorted(period_starts))
        if start + period_length < next_start
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [
            min(period_starts),
            min(max(period_starts) + period_length, 2**63) - 1,
            *(bound for gap in widest_gaps for bound in gap),
        ]
    )
    return reduce(
        or_,
        [
            F.col(time_col).between(low, high)
            for low, high in zip(bounds[::2], bounds[1::2])
        ],
    )


def build_in_predicate(col_name: str, literals: Sequence[str]) -> Column:
    """Build a predicate matching any of the SQL literals, in a form that lets Parquet skip pages with no match."""

    def build_in_sql(values: Sequence[str]) -> str:
        if len(values) <= _MAX_IN_LIST_SIZE:
            return f"`{col_name}` IN ({', '.join(values)})" if values else "false"
        return f"({build_in_sql(values[: len(values) // 2])} OR {build_in_sql(values[len(values) // 2 :])})"

    predicate = F.expr(build_in_sql(sorted(set(literals) - {"NULL"})))
    return predicate | F.col(col_name).isNull() if "NULL" in literals else predicate


def to_sql_string_literal(col_name: str) -> Column:
    """Format a string column as a SQL literal, hex-encoded to preserve arbitrary bytes."""
    return F.coalesce(
        F.concat(F.lit("string(X'"), F.hex(col_name), F.lit("')")), F.lit("NULL")
    )
