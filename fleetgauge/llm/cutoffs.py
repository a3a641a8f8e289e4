"""Find the exact k-th highest-scoring row without a full sort.

A quantile sketch estimates narrow score bounds. Exact counts above and below them verify that they contain the k-th
row; if not, the bounds are widened. Only the rows within the bounds are sorted.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetgauge.plans.ranking import with_global_position

QUANTILE_ACCURACY = 10_000
_BOUNDS_GROWTH_FACTOR = 4


class ScoreBounds(NamedTuple):
    """An inclusive score range, the exact row counts above and within it, and the number of attempts to find it."""

    low: int
    high: int
    n_above: int
    n_inside: int
    n_tries: int


def find_rank_bounds(
    df: DataFrame,
    score_col: str,
    rank: int,
    n_rows: int,
    accuracy: int = QUANTILE_ACCURACY,
) -> ScoreBounds:
    """Find bounds that contain the ``rank``-th highest of the ``n_rows`` scores. Scores must not be null.

    The first attempt is narrower than the sketch's worst-case error, which is rarely reached. The last attempt covers
    all scores.
    """
    if not 1 <= rank <= n_rows:
        raise ValueError(f"{n_rows} rows have no rank {rank}")
    score = F.col(score_col)
    target_quantile = 1 - (rank - 0.5) / n_rows
    margins = [0.5 / accuracy]
    while margins[-1] < 1:
        margins.append(margins[-1] * _BOUNDS_GROWTH_FACTOR)
    quantiles = [
        min(max(target_quantile + sign * margin, 0.0), 1.0)
        for margin in margins
        for sign in (-1, 1)
    ]
    approx_bounds, *min_max = df.agg(
        F.percentile_approx(score, quantiles, accuracy), F.min(score), F.max(score)
    ).first()
    endpoints = [*approx_bounds, *min_max]
    for n_tries, (low, high) in enumerate(
        dict.fromkeys(zip(endpoints[::2], endpoints[1::2])), 1
    ):
        n_above, n_below = df.agg(
            F.count_if(score > high), F.count_if(score < low)
        ).first()
        if n_above < rank <= n_rows - n_below:
            break
    return ScoreBounds(low, high, n_above, n_rows - n_above - n_below, n_tries)


def get_row_at_rank(
    df: DataFrame,
    score_col: str,
    tie_breakers: Sequence[str],
    rank: int,
    n_rows: int,
    accuracy: int = QUANTILE_ACCURACY,
) -> Row:
    """Return the score and ``tie_breakers`` of the ``rank``-th row by descending score, then ascending tie-breakers.

    The sort is distributed, so the bounds may contain many rows, for example when a third of all rows share a score.
    """
    bounds = find_rank_bounds(df, score_col, rank, n_rows, accuracy)
    candidates = df.where(F.col(score_col).between(bounds.low, bounds.high)).select(
        score_col, *tie_breakers
    )
    ranked = with_global_position(candidates, [F.desc(score_col), *tie_breakers]).rows
    return (
        ranked.where(F.col("position") == rank - bounds.n_above - 1)
        .drop("position")
        .first()
    )
