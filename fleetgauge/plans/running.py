"""Running totals and forward or backward fills that avoid processing an entire key in one task.

A standard window sorts all rows of a key in one partition. Here each key is split into ordered buckets. Partial
aggregates, one per bucket, are accumulated across the buckets and then seed a standard window within each bucket.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fleetgauge.functions.numbers import to_column
from fleetgauge.plans.staging import materialize

_STEPS_PER_CHUNK = 4096


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """An aggregate over the preceding rows of a key, or over the following rows if ``backward``.

    The current row is included if ``inclusive``. Nulls are ignored, and the result is null if no values remain.
    """

    value: Column | str
    inclusive: bool = True
    backward: bool = False

    # Whether ``summary`` takes the output of ``gather`` instead of the raw input values.
    summarizes_results = False

    @abstractmethod
    def gather(self, rows: DataFrame, name: str, frame: WindowSpec) -> DataFrame:
        """Replace the column ``name`` with its aggregate over the window frame."""

    @abstractmethod
    def summary(self, value: Column, sort_key: Column) -> Column:
        """Return a partial aggregate that reduces all values in a bucket to a single equivalent value."""


class RunningSum(RunningAggregate):
    """A cumulative sum."""

    def gather(self, rows: DataFrame, name: str, frame: WindowSpec) -> DataFrame:
        return rows.withColumn(name, F.sum(name).over(frame))

    def summary(self, value: Column, sort_key: Column) -> Column:
        return F.sum(value)


class NearestNonNull(RunningAggregate):
    """The nearest non-null value: a forward fill, or a backward fill if ``backward``."""

    def gather(self, rows: DataFrame, name: str, frame: WindowSpec) -> DataFrame:
        return rows.withColumn(name, F.last(name, ignorenulls=True).over(frame))

    def summary(self, value: Column, sort_key: Column) -> Column:
        return (F.min_by if self.backward else F.max_by)(
            value, F.when(value.isNotNull(), sort_key)
        )


class Balance(NearestNonNull):
    """A cumulative sum that restarts at the amount of each reset entry. Yields a struct with the sum in ``amount``."""

    summarizes_results = True

    @classmethod
    def entry(cls, amount: Column, resets: Column) -> "Balance":
        return cls(F.struct(amount.alias("amount"), resets.alias("resets")))

    def gather(self, rows: DataFrame, name: str, frame: WindowSpec) -> DataFrame:
        entry, total = F.col(name), F.col("_total")
        sum_before = (
            total - entry["amount"] if self.inclusive else F.coalesce(total, F.lit(0))
        )
        reset_offset = F.last(
            F.when(entry["resets"], sum_before), ignorenulls=True
        ).over(frame)
        balance = self.entry(
            total - F.coalesce(reset_offset, F.lit(0)), reset_offset.isNotNull()
        ).value
        with_total = rows.withColumn("_total", F.sum(entry["amount"]).over(frame))
        return with_total.withColumn(name, F.when(total.isNotNull(), balance)).drop(
            "_total"
        )


def _apply_window_aggregates(
    rows: DataFrame,
    carries: Mapping[str, RunningAggregate],
    partition_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    for name, agg in carries.items():
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if agg.backward else F.asc, order)
        )
        rows = agg.gather(
            rows,
            name,
            window.rowsBetween(Window.unboundedPreceding, 0 if agg.inclusive else -1),
        )
    return rows


def _with_hash_and_inputs(
    rows: DataFrame, keys: Sequence[str], carries: Mapping[str, RunningAggregate]
) -> DataFrame:
    # Sorting by the key hash first avoids most string comparisons in the window sorts.
    input_cols = {name: to_column(agg.value) for name, agg in carries.items()}
    return rows.withColumns({"_hash": F.xxhash64(F.lit(0), *keys), **input_cols})


def running_unsplit(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **carries: RunningAggregate,
) -> DataFrame:
    """Compute the same result as :func:`running` with standard windows, for keys known to have few rows."""
    return _apply_window_aggregates(
        _with_hash_and_inputs(rows, keys, carries), carries, ["_hash", *keys], order
    ).drop("_hash")


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    piece: Column | None = None,
    **carries: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate in ``carries``, computed per key by ``order``, which must have no ties.

    ``piece`` is a bucketing expression that must be non-decreasing in ``order`` and bound a key's rows per bucket,
    such as a time bucket when timestamps are unique. If omitted, the rows are range-partitioned and materialized,
    which costs an extra shuffle but gives balanced partitions for any data distribution.
    """
    rows = _with_hash_and_inputs(rows, keys, carries)
    keys = ["_hash", *keys]
    if piece is None:
        rows = materialize(
            rows.repartitionByRange(*keys, *order).withColumn(
                "_piece", F.spark_partition_id()
            )
        )
    else:
        rows = rows.withColumn("_piece", piece)
    bucket_keys = [*keys, "_piece"]

    within_bucket_aggs = {
        name: replace(agg, inclusive=True)
        for name, agg in carries.items()
        if agg.summarizes_results
    }
    bucket_summaries = (
        _apply_window_aggregates(rows, within_bucket_aggs, bucket_keys, order)
        .groupBy(*bucket_keys)
        .agg(
            *[
                agg.summary(F.col(name), F.struct(*order)).alias(name)
                for name, agg in carries.items()
            ]
        )
    )
    cross_bucket_aggs = {
        name: replace(agg, inclusive=False) for name, agg in carries.items()
    }
    initial_values = _apply_window_aggregates(
        bucket_summaries, cross_bucket_aggs, keys, ["_piece"]
    )
    initial_values = initial_values.where(
        reduce(or_, [F.col(name).isNotNull() for name in carries])
    )

    # A seed row sorts before its bucket for forward aggregates and after it for backward ones.
    seed_positions = sorted({1 if agg.backward else -1 for agg in carries.values()})
    seeds = initial_values.withColumn("_edge", F.explode(F.lit(seed_positions)))
    seeded = rows.withColumn("_edge", F.lit(0)).unionByName(
        seeds, allowMissingColumns=True
    )
    if piece is None and (n_ranges := len(rows.inputFiles())) > 1:
        # Use one task per materialized range. Hash partitioning so few IDs would cause skew through collisions.
        seeded = seeded.repartitionById(n_ranges, "_piece")
    aggregated = _apply_window_aggregates(
        seeded, carries, bucket_keys, ["_edge", *order]
    )
    return aggregated.where(F.col("_edge") == 0).drop("_hash", "_piece", "_edge")


def explode_range(
    rows: DataFrame, name: str, first: Column, last: Column, step: int = 1
) -> DataFrame:
    """Explode each row into one row per value of ``name`` from ``first`` to ``last``, or none if ``last`` is smaller.

    Very long ranges are split into chunks and repartitioned across all cores before they are exploded.
    """
    chunk_size = step * _STEPS_PER_CHUNK
    ranges = rows.withColumns({"_first": first, "_last": last}).where(
        F.col("_first") <= F.col("_last")
    )
    is_long = F.col("_last") - F.col("_first") >= chunk_size
    chunks = ranges.where(is_long).withColumn(
        "_first", F.explode(F.sequence("_first", "_last", F.lit(chunk_size)))
    )
    repartitioned = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "_first", "_last"
    )
    range_values = F.sequence(
        "_first",
        F.least(F.col("_first") + (chunk_size - step), "_last"),
        F.lit(step).cast("bigint"),
    )
    return (
        ranges.where(~is_long)
        .unionByName(repartitioned)
        .withColumn(name, F.explode(range_values))
        .drop("_first", "_last")
    )
