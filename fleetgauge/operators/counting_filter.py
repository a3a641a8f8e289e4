"""A DataFrame-backed counting Bloom filter that supports inserts and deletes and estimates counts without storing keys."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.bloom import N_HASHES, slots_per_key

# Estimates saturate at the maximum value of a 4-bit counter.
MAX_ESTIMATE = 15
ERROR_RATE = 0.001


def _explode_slots(key: str, n_slots: int, n_hashes: int) -> Column:
    slots = [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(n_slots)) for i in range(n_hashes)]
    return F.explode(F.array_distinct(F.array(*slots))).alias("slot")


@dataclass(frozen=True)
class CountingFilter:
    """A counting Bloom filter. ``counters`` holds the ``slot`` and net ``count`` of every non-zero counter."""

    counters: DataFrame
    n_slots: int
    n_hashes: int

    @classmethod
    def build(
        cls,
        changes: DataFrame,
        key: str,
        capacity: int,
        error_rate: float = ERROR_RATE,
        n_hashes: int = N_HASHES,
    ) -> "CountingFilter":
        """Build a filter sized for ``capacity`` distinct keys and apply ``changes`` to it."""
        n_slots = math.ceil(max(capacity, 1) * slots_per_key(error_rate, n_hashes))
        empty_counters = changes.sparkSession.range(0).select(
            F.col("id").alias("slot"), F.col("id").alias("count")
        )
        return cls(empty_counters, n_slots, n_hashes).updated(changes, key)

    def updated(self, changes: DataFrame, key: str) -> "CountingFilter":
        """Add each row's signed ``change`` to its key's counters. Sums are not capped, so order does not matter."""
        deltas = changes.where(F.col("change") != 0).select(
            _explode_slots(key, self.n_slots, self.n_hashes), "change"
        )
        counters = (
            self.counters.union(deltas)
            .groupBy("slot")
            .agg(F.sum("count").alias("count"))
        )
        return replace(self, counters=counters.where(F.col("count") != 0))

    def estimate(self, keys: DataFrame, key: str) -> DataFrame:
        """Return each distinct row with its key's ``estimate``, capped at ``MAX_ESTIMATE``.

        The estimate is the minimum of the key's counters, which never undercounts.
        """
        counts = keys.select(
            "*", _explode_slots(key, self.n_slots, self.n_hashes)
        ).join(self.counters, "slot", "left")
        min_count = F.least(F.min(F.coalesce("count", F.lit(0))), F.lit(MAX_ESTIMATE))
        return counts.groupBy(*keys.columns).agg(
            min_count.cast("int").alias("estimate")
        )
