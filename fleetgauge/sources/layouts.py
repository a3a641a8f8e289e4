"""Partitioning schemes that map table rows to directories."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.times import (
    DAY_MS,
    MIN_DATE_MS,
    HOUR_MS,
    MAX_DATE_MS,
    utc_date,
)


class Layout:
    """Base layout for an unpartitioned table: a single partition with an empty name."""

    def columns(self) -> dict[str, Column]:
        """Return the partition column expressions, one per directory level."""
        return {}

    def partition(self) -> Column:
        """Return each row's partition name, such as ``day=2024-10-04/hour=01``."""
        return F.concat_ws(
            "/",
            *[
                F.concat(F.lit(f"{name}="), value)
                for name, value in self.columns().items()
            ],
        )

    def of_key(self) -> "Layout":
        """Return the layout of the innermost partition levels, which are used for key lookups."""
        return self


@dataclass(frozen=True)
class HashPartitioning(Layout):
    """Partition by hash bucket of the key, so a row can be located from its key alone."""

    key: Sequence[str]
    n_buckets: int

    def columns(self) -> dict[str, Column]:
        return {
            "bucket": F.pmod(F.xxhash64(*self.key), F.lit(self.n_buckets)).cast(
                "string"
            )
        }


@dataclass(frozen=True)
class DatePartitioning(Layout):
    """Partition by the UTC date of a time column.

    ``hourly`` adds hour subpartitions, which keeps frequent upserts small. ``buckets`` adds hash subpartitions, for
    key lookups where the timestamp is unknown.
    """

    time_col: str
    hourly: bool = False
    buckets: HashPartitioning | None = None

    def columns(self) -> dict[str, Column]:
        clamped_ms = F.least(
            F.greatest(F.col(self.time_col), F.lit(MIN_DATE_MS)), F.lit(MAX_DATE_MS)
        )
        columns = {"day": utc_date(clamped_ms)}
        if self.hourly:
            columns["hour"] = F.lpad(
                F.floor(F.pmod(clamped_ms, F.lit(DAY_MS)) / HOUR_MS).cast("string"),
                2,
                "0",
            )
        return columns | (self.buckets.columns() if self.buckets else {})

    def of_key(self) -> Layout:
        return self.buckets or self

    def partition_at(self, time_ms: int) -> str:
        """Return the partition name for a timestamp, excluding the bucket. Names sort chronologically."""
        clamped_ms = min(max(time_ms, MIN_DATE_MS), MAX_DATE_MS)
        timestamp = datetime(1970, 1, 1) + timedelta(milliseconds=clamped_ms)
        day_partition = f"day={timestamp.date().isoformat()}"
        return (
            f"{day_partition}/hour={timestamp.hour:02d}"
            if self.hourly
            else day_partition
        )


@dataclass(frozen=True)
class ValuePartitioning(Layout):
    """Partition by named SQL expressions, one level each. Values must be low-cardinality plain words or numbers."""

    levels: Mapping[str, str]

    def columns(self) -> dict[str, Column]:
        return {
            name: F.expr(expression).cast("string")
            for name, expression in self.levels.items()
        }
