"""Streaming tables where the cost of a micro-batch scales with the batch size rather than the table size."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetgauge.functions.times import MINUTE_MS, period_start
from fleetgauge.plans.picking import last_per_key
from fleetgauge.plans.pushdown import build_period_predicate
from fleetgauge.sources.table import Partitions, Table, write_number


@dataclass(frozen=True)
class ChangeLog(Table):
    """An append-only table that is deduplicated by key on read.

    Reads keep the row with the greatest ``newest_by``, breaking ties by latest write. Keys must be unique per write.
    """

    newest_by: Sequence[str] = ()

    def upsert(
        self,
        df: DataFrame,
        stale: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> Table:
        if stale is not None:
            raise ValueError("a change log cannot remove keys")
        return self.append(df, notes=notes)

    def changes(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the rows as written, including superseded versions. This never shuffles."""
        return super()._rows(*self._chosen(partitions))

    def _rows(self, partitions: Partitions, schema: StructType) -> DataFrame:
        changes_df = super()._rows(
            partitions, StructType([*schema, StructField("_revision", LongType())])
        )
        if all(len(write_ids) == 1 for write_ids in partitions.values()):
            return changes_df
        return last_per_key(changes_df, self.keys, [*self.newest_by, "_revision"])

    def _write(self, df: DataFrame, write_id: str | None = None) -> str:
        write_id = write_id or self._next_write()
        return super()._write(
            df.withColumn("_revision", F.lit(write_number(write_id)).cast("bigint")),
            write_id,
        )


@dataclass(frozen=True)
class MinutePartitionedTable(Table):
    """A date-partitioned table whose keys determine the minute. Its ``order`` should start with the time column."""

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the rows in and around the minutes present in ``df``. Predicate pushdown skips the rest of each hour."""
        time_col = self.layout.time_col
        minutes_df = df.select(period_start(time_col, MINUTE_MS)).distinct()
        minutes = (
            [start_ms for (start_ms,) in minutes_df.collect()]
            if self.partitions()
            else []
        )
        return self.read(map(self.layout.partition_at, minutes)).where(
            build_period_predicate(time_col, minutes, MINUTE_MS)
        )
