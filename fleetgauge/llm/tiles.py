"""Key salting that splits groups into bounded-size tiles, spreading comparisons within a large group across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import stage
from fleetgauge.plans.joins import null_safe_join


@dataclass(frozen=True)
class Tiles:
    """Salted groups of items.

    ``rows`` holds each tile's keys, ``slot`` (the salt) and ``items``. ``crowded`` holds the skewed groups that need
    more than one slot.
    """

    keys: Sequence[str]
    rows: DataFrame
    crowded: DataFrame

    @classmethod
    def cut(
        cls, df: DataFrame, keys: Sequence[str], item: Column, tile_size: int
    ) -> "Tiles":
        """Hash-partition each group's items, which must be distinct, into tiles of about ``tile_size`` items."""
        salt_counts = df.groupBy(*keys).agg(
            F.ceil(F.count("*") / tile_size).alias("n_slots")
        )
        skewed_groups = stage(salt_counts.where("n_slots > 1"))
        salted = _with_salt_count(df, skewed_groups, keys).withColumn(
            "slot", F.pmod(F.xxhash64(item), F.col("n_slots"))
        )
        return cls(
            keys,
            stage(
                salted.groupBy(*keys, "slot").agg(F.collect_list(item).alias("items"))
            ),
            skewed_groups,
        )

    def meet(self, probes: DataFrame) -> DataFrame:
        """Join each probe row to every tile with the same keys, adding the tile's ``slot`` and ``items``."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_slots") - 1))
        replicated = _with_salt_count(probes, self.crowded, self.keys).withColumn(
            "slot", all_salts
        )
        return null_safe_join(
            replicated.drop("n_slots"), self.rows, [*self.keys, "slot"]
        )


def _with_salt_count(
    df: DataFrame, skewed_groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return null_safe_join(df, skewed_groups, keys, "left").fillna({"n_slots": 1})
