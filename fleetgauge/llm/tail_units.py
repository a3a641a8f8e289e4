"""Long-tail units of a clustering, outside its bounded head. Their classes stay in a DataFrame, so no task holds them all."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import stage
from fleetgauge.plans.joins import null_safe_join

TAIL_PAIRS_SCHEMA = "first long, second long, n long"
TAIL_CLASSES_SCHEMA = "unit long, word_class long"
_PAIR_COLUMNS = ("first", "second")


@dataclass(frozen=True)
class Tail:
    """The ``classes`` of the tail units, and the ``pairs`` containing a tail unit, labelled with both sides' classes."""

    classes: DataFrame
    pairs: DataFrame

    @classmethod
    def of(
        cls, pairs: DataFrame, classes: DataFrame, head_classes: np.ndarray
    ) -> "Tail":
        """Relabel ``pairs`` with classes. Only tail units are joined, so frequent words never become skewed join keys."""

        @F.arrow_udf("long")
        def lookup_head_class(units: pa.Array) -> pa.Array:
            return pa.array(
                head_classes.take(units.to_numpy(), mode="clip"), pa.int64()
            )

        def label_pairs(df: DataFrame, *tail_sides: str) -> DataFrame:
            for side in _PAIR_COLUMNS:
                df = df.where(
                    (F.col(side) >= len(head_classes)) == (side in tail_sides)
                )
            for side in tail_sides:
                df = null_safe_join(df, classes.toDF(side, f"{side}_class"), [side])
            return df.withColumns(
                {
                    f"{side}_class": lookup_head_class(side)
                    for side in _PAIR_COLUMNS
                    if side not in tail_sides
                }
            )

        classes, unlabelled = stage(classes), pairs.select(*_PAIR_COLUMNS, "n")
        both_in_tail = label_pairs(unlabelled, *_PAIR_COLUMNS)
        return cls(
            classes,
            stage(
                both_in_tail.unionByName(label_pairs(unlabelled, "first")).unionByName(
                    label_pairs(unlabelled, "second")
                )
            ),
        )

    def class_pairs(self, n_classes: int) -> DataFrame:
        """Return each pair's count ``n`` and ``cell``, its row-major index in the class-by-class matrix."""
        return self.pairs.select(
            (F.col("first_class") * n_classes + F.col("second_class")).alias("cell"),
            "n",
        )

    def neighbours(self, n_classes: int) -> DataFrame:
        """Explode each pair into one row per ``unit``. ``kind`` is the other unit's class, or ``n_classes`` for a self-pair."""

        def build_neighbour_struct(side: str, other: str):
            neighbour_class = F.when(F.col(side) == F.col(other), n_classes).otherwise(
                F.col(f"{other}_class")
            )
            return F.struct(
                F.col(side).alias("unit"),
                F.lit(side == "first").alias("forward"),
                neighbour_class.alias("kind"),
            )

        return self.pairs.select(
            F.inline(
                F.array(
                    build_neighbour_struct("first", "second"),
                    build_neighbour_struct("second", "first"),
                )
            ),
            "n",
        )
