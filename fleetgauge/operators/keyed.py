"""Operations on keyed datasets: merges, range scans, positional access and lookups."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import matching_labels
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.running import NearestNonNull, running
from fleetgauge.plans.staging import materialize
from fleetgauge.sources.sorted_files import NumberedRows, write_sorted


def sort_merge(
    inputs: Sequence[DataFrame], sort_cols: Sequence[str], output_dir: str
) -> DataFrame:
    """Merge datasets into globally sorted files, keeping duplicates, and return a DataFrame over those files.

    All rows are shuffled once. To add rows to an already sorted dataset, see ``SortedDataset.merge``.
    """
    return write_sorted(reduce(DataFrame.unionByName, inputs), sort_cols, output_dir)


def scan_key_range(
    df: DataFrame, key: str, begin: object = None, end: object = None
) -> DataFrame:
    """Return rows with ``begin <= key < end``. On sorted files, Parquet statistics prune data outside the range."""
    if begin is not None:
        df = df.where(F.col(key) >= begin)
    return df if end is None else df.where(F.col(key) < end)


def rows_by_position(numbered: NumberedRows, begin: int, end: int) -> DataFrame:
    """Return rows with ``begin <= position < end``."""
    return scan_key_range(numbered.rows, "position", begin, end)


def get_key_profile(numbered: NumberedRows) -> DataFrame:
    """Return the first, middle and last rows, labeled in the ``role`` column."""
    last_position = numbered.n_rows - 1
    positions = {"first": 0, "middle": last_position // 2, "last": last_position}
    roles = matching_labels(
        {role: F.col("position") == position for role, position in positions.items()}
    )
    return numbered.rows.where(F.col("position").isin(*positions.values())).withColumn(
        "role", F.explode(roles)
    )


def asof_join(
    left: DataFrame, right: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add to each left row the nearest right rows at or ``before`` and at or ``after`` its key, as structs.

    ``right`` must be unique on ``by`` and ``key``, and nulls in those columns never match. Both sides are unioned
    and sorted, then right rows are forward- and backward-filled, which avoids generating candidate pairs.
    """
    join_keys = [*by, key]
    right_struct = F.struct(*[name for name in right.columns if name not in by])
    right_rows = right.dropna(subset=join_keys).select(
        *join_keys, right_struct.alias("_entry")
    )
    # Right rows have a null ``_tie``, so they sort first. For left rows, it lets a hot key span range partitions.
    combined = left.withColumn("_tie", F.xxhash64(*left.columns)).unionByName(
        right_rows, allowMissingColumns=True
    )
    filled = running(
        combined,
        by,
        [key, "_tie"],
        before=NearestNonNull("_entry"),
        after=NearestNonNull("_entry", backward=True),
    )
    before = F.col("before")
    after = F.when(before[key] == F.col(key), before).when(
        F.col(key).isNotNull(), F.col("after")
    )
    return filled.where(F.col("_entry").isNull()).select(
        *left.columns, before, after.alias("after")
    )


class LookupResult(NamedTuple):
    present: DataFrame
    absent: DataFrame


def lookup_join(probes: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join the probe rows to the lookup table and add a ``found`` flag. Null keys never match."""
    flagged = lookup_df.where(F.col(key).isNotNull()).select(
        F.lit(True).alias("found"), "*"
    )
    return null_safe_join(probes, flagged, [key], "left").fillna({"found": False})


def split_lookup(probes: DataFrame, lookup_df: DataFrame, key: str) -> LookupResult:
    """Run the lookup join once and split the result into matched and unmatched rows."""
    joined = materialize(lookup_join(probes, lookup_df, key))
    return LookupResult(joined.where("found"), joined.where(~F.col("found")))
