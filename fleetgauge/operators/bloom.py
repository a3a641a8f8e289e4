"""Bloom filters stored as DataFrames, so a filter does not have to fit on a single machine.

These are *blocked* Bloom filters (Putze, Sanders and Singler, 2007): all bits for a key fall in one 512-bit block,
and each block is one row. Building is a grouped bitwise OR, probing is a single equi-join, and empty blocks are omitted.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.staging import materialize

N_HASHES = 5
ERROR_RATE = 0.005
OPERATIONS = {"union": "bitwiseOR", "intersection": "bitwiseAND", "xor": "bitwiseXOR"}

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
# Keys are distributed unevenly across blocks; the extra capacity compensates for the fuller ones.
_BLOCKING_OVERHEAD_FACTOR = 1.1
_FILTER_SPEC_COLUMNS = ["filter_name", "n_blocks", "n_hashes"]
_FILTERS_PER_PASS = 4096


def slots_per_key(error_rate: float, n_hashes: int) -> float:
    """Return the number of bits or counters per key needed for the given false positive rate."""
    if not 0 < error_rate < 1 or n_hashes < 1:
        raise ValueError(
            "a filter needs an error rate between 0 and 1 and at least one hash"
        )
    return -n_hashes / math.log(1 - error_rate ** (1 / n_hashes))


def _bit_positions(key: str, n_hashes: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.xxhash64(key), F.lit(i)), F.lit(_BLOCK_BITS)).cast("int")
        for i in range(n_hashes)
    ]


def block_index(key: str, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), n_blocks)


def set_bits(key: str, n_hashes: int) -> Column:
    """Count the key's set bits in a row joined to its block. A possible member has all ``n_hashes`` bits set."""
    words = F.array(*_WORD_COLUMNS)
    bits = [
        F.bit_get(words[F.shiftright(bit, 6)], bit % 64)
        for bit in _bit_positions(key, n_hashes)
    ]
    return F.coalesce(
        F.when(F.col(key).isNotNull(), reduce(add, bits, F.lit(0))), F.lit(0)
    )


def _with_block_no(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn("block_no", block_index(key, F.col("n_blocks")))


@dataclass(frozen=True)
class BloomFilters:
    """A set of named Bloom filters. ``shapes`` has one row of parameters per filter; ``blocks`` holds their bits."""

    shapes: DataFrame
    blocks: DataFrame
    n_hashes: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        name_col: str,
        key: str,
        error_rate: float = ERROR_RATE,
        n_hashes: int = N_HASHES,
        capacity: int | None = None,
    ) -> "BloomFilters":
        """Build one filter per value of ``name_col``, sized for its distinct key count.

        Pass ``capacity`` to give all filters the same size, which is required to combine them.
        """
        keys = rows.select(F.col(name_col).alias("filter_name"), key).dropna()
        n_keys = F.count_distinct(key) if capacity is None else F.max(F.lit(capacity))
        n_blocks = F.ceil(
            n_keys
            * (
                slots_per_key(error_rate, n_hashes)
                * _BLOCKING_OVERHEAD_FACTOR
                / _BLOCK_BITS
            )
        )
        shapes = keys.groupBy("filter_name").agg(
            F.greatest(n_blocks, F.lit(1)).alias("n_blocks")
        )
        shapes = materialize(shapes.withColumn("n_hashes", F.lit(n_hashes)))

        bits = _with_block_no(
            null_safe_join(keys, shapes, ["filter_name"]), key
        ).select(
            "filter_name",
            "block_no",
            F.explode(F.array(*_bit_positions(key, n_hashes))).alias("bit"),
        )
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit") % 64)
        words = [
            F.bit_or(
                F.when(F.shiftright("bit", 6) == word_index, mask).otherwise(0)
            ).alias(word)
            for word_index, word in enumerate(_WORD_COLUMNS)
        ]
        return cls(
            shapes, bits.groupBy("filter_name", "block_no").agg(*words), n_hashes
        )

    def only(self, name: str, new_name: str | None = None) -> "BloomFilters":
        """Select a single filter by name, optionally renaming it."""

        def select_filter(rows: DataFrame) -> DataFrame:
            return rows.where(F.col("filter_name") == name).withColumn(
                "filter_name", F.lit(new_name or name)
            )

        return BloomFilters(
            select_filter(self.shapes), select_filter(self.blocks), self.n_hashes
        )

    def combine(self, other: "BloomFilters", operation: str) -> "BloomFilters":
        """Return the union, intersection or XOR of filters with the same name. Missing filters are treated as empty."""
        if operation not in OPERATIONS:
            raise ValueError(
                f"operation must be one of {list(OPERATIONS)}, not {operation!r}"
            )
        shapes = self.shapes.unionByName(other.shapes).distinct()
        if (
            self.n_hashes != other.n_hashes
            or not shapes.groupBy("filter_name").count().where("count > 1").isEmpty()
        ):
            raise ValueError("filters of different shapes cannot be combined")

        def combine_word(word: str) -> Column:
            left, right = (
                F.bit_or(F.when(F.col("ours") == side, F.col(word)).otherwise(0))
                for side in (True, False)
            )
            return getattr(left, OPERATIONS[operation])(right).alias(word)

        all_blocks = self.blocks.withColumn("ours", F.lit(True)).unionByName(
            other.blocks.withColumn("ours", F.lit(False))
        )
        blocks = all_blocks.groupBy("filter_name", "block_no").agg(
            *map(combine_word, _WORD_COLUMNS)
        )
        return BloomFilters(
            shapes,
            blocks.where(F.exists(F.array(*_WORD_COLUMNS), lambda word: word != 0)),
            self.n_hashes,
        )

    def count_set_bits(
        self, rows: DataFrame, key: str, name: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the number of each key's bits that are set in the named filter."""
        selected = self.only(name)
        shape = selected.shapes.first()
        keyed_rows = _with_block_no(
            rows.withColumn("n_blocks", F.lit(shape["n_blocks"] if shape else 1)), key
        )
        joined = null_safe_join(
            keyed_rows, selected.blocks.drop("filter_name"), ["block_no"], "left"
        )
        return joined.select(
            *rows.columns, set_bits(key, self.n_hashes).alias(output_col)
        )

    def probe(
        self, rows: DataFrame, key: str, name: str, output_col: str = "maybe_member"
    ) -> DataFrame:
        """Flag keys that may be in the named filter. False positives are possible; false negatives are not."""
        return self.count_set_bits(rows, key, name, output_col).withColumn(
            output_col, F.col(output_col) == self.n_hashes
        )

    def probe_all(self, rows: DataFrame, key: str) -> DataFrame:
        """Probe every filter with every row, adding ``filter_name`` and ``maybe_member``.

        Filter shapes are attached to the rows as a scalar subquery holding at most a few thousand entries. Larger
        sets of filters are processed in multiple passes.
        """
        n_passes = max(1, math.ceil(self.shapes.count() / _FILTERS_PER_PASS))
        pass_no = F.pmod(F.xxhash64("filter_name"), F.lit(n_passes))
        shape_arrays = [
            self.shapes.where(pass_no == n)
            .agg(F.collect_list(F.struct(*_FILTER_SPEC_COLUMNS)))
            .scalar()
            for n in range(n_passes)
        ]
        passes = [
            rows.withColumn("shapes", shapes).select(*rows.columns, F.inline("shapes"))
            for shapes in shape_arrays
        ]
        keyed_rows = _with_block_no(reduce(DataFrame.union, passes), key)
        joined = null_safe_join(
            keyed_rows, self.blocks, ["filter_name", "block_no"], "left"
        )
        passes = set_bits(key, self.n_hashes) == self.n_hashes
        return joined.select("filter_name", *rows.columns, passes.alias("maybe_member"))
