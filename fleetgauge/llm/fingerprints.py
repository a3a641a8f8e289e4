"""Weighted SimHash document fingerprints and Hamming-radius search over them.

Term weights do not depend on corpus statistics, so a text's fingerprint is stable across crawls.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgauge.llm.batches import make_elementwise_udf
from fleetgauge.llm.bit_votes import (
    FINGERPRINT_BITS,
    block_masks,
    hamming_distance,
    compute_simhash,
    mask_array,
)
from fleetgauge.llm.corpus import PassthroughColumns, stage
from fleetgauge.llm.tiles import Tiles
from fleetgauge.plans.joins import null_safe_join

MAX_HAMMING_DISTANCE = 3
# Lowercases A-Z and replaces ASCII punctuation with spaces.
_NORMALIZATION_TABLE = bytes(
    ord(" ") if chr(byte) in string.punctuation else byte for byte in range(256)
).lower()
_FULL_WEIGHT_BYTES = 12
_MEAN_BUCKET_SIZE = 16
_MAX_TABLES = 64


def term_fingerprint(text: Column | str) -> Column:
    """Return the 64-bit SimHash of a text's terms as a long, or 0 if the text is null or has no terms.

    Terms are words with ASCII case and punctuation normalized away. A term's weight increases with its log
    frequency and with its length, since short words tend to be common to all texts.
    """
    return make_elementwise_udf(lambda: _compute_fingerprint, "long")(
        F.coalesce(text, F.lit("")).cast("binary")
    )


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from each document's text."""
    return docs.withColumn("fingerprint", term_fingerprint("text"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


@dataclass(frozen=True)
class BlockTables:
    """Permuted-table index (Manku et al., 2007) that finds every fingerprint within a Hamming radius.

    Each fingerprint is split into ``radius + n_prefix_blocks`` blocks, so any match shares at least
    ``n_prefix_blocks`` of them. There is one table per combination of prefix blocks, bucketed by the values of
    those blocks. Fingerprints are deduplicated, and oversized buckets are split into tiles.
    """

    radius: int
    masks: list[int]
    tiles: Tiles

    @classmethod
    def build(
        cls,
        fingerprints: DataFrame,
        radius: int = MAX_HAMMING_DISTANCE,
        n_prefix_blocks: int | None = None,
        tile_size: int = 256,
    ) -> "BlockTables":
        """Build an index from ``doc_id`` and ``fingerprint`` rows, skipping null fingerprints.

        By default, the number of prefix blocks is chosen to keep the typical bucket small.
        """
        grouped = fingerprints.dropna(subset="fingerprint").groupBy("fingerprint")
        deduplicated = stage(
            grouped.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_docs"))
        )
        n_prefix_blocks = n_prefix_blocks or _choose_prefix_block_count(
            deduplicated.count(), radius
        )
        masks = [
            sum(prefix)
            for prefix in combinations(
                block_masks(radius + n_prefix_blocks), n_prefix_blocks
            )
        ]
        entry = F.struct("fingerprint", "doc_id", "n_docs")
        return cls(
            radius,
            masks,
            Tiles.cut(
                _in_buckets(deduplicated, masks), ["table", "bucket"], entry, tile_size
            ),
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return one row per pair of distinct query ``fingerprint`` and indexed ``match`` within the radius.

        ``distance`` is the Hamming distance, ``n_docs`` is the number of documents with the matched fingerprint,
        and ``match_id`` is their smallest id.
        """
        matches = self._matches(queries).select(
            "fingerprint", F.explode("matches").alias("entry")
        )
        return matches.select(
            "fingerprint",
            F.col("entry.fingerprint").alias("match"),
            hamming_distance(F.col("fingerprint"), F.col("entry.fingerprint")).alias(
                "distance"
            ),
            F.col("entry.doc_id").alias("match_id"),
            "entry.n_docs",
        )

    def with_match_counts(self, queries: DataFrame) -> DataFrame:
        """Add the count (``n_matches``) and smallest id (``first_match_id``) of indexed documents within the radius.

        An indexed document matches itself. Rows without a match get 0 and null. Pairs are never materialized.
        """
        n_docs = F.aggregate(
            "matches.n_docs", F.lit(0).cast("long"), lambda acc, n: acc + n
        )
        agg_exprs = [
            F.sum(n_docs).alias("n_matches"),
            F.min(F.array_min("matches.doc_id")).alias("first_match_id"),
        ]
        counts = self._matches(queries).groupBy("fingerprint").agg(*agg_exprs)
        passthrough = PassthroughColumns(queries, ["n_matches", "first_match_id"])
        joined = null_safe_join(
            queries.select(*passthrough.hidden, "fingerprint"),
            counts,
            ["fingerprint"],
            "left",
        )
        return joined.fillna({"n_matches": 0}).select(
            *passthrough.restored, "n_matches", "first_match_id"
        )

    def _matches(self, queries: DataFrame) -> DataFrame:
        """Return the matching entries per fingerprint and tile, emitting each only from the first table it matches."""

        def is_new_match(entry: Column) -> Column:
            diff_bits = entry["fingerprint"].bitwiseXOR(F.col("fingerprint"))
            earlier_masks = F.slice(mask_array(self.masks), 1, F.col("table"))
            no_earlier_match = F.forall(
                earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) != 0
            )
            return (F.bit_count(diff_bits) <= self.radius) & no_earlier_match

        probes = _in_buckets(
            queries.select("fingerprint").dropna().distinct(), self.masks
        )
        return self.tiles.meet(probes).select(
            "fingerprint", F.filter("items", is_new_match).alias("matches")
        )


def _compute_fingerprint(text: bytes) -> int:
    term_counts = Counter(text.translate(_NORMALIZATION_TABLE).split())
    frequencies = np.fromiter(term_counts.values(), np.int64, len(term_counts))
    lengths = np.fromiter(map(len, term_counts), np.int64, len(term_counts))
    # Integer-valued weights sum exactly, so term order cannot flip a bit.
    weights = np.rint(16 * (1 + np.log(frequencies))) * np.minimum(
        lengths, _FULL_WEIGHT_BYTES
    )
    return compute_simhash(
        np.fromiter(map(xxh64_intdigest, term_counts), np.uint64, len(term_counts)),
        weights,
    )


def _in_buckets(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    exploded = fingerprints.select(
        "*", F.posexplode(mask_array(masks)).alias("table", "mask")
    )
    return exploded.withColumn(
        "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
    ).drop("mask")


def _choose_prefix_block_count(n_fingerprints: int, radius: int) -> int:
    n_prefix_blocks = 1
    while (
        n_fingerprints
        > _MEAN_BUCKET_SIZE
        << FINGERPRINT_BITS * n_prefix_blocks // (radius + n_prefix_blocks)
        and math.comb(radius + n_prefix_blocks + 1, radius) <= _MAX_TABLES
    ):
        n_prefix_blocks += 1
    return n_prefix_blocks
