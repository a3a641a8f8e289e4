"""Near-duplicate removal using SimHash and an exact, tiled Hamming distance comparison.

Distinct fingerprints are partitioned into tiles by population count (popcount). Two tiles are compared all-pairs,
using XOR and bit count in numpy, unless their popcounts differ by more than the radius: flipping r bits changes the
popcount by at most r.

Popcount filtering alone prunes less than half of all pairs, so tiles are also bucketed into cells to keep the work
feasible on a cluster. If the bits are split into ``radius + k`` blocks, two fingerprints within the radius agree on at
least k of them. Each choice of k blocks defines a mask, and a cell holds the fingerprints that share a value under one
mask. The masks widen and k increases as the corpus grows, so a cell stays at a few tiles; a small corpus is a single
cell. The matches do not depend on the partitioning.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgauge.llm.batches import make_elementwise_udf
from fleetgauge.llm.bit_votes import (
    FINGERPRINT_BITS,
    block_masks,
    compute_simhash,
    mask_array,
)
from fleetgauge.llm.components import connected_components, reduce_to_star_edges
from fleetgauge.llm.corpus import PassthroughColumns, document_key, stage, text_bytes
from fleetgauge.llm.tiles import Tiles
from fleetgauge.plans.joins import null_safe_join

SHINGLE_WORDS = 4
RADIUS = 4
TILE_SIZE = 2048
_SEED = 42
_TILES_PER_CELL = 4
# Number of tile rows compared per chunk, chosen so that the intermediate matrix fits in the CPU cache.
_ROWS_AT_ONCE = 64
_MAX_FRESH_LINKS = 1 << 19


def shingle_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the text: the bits set in the XXH64 hashes of more than half of its word shingles.

    Only ASCII letters are lowercased. A text with too few words is a single shingle, and a text with no words has
    fingerprint zero.
    """

    def fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shifted_words = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)),
            np.uint64,
        )
        return compute_simhash(hashes, np.ones(len(hashes)))

    return make_elementwise_udf(lambda: fingerprint, "long")(text_bytes())


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all ``fingerprint`` pairs within the radius."""
    masks = cell_masks(
        distinct_fingerprints.count() / (tile_size * _TILES_PER_CELL), radius
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", F.posexplode(mask_array(masks)).alias("layer", "mask")
    ).withColumns(
        {
            "cell": F.col("fingerprint").bitwiseAND(F.col("mask")),
            "population": F.bit_count("fingerprint"),
        }
    )
    tiles = Tiles.cut(
        bucketed, ["layer", "cell", "population"], F.col("fingerprint"), tile_size
    )
    probes = tiles.rows.select(
        "layer",
        "cell",
        F.struct("population", "slot").alias("home"),
        F.col("items").alias("visitors"),
        F.explode(F.sequence("population", F.col("population") + radius)).alias(
            "population"
        ),
    )
    tile_pairs = tiles.meet(probes).where(
        F.col("home") <= F.struct("population", "slot")
    )
    return tile_pairs.select("visitors", "items").mapInArrow(
        partial(_compare_tiles, radius), "a long, b long"
    )


def label_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Clusters are the connected components of fingerprints within Hamming distance ``radius``. Texts with no words
    share a fingerprint, so they fall in the same cluster. ``component_id`` is null only if no member has an id.
    Duplicate input rows produce duplicate output rows.
    """
    fingerprints = _stage_fingerprints(docs, shingle_words)
    labelled = null_safe_join(
        fingerprints,
        _find_cluster_representatives(fingerprints, radius, tile_size).drop("key"),
        ["fingerprint"],
    )
    return labelled.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one document with the smallest id per ``label_near_duplicates`` cluster, with all its columns."""
    representatives = _find_cluster_representatives(
        _stage_fingerprints(docs, shingle_words), radius, tile_size
    ).where("key = leader")
    passthrough = PassthroughColumns(docs)
    # Cast the join key to string so its type is identical on both sides and the join reuses the window's shuffle.
    deduplicated = passthrough.first_rows(
        docs.select(*passthrough.hidden, document_key().cast("string").alias("key")),
        "key",
    )
    return deduplicated.join(
        representatives.select(F.col("key").cast("string")), "key", "left_semi"
    ).select(passthrough.restored)


def _stage_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stage(
        docs.select(
            document_key().alias("key"),
            shingle_fingerprint(shingle_words).alias("fingerprint"),
        )
    )


def _find_cluster_representatives(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return each distinct fingerprint's smallest document ``key`` and, as ``leader``, the smallest in its cluster."""
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, radius, tile_size)
    ).toDF("fingerprint", "root")
    clustered = stage(distinct_fingerprints.join(components, "fingerprint"))
    with_representative = null_safe_join(
        clustered, clustered.groupBy("root").agg(F.min("key").alias("leader")), ["root"]
    )
    all_fingerprints = distinct_fingerprints.join(
        with_representative.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return all_fingerprints.withColumn("leader", F.coalesce("leader", "key"))


def cell_masks(target_cells: float, radius: int) -> list[int]:
    """Choose the lowest-cost set of masks such that any two fingerprints within the radius agree under at least one.

    Each mask replicates every fingerprint, while a mask too narrow for ``target_cells`` produces larger cells.
    """

    def estimate_cost(n_matching: int) -> float:
        n_cells = 2 ** (FINGERPRINT_BITS * n_matching // (radius + n_matching))
        return math.comb(radius + n_matching, n_matching) * max(
            1, target_cells / n_cells
        )

    n_matching = min(
        range(1, FINGERPRINT_BITS - radius + 1), key=estimate_cost, default=0
    )
    if not n_matching or target_cells <= estimate_cost(n_matching):
        return [0]
    width = math.ceil(math.log2(target_cells))
    block_combinations = combinations(block_masks(radius + n_matching), n_matching)
    return sorted({_lowest_bits(sum(blocks), width) for blocks in block_combinations})


def _lowest_bits(mask: int, count: int) -> int:
    return sum([1 << bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1][:count])


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges between pairs of tiles, reduced to star graphs so a dense cluster never emits all its pairs.

    The star edges do not depend on tile order, so a retried task produces the same output.
    """
    edge_buffer = [np.empty((2, 0), np.int64)]
    n_new_edges = 0
    for batch in batches:
        for left_tile, right_tile in zip(*batch.columns):
            for edges in _find_edges_between(
                left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
            ):
                edge_buffer.append(edges)
                n_new_edges += edges.shape[1]
                if n_new_edges >= _MAX_FRESH_LINKS:
                    edge_buffer = [reduce_to_star_edges(np.hstack(edge_buffer))]
                    n_new_edges = 0
    yield pa.record_batch(
        list(reduce_to_star_edges(np.hstack(edge_buffer))), names=["a", "b"]
    )


def _find_edges_between(
    first: np.ndarray, second: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(first), _ROWS_AT_ONCE):
        chunk = first[start : start + _ROWS_AT_ONCE]
        distances = np.bitwise_count((chunk[:, None] ^ second).view(np.uint64))
        row_idx, col_idx = np.divmod(np.flatnonzero(distances <= radius), len(second))
        if len(row_idx):
            yield np.stack([chunk[row_idx], second[col_idx]])
