"""Bitwise operations on 64-bit SimHash fingerprints, which are stored as signed longs."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
_HASH_BATCH_SIZE = 1 << 13


def compute_simhash(hashes: np.ndarray, weights: np.ndarray) -> int:
    """Compute a weighted SimHash. A bit is set if the hashes with that bit set have over half the total weight."""
    set_bit_weights = np.zeros(FINGERPRINT_BITS)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch = slice(start, start + _HASH_BATCH_SIZE)
        bits = np.unpackbits(hashes[batch].view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        set_bit_weights += weights[batch] @ bits.astype(np.float64)
    return int(np.packbits(2 * set_bit_weights > weights.sum()).view(np.int64)[0])


def block_masks(n_blocks: int) -> list[int]:
    """Return bitmasks that split a fingerprint into ``n_blocks`` contiguous blocks, least significant first."""
    if not 0 < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(f"a fingerprint cannot be cut into {n_blocks} blocks")
    boundaries = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])]


def mask_array(masks: list[int]) -> Column:
    return F.array(
        *[
            F.lit(mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)).cast(
                "long"
            )
            for mask in masks
        ]
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")
