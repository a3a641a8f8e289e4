"""Content-defined anchors, which give identical byte windows the same partition key regardless of position.

A window's anchor is the minimum hash of its n-grams (its minimizer; Roberts et al., 2004). Adjacent windows
usually share that n-gram, so a text splits into a small number of runs of windows with the same anchor.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.llm.batches import concat_ranges

RUN_SCHEMA = (
    "anchor array<long>, start array<int>, end array<int>, sightings array<int>"
)
_WINDOW_BATCH_SIZE = 1 << 16
# An odd multiplier with evenly distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchor_runs(window: int, gram: int, text: bytes) -> tuple[np.ndarray, ...]:
    """Return ``RUN_SCHEMA`` arrays of runs that cover each window start exactly once. No run is longer than a window.

    A run counts as two occurrences of its anchor (``sightings``) if the n-gram repeats within it, since only then
    can two of its own windows be identical.
    """
    ngrams_per_window = window - gram + 1
    run_batches = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(text) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_ngrams(
            text[offset : offset + _WINDOW_BATCH_SIZE + window - 1], gram
        )
        anchors = _sliding_minimum(hashes, ngrams_per_window)
        same_anchor = anchors[1:] == anchors[:-1]
        boundaries = np.concatenate(
            [[0], np.flatnonzero(~same_anchor) + 1, [len(anchors)]]
        )
        # Periodic text can keep the same anchor indefinitely, so split long runs.
        n_splits = -((boundaries[:-1] - boundaries[1:]) // ngrams_per_window)
        starts = np.repeat(
            boundaries[:-1], n_splits
        ) + ngrams_per_window * concat_ranges(np.zeros_like(n_splits), n_splits)
        ends = np.append(starts[1:], len(anchors))
        has_repeat = np.logical_or.reduceat(
            np.append(False, same_anchor & (hashes[ngrams_per_window:] == anchors[1:])),
            starts,
        )
        run_batches.append(
            np.stack([anchors[starts], offset + starts, offset + ends, 1 + has_repeat])
        )
    anchors, *other_columns = np.concatenate(run_batches, axis=1)
    return anchors, *(column.astype(np.int32) for column in other_columns)


def explode_runs() -> Column:
    """Explode the ``RUN_SCHEMA`` array columns into one row per run."""
    return F.inline(F.arrays_zip("anchor", "start", "end", "sightings"))


def _hash_ngrams(text: bytes, gram: int) -> np.ndarray:
    width = 8 if gram >= 8 else 1
    hashes = _mix_hashes(
        np.ndarray(len(text) - width + 1, f"<u{width}", text, strides=1).astype(
            np.uint64
        )
    )
    while width < gram:
        step = min(width, gram - width)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        width += step
    return hashes.view(np.int64)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ product >> np.uint64(32)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
