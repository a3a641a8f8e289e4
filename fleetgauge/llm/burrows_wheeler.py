"""Longest common prefix (LCP) arrays for a block of strings, computed from its Burrows-Wheeler transform (BWT).

The strings are concatenated with a terminator after each. Terminators sort before all bytes and match nothing, not
even each other, so a common prefix never crosses a string boundary.
"""

from collections.abc import Sequence

import numpy as np

from fleetgauge.llm.batches import concat_ranges

_TERMINATOR = 0
# Suffixes sorted by a prefix of this length are nearly in order, which makes merge sort faster.
_NEARLY_SORTED_THRESHOLD = 12


def join_strings(strings: Sequence[bytes]) -> np.ndarray:
    """Concatenate strings into a symbol array: each byte value plus one, with a terminator after each string."""
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint16) + 1
    symbols[np.cumsum([len(string) + 1 for string in strings]) - 1] = _TERMINATOR
    return symbols


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalized prefix doubling, packing as many previous ranks as fit into each key."""
    size = len(symbols)
    is_terminator = symbols == _TERMINATOR
    rank = np.where(
        is_terminator,
        np.cumsum(is_terminator),
        symbols.astype(np.int64) + is_terminator.sum(),
    )
    prefix_len, order = 1, np.arange(size)
    while True:
        bits = int(rank.max()).bit_length()
        key = rank.copy()
        for slot in range(1, 63 // bits):
            shifted_rank = rank[slot * prefix_len :]
            key <<= bits
            key[: len(shifted_rank)] |= shifted_rank
        key = key[order]
        permutation = np.argsort(
            key, kind="stable" if prefix_len >= _NEARLY_SORTED_THRESHOLD else None
        )
        prefix_len = prefix_len * (63 // bits)
        order = order[permutation]
        rank[order] = np.cumsum(np.diff(key[permutation], prepend=-1) != 0)
        if rank[order[-1]] == size:
            return order


def build_suffix_array_with_copies(
    strings: Sequence[bytes], copies: np.ndarray
) -> np.ndarray:
    """Build the suffix array of a block in which each string is repeated ``copies`` times consecutively.

    Terminators sort by position, so the copies of a suffix are adjacent and only one of them needs to be sorted.
    """
    sizes = np.array([len(string) + 1 for string in strings])
    suffixes = suffix_array(join_strings(strings))
    string_ids = np.repeat(np.arange(len(sizes)), sizes)[suffixes]
    extra_sizes = sizes * (copies - 1)
    counts = copies[string_ids]
    first_copy_pos = suffixes + (np.cumsum(extra_sizes) - extra_sizes)[string_ids]
    return np.repeat(first_copy_pos, counts) + np.repeat(
        sizes[string_ids], counts
    ) * concat_ranges(np.zeros_like(counts), counts)


def build_bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Build the LCP array, where entry i is the common prefix length of rows i - 1 and i, capped at ``limit``.

    This is the breadth-first search of Beller et al. (2013), stopped at the limit. The rows that start with a given
    string form an interval, and prepending a symbol maps it to another interval via the last-to-first (LF) mapping.
    When the interval of a string of length n + 1 is the first to end at a boundary, the rows on either side share
    exactly n symbols. Only those intervals are extended further, so each boundary is processed once.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    symbol_starts = np.flatnonzero(np.diff(bwt[order].astype(np.int32), prepend=-1))
    last_to_first = np.empty(size, np.int32)
    last_to_first[order] = np.arange(size)
    # The previous and next rows with the same symbol identify its first and last occurrence within an interval.
    prev_row = np.empty(size, np.int32)
    next_row = np.empty(size, np.int32)
    prev_row[order], next_row[order] = np.roll(order, 1), np.roll(order, -1)
    prev_row[order[symbol_starts]], next_row[order[symbol_starts - 1]] = -1, size
    run_ends = np.append(np.flatnonzero(bwt[1:] != bwt[:-1]) + 1, size).astype(np.int32)
    run_end_by_row = np.repeat(run_ends, np.diff(run_ends, prepend=0))

    low = np.union1d(np.arange(np.count_nonzero(bwt == _TERMINATOR)), symbol_starts)
    high = np.append(low[1:], size)
    lcp = np.full(size + 1, limit, np.int32)
    lcp[0] = lcp[high] = 0
    for length in range(1, limit):
        # An interval within a single-symbol run maps as a unit, so only the others are scanned row by row.
        within_run = high <= run_end_by_row[low]
        mapped = last_to_first[low]
        mapped_low = mapped[within_run]
        mapped_high = (mapped + (high - low))[within_run]
        low, high = low[~within_run], high[~within_run]
        widths = high - low
        rows = concat_ranges(low, widths)
        first_rows = rows[prev_row[rows] < np.repeat(low, widths)]
        last_rows = rows[next_row[rows] >= np.repeat(high, widths)]
        # The new intervals are disjoint, so sorting aligns each start with its end.
        low = np.concatenate(
            [mapped_low, np.sort(last_to_first[first_rows])], dtype=np.intp
        )
        high = np.concatenate(
            [mapped_high, np.sort(last_to_first[last_rows]) + 1], dtype=np.intp
        )
        unvisited = lcp[high] == limit
        low, high = low[unvisited], high[unvisited]
        if not len(low):
            break
        lcp[high] = length
    return lcp


def find_repeated_positions(
    strings: Sequence[bytes], length: int, copies: np.ndarray | None = None
) -> np.ndarray:
    """Return a mask of the positions in the concatenated strings whose next ``length`` bytes also occur elsewhere.

    With ``copies``, each string is repeated that many times consecutively.
    """
    copies = np.ones(len(strings), np.int64) if copies is None else copies
    symbols = join_strings(
        [string for string, count in zip(strings, copies) for _ in range(count)]
    )
    suffixes = build_suffix_array_with_copies(strings, copies)
    matches_previous = build_bounded_lcp_array(symbols[suffixes - 1], length) == length
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffixes] = matches_previous[:-1] | matches_previous[1:]
    return is_repeated
