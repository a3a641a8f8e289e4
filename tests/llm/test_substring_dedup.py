"""Tests for substring deduplication and the underlying suffix and LCP arrays."""

import os
import random
import re
from collections import Counter
from hashlib import sha256
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.anchors import anchor_runs
from fleetgauge.llm.burrows_wheeler import (
    build_bounded_lcp_array,
    join_strings,
    suffix_array,
    build_suffix_array_with_copies,
)
from fleetgauge.llm.queries import repeated_passages
from fleetgauge.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.documents import (
    assert_clashing_columns_preserved,
    random_text,
    texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, read_rows, collect_sorted

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 97, 255]), max_size=40).map(bytes)


def reference_dedup(values, length):
    """Yield the removed spans and remaining bytes of each text, using a brute-force count of all windows."""
    encoded = [(text or "").encode() for text in values]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield [run.span() for run in re.finditer(b"x+", removed_mask)], kept_bytes


def assert_matches_reference(spark, values, length, **options):
    rows = (
        remove_duplicate_substrings(texts(spark, *values), length, **options)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) for row in rows
    ]
    assert actual == list(reference_dedup(values, length))


def test_report_matches_brute_force_window_count(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents")
    expected = []
    for row, (spans, kept_bytes) in zip(
        rows, reference_dedup([row["text"] for row in rows], 200)
    ):
        size = len((row["text"] or "").encode())
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows_equal(repeated_passages(spark, corpus_dir), expected)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    strings=st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5),
    limit=st.integers(1, 12),
)
def test_bounded_lcp_array_matches_common_prefix_lengths_up_to_limit(strings, limit):
    symbols = join_strings(strings)
    suffix_positions = suffix_array(symbols)
    suffixes = [string[i:] for string in strings for i in range(len(string) + 1)]
    ordered_suffixes = [suffixes[position] for position in suffix_positions]
    assert ordered_suffixes == sorted(suffixes)
    expected = [
        min(limit, len(os.path.commonprefix(pair)))
        for pair in zip(ordered_suffixes, ordered_suffixes[1:])
    ]
    assert build_bounded_lcp_array(symbols[suffix_positions - 1], limit).tolist() == [
        0,
        *expected,
        0,
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    counted=st.lists(
        st.tuples(SMALL_ALPHABET_BYTES, st.integers(1, 3)), min_size=1, max_size=5
    )
)
def test_suffix_array_with_copies_sorts_once_and_matches_full_array(counted):
    strings, copies = zip(*counted)
    expected = suffix_array(
        join_strings([string for string, count in counted for _ in range(count)])
    )
    with mock.patch(
        "fleetgauge.llm.burrows_wheeler.suffix_array", wraps=suffix_array
    ) as suffix_array_spy:
        assert (
            build_suffix_array_with_copies(strings, np.array(copies)).tolist()
            == expected.tolist()
        )
    assert [len(call.args[0]) for call in suffix_array_spy.call_args_list] == [
        len(join_strings(strings))
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(text=SMALL_ALPHABET_BYTES, window=st.integers(1, 12), gram=st.integers(1, 12))
def test_equal_windows_share_an_anchor_counted_at_least_twice(text, window, gram):
    runs = list(zip(*anchor_runs(window, min(gram, window), text)))
    assert [i for _, start, end, _ in runs for i in range(start, end)] == list(
        range(len(text) - window + 1)
    )
    anchors_by_window = {}
    for anchor, start, end, _ in runs:
        for i in range(start, end):
            anchors_by_window.setdefault(text[i : i + window], []).append(anchor)
    for first, *others in anchors_by_window.values():
        assert set(others) <= {first}
        assert not others or sum(run[3] for run in runs if run[0] == first) > 1


@pytest.mark.parametrize("length", [1, 13, 60])
def test_random_texts_with_overlapping_repeats(spark, many_partitions, length):
    rng = random.Random(length)
    segments = ["".join(rng.choices("abé", k=rng.randint(1, 50))) for _ in range(40)]
    values = ["".join(rng.choices(segments, k=rng.randint(0, 8))) for _ in range(60)]
    assert_matches_reference(
        spark, [*values, "z", "q" * (length + 1), "xy" * length], length
    )


def test_skewed_anchors_are_split_without_losing_matches(spark):
    line = random_text("line", 22)
    passage = random_text("passage", 60)
    values = [
        f"{random_text(n % 45, 30)} {passage if n % 2 else line} {random_text(-n % 50, 30, 'bb')}"
        for n in range(70)
    ]
    assert_matches_reference(spark, values, 200, max_fragments=2)


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    docs = with_clashing_columns(
        texts(spark, "1abcd2", "3abcd4", "5wxy", "z6", "7wxyz", "klmé", "klmè"),
        "KEPT_TEXT",
    )
    deduped = remove_duplicate_substrings(docs, 4)
    assert_clashing_columns_preserved(deduped)
    kept_texts = [text for _, text in collect_sorted(deduped, "doc_id", "kept_text")]
    assert kept_texts == ["12", "34", "5wxy", "z6", "7wxyz", "�", "�"]
