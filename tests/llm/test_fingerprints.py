"""Tests for weighted SimHash fingerprints and their block tables."""

import math
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgauge.llm.fingerprints import (
    BlockTables,
    fingerprint_similarity,
    term_fingerprint,
    with_fingerprint,
)
from tests.llm.documents import (
    assert_clashing_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_simhash_dedup import clustered_fingerprints
from tests.support import assert_rows_equal, collect_sorted


def reference_fingerprint(text):
    term_counts = Counter(
        re.findall(
            rf"[^\s{re.escape(string.punctuation)}]+".encode(),
            (text or "").encode().lower(),
        )
    )
    weighted_hashes = [
        (xxh64_intdigest(term), round(16 * (1 + math.log(n))) * min(len(term), 12))
        for term, n in term_counts.items()
    ]
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if sum(w if term_hash >> bit & 1 else -w for term_hash, w in weighted_hashes)
        > 0
    )
    return unsigned - (unsigned >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference_simhash(spark):
    fingerprints_df = with_fingerprint(
        with_clashing_columns(documents(spark, edge_case_rows()), "Fingerprint")
    )
    assert_clashing_columns_preserved(fingerprints_df)
    expected = [
        (row["doc_id"], reference_fingerprint(row["text"])) for row in edge_case_rows()
    ]
    assert_rows_equal(fingerprints_df.select("doc_id", "fingerprint"), expected)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    pairs = [
        (
            n_replaced,
            random_text(seed, 200),
            f"{random_text(seed, 200 - n_replaced)} {random_text(seed, n_replaced, 'bb')}",
        )
        for seed in range(20)
        for n_replaced in (0, 10, 100, 200)
    ]
    avg_similarity = F.avg(
        fingerprint_similarity(term_fingerprint("text"), term_fingerprint("edited"))
    )
    means = collect_sorted(
        spark.createDataFrame(pairs, ["replaced", "text", "edited"])
        .groupBy("replaced")
        .agg(avg_similarity)
    )
    identical, near_duplicate, half_replaced, unrelated = (mean for _, mean in means)
    assert (
        identical == 1
        and near_duplicate > 0.85
        and 0.6 < half_replaced < 0.75
        and 0.42 < unrelated < 0.58
    )


@pytest.mark.parametrize(
    ("radius", "leading", "tile_size"),
    [(3, None, 256), (3, 3, 2), (6, 1, 3), (0, None, 256)],
)
def test_search_returns_each_match_within_radius_once(
    spark, many_partitions, radius, leading, tile_size
):
    fingerprints = clustered_fingerprints(seed=radius)
    rows = [*enumerate(fingerprints), *enumerate(fingerprints[:50], 1000), (2000, None)]
    tables = BlockTables.build(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"),
        radius,
        leading,
        tile_size,
    )
    queries = [
        *fingerprints[::3],
        *(value ^ 1 << 20 for value in fingerprints[:40]),
        0x5555555555555555,
    ]
    expected = {
        (query, value, distance(query, value), doc_id, 2 if doc_id < 50 else 1)
        for query in queries
        for doc_id, value in enumerate(fingerprints)
        if distance(query, value) <= radius
    }
    queries_df = with_clashing_columns(
        spark.createDataFrame(zip([*queries, None]), "fingerprint long"), "n_matches"
    )
    assert_rows_equal(tables.search(queries_df), expected)

    match_counts_df = tables.with_match_counts(queries_df)
    expected_counts = []
    for query in [*queries, None]:
        match_ids = [
            doc_id
            for doc_id, value in rows
            if None not in (query, value) and distance(query, value) <= radius
        ]
        expected_counts.append((query, len(match_ids), min(match_ids, default=None)))
    assert_rows_equal(
        match_counts_df.select("fingerprint", "n_matches", "first_match_id"),
        expected_counts,
    )
    assert_clashing_columns_preserved(match_counts_df)


def test_empty_tables_return_no_matches(spark):
    fingerprints_df = with_fingerprint(documents(spark, []))
    tables = BlockTables.build(fingerprints_df)
    assert (
        tables.search(fingerprints_df).isEmpty()
        and tables.with_match_counts(fingerprints_df).isEmpty()
    )
