"""Tests for SimHash near-deduplication and connected components."""

import random
import re
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fleetgauge.llm import simhash_dedup
from fleetgauge.llm.components import connected_components, reduce_to_star_edges
from fleetgauge.llm.queries import near_copies
from fleetgauge.llm.simhash_dedup import (
    cell_masks,
    drop_near_duplicates,
    label_near_duplicates,
    build_fingerprint_edges,
)
from tests.llm.documents import (
    assert_clashing_columns_preserved,
    documents,
    nulls_last,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, read_rows, collect_sorted


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return {members for members in components.values() if len(members) > 1}


def near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def clustered_fingerprints(seed):
    """Generate fingerprints by random walks, so that many pairs lie just inside or outside the Hamming radius."""
    rng = random.Random(seed)
    fingerprints = {0, 1, 2**64 - 1, 2**63}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
    return [value - (value >> 63 << 64) for value in fingerprints]


def test_report_matches_all_pairs_comparison(spark, corpus_dir):
    docs = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_rows(corpus_dir, "documents")
    ]
    components = {
        value: members
        for members in reference_components(near_pairs({value for _, value in docs}, 4))
        for value in members
    }
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (i for i, other in docs if other in components.get(value, [value])),
                key=nulls_last,
            ),
        )
        for doc_id, value in docs
    ]
    assert_rows_equal(near_copies(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(4, 2048), (4, 25), (4, 2), (0, 2), (7, 4)]
)
def test_components_are_independent_of_tile_layout(
    spark, many_partitions, radius, tile_size
):
    fingerprints = clustered_fingerprints(seed=tile_size)
    edges = build_fingerprint_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), radius, tile_size
    )
    assert reference_components(collect_sorted(edges)) == reference_components(
        near_pairs(fingerprints, radius)
    )


@pytest.mark.parametrize("cells_wanted", [0, 5, 6, 1e3, 1e5, 4e6, 1e8])
def test_cell_masks_bound_cell_size_and_cover_all_four_bit_flips(cells_wanted):
    masks = cell_masks(cells_wanted, radius=4)
    flips = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], 4)), np.uint64
    )
    assert np.any([flips & np.uint64(mask) == 0 for mask in masks], axis=0).all()
    assert len(masks) <= 35 and all(
        cells_wanted / 2 ** mask.bit_count() <= 5 for mask in masks
    )


def test_large_corpus_cell_masks_find_same_components(spark):
    fingerprints = clustered_fingerprints(seed=3)
    with mock.patch.object(
        simhash_dedup, "cell_masks", return_value=cell_masks(4e6, radius=4)
    ):
        edges = build_fingerprint_edges(
            spark.createDataFrame(zip(fingerprints), "fingerprint long")
        )
    assert reference_components(collect_sorted(edges)) == reference_components(
        near_pairs(fingerprints, 4)
    )


def test_clique_reduces_to_star_edges():
    star_edges = reduce_to_star_edges(np.array(list(combinations(range(-5, 45), 2))).T)
    assert star_edges.T.tolist() == [[node, -5] for node in range(-4, 45)]


def test_edges_are_independent_of_compaction_frequency(spark):
    fingerprints = spark.createDataFrame(
        zip(clustered_fingerprints(seed=1)), "fingerprint long"
    )
    with mock.patch.object(simhash_dedup, "_MAX_FRESH_LINKS", 3):
        frequently_compacted = collect_sorted(build_fingerprint_edges(fingerprints))
    assert collect_sorted(build_fingerprint_edges(fingerprints)) == frequently_compacted


def test_connected_components_of_sorted_chain_star_and_cycle(spark):
    edges = [(n, n + 1) for n in range(40)] + [(500, n) for n in range(100, 200)]
    edges += [(-1, -2), (-2, -3), (-3, -1), (7, 7)]
    roots = collect_sorted(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert {
        frozenset(node for node, node_root in roots if node_root == root)
        for _, root in roots
    } == reference_components(edges)


def test_keeps_one_document_per_component_with_all_columns(spark):
    docs = with_clashing_columns(
        documents(spark, edge_case_rows()), "fingerprint", "leader"
    )
    deduped = drop_near_duplicates(docs)
    components = set(collect_sorted(label_near_duplicates(docs), "component_id"))
    assert deduped.dtypes == docs.dtypes
    assert_clashing_columns_preserved(deduped)
    # Two dissimilar documents share doc_id 201, so that ID represents two components.
    assert_rows_equal(deduped.select("doc_id"), [*components, (201,)])
