"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import stage
from fleetgauge.plans.joins import null_safe_join


def reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's edges (a 2 x n array) to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``a``, ``b``, return each ``node`` connected to another and the ``root`` identifying its component.

    Each pass contracts the graph by relabelling every node with the minimum of its neighbourhood. Ordering by node ID
    collapses a star in one pass. Every third pass uses a random order instead, which shrinks any graph, even a sorted
    chain, by a constant factor (Bögeholz et al., 2020), so the number of passes is logarithmic.
    """
    edges, mappings = _distinct_edges(input_edges), []
    while not edges.isEmpty():
        mapping = _find_min_neighbours(
            edges, seed=len(mappings) if len(mappings) % 3 == 2 else None
        )
        edges = _distinct_edges(_renamed(_renamed(edges, "a", mapping), "b", mapping))
        mappings.append(mapping)
    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = _renamed(mapping, "root", roots)
    return roots


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stage(normalized.distinct())


def _find_min_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    a, b = (
        F.struct(
            (F.col(column) if seed is None else F.xxhash64(column, F.lit(seed))).alias(
                "order"
            ),
            F.col(column).alias("id"),
        )
        for column in "ab"
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("first")
    )
    return stage(
        endpoints.groupBy("node").agg(F.min_by("first.id", "first.order").alias("root"))
    )


def _renamed(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = null_safe_join(df, mapping.toDF(column, "renamed"), [column], "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")
