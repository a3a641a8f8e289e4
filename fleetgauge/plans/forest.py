"""Find descendants in a forest of parent pointers using iterative joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.staging import materialize


def find_descendants(
    nodes: DataFrame,
    scope_keys: Sequence[str],
    node_col: str,
    parent_col: str,
    label_col: str,
) -> DataFrame:
    """Propagate labels from nodes to their descendants, returning one row per scope, label and node, with ``depth``.

    Depth is the minimum number of parent hops to a node with that label. Pointer jumping doubles the hop length on
    each iteration, so a chain of n nodes takes about log2(n) iterations. The search stops when an iteration adds no
    rows, so it also terminates on cycles.
    """
    nodes = materialize(
        nodes.select(*scope_keys, node_col, parent_col, label_col).distinct()
    )
    descendants = nodes.where(F.col(label_col).isNotNull()).select(
        *scope_keys, node_col, label_col, F.lit(0).alias("depth")
    )
    edges = nodes.select(*scope_keys, node_col, F.col(parent_col).alias("_above"))
    join_keys = [*scope_keys, "_above"]
    hops = 1
    row_count = descendants.count()
    while True:
        reached = null_safe_join(
            edges, descendants.withColumnRenamed(node_col, "_above"), join_keys
        )
        reached = reached.select(
            *scope_keys, node_col, label_col, (F.col("depth") + hops).alias("depth")
        )
        merged = (
            descendants.unionByName(reached)
            .groupBy(*scope_keys, node_col, label_col)
            .agg(F.min("depth").alias("depth"))
        )
        descendants = materialize(merged)
        previous_count = row_count
        row_count = descendants.count()
        if row_count == previous_count:
            return descendants
        next_edges = edges.select(
            *scope_keys,
            F.col(node_col).alias("_above"),
            F.col("_above").alias("_further")
        )
        edges = materialize(
            null_safe_join(edges, next_edges, join_keys).select(
                *scope_keys, node_col, F.col("_further").alias("_above")
            )
        )
        hops *= 2
