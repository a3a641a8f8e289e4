"""Assignment of processes to containers.

A container's process tree is the processes tagged with its id and all their descendants, within one host snapshot.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.forest import find_descendants
from fleetgauge.plans.hot_keys import apply_by_group_size

SNAPSHOT_KEY = ["hostname", "snapshot"]

# Snapshots up to this size are resolved within a single task. Larger ones are resolved with joins.
MAX_PROCESSES_IN_TASK = 4096


def _resolve_tree_members(snapshots: pa.Array) -> pa.Array:
    """Return each tree member's index, nearest root index and depth, for each list of (pid, ppid, container_id).

    Runs a breadth-first search over all trees in the batch at once. Each process has one parent and the traversal
    stops at any root of the same container, so each member is visited once, even if there is a cycle.
    """
    snapshot_idx = snapshots.value_parent_indices().to_numpy()
    pid, ppid, container = snapshots.flatten().flatten()
    container_code = container.dictionary_encode().indices.fill_null(-1).to_numpy()
    pid_index = pd.MultiIndex.from_arrays([snapshot_idx, pid.to_numpy()])
    parent = pid_index.get_indexer(
        pd.MultiIndex.from_arrays([snapshot_idx, ppid.to_numpy()])
    )
    by_parent = np.argsort(parent)
    child_offsets = np.searchsorted(parent[by_parent], np.arange(len(parent) + 1))

    member = root = np.flatnonzero(container_code >= 0)
    levels = [np.stack([member, root, np.zeros_like(member)])]
    while len(member):
        n_children = child_offsets[member + 1] - child_offsets[member]
        children = by_parent[
            np.repeat(child_offsets[member + 1] - n_children.cumsum(), n_children)
            + np.arange(n_children.sum())
        ]
        root = np.repeat(root, n_children)
        should_visit = container_code[children] != container_code[root]
        member, root = children[should_visit], root[should_visit]
        levels.append(np.stack([member, root, np.full_like(member, len(levels))]))

    visited = np.concatenate(levels, axis=1)
    member, root, depth = visited[:, np.argsort(visited[0])]
    list_start = np.searchsorted(snapshot_idx, snapshot_idx[member])
    columns = [
        values.astype("int32")
        for values in (member - list_start, root - list_start, depth)
    ]
    offsets = np.searchsorted(
        snapshot_idx[member], np.arange(len(snapshots) + 1)
    ).astype("int32")
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["member", "root", "depth"])
    )


def _build_trees_in_tasks(processes: DataFrame, details: Sequence[str]) -> DataFrame:
    link_cols = ["pid", "ppid", "container_id"]
    process = F.struct(
        F.struct(*link_cols).alias("link"), F.struct("pid", *details).alias("details")
    )
    snapshots = processes.groupBy(F.xxhash64(*SNAPSHOT_KEY), *SNAPSHOT_KEY).agg(
        F.collect_set(process).alias("listed")
    )
    resolve_udf = F.arrow_udf(
        _resolve_tree_members, "array<struct<member: int, root: int, depth: int>>"
    )
    process_list = F.col("listed")

    def build_member_row(tree_node: Column) -> Column:
        member = process_list[tree_node["member"]]["details"]
        return F.struct(
            process_list[tree_node["root"]]["link"]["container_id"].alias(
                "container_id"
            ),
            *[member[name].alias(name) for name in ("pid", *details)],
            tree_node["depth"].alias("depth"),
        )

    resolved = snapshots.withColumn("found", resolve_udf(process_list["link"]))
    return resolved.select(
        *SNAPSHOT_KEY, F.inline(F.transform("found", build_member_row))
    )


def _build_trees_with_joins(processes: DataFrame, details: Sequence[str]) -> DataFrame:
    members = find_descendants(processes, SNAPSHOT_KEY, "pid", "ppid", "container_id")
    return members.join(
        processes.select(*SNAPSHOT_KEY, "pid", *details).distinct(),
        [*SNAPSHOT_KEY, "pid"],
    )


def build_container_trees(
    samples: DataFrame,
    details: Sequence[str],
    max_rows_in_task: int = MAX_PROCESSES_IN_TASK,
) -> DataFrame:
    """Return one row per host, snapshot, container and member ``pid``, with its ``details`` columns and ``depth``.

    A process that descends from roots of two containers appears in both trees. One under no root is omitted.
    """
    build_in_tasks = partial(_build_trees_in_tasks, details=details)
    build_with_joins = partial(_build_trees_with_joins, details=details)
    return apply_by_group_size(
        samples, SNAPSHOT_KEY, max_rows_in_task, build_in_tasks, build_with_joins
    )
