"""Compute the prefix tree structure of conversations using only turn digests and token counts.

A *node* is a conversation prefix: a turn plus all preceding turns, identified by a cumulative hash. Conversations with
a common prefix get the same node IDs regardless of length or partition, so grouping by node ID deduplicates the nodes.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import integer_divide
from fleetgauge.llm.corpus import stage
from fleetgauge.plans.hot_keys import apply_by_group_size
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.ranking import with_global_position
from fleetgauge.plans.running import (
    NearestNonNull,
    RunningSum,
    running,
    running_unsplit,
)

TREE_KEY = ("root_id", "tree_no")
TURN_ORDER = ("turn", "role", "tie_break", "row_no")
# Node IDs combine two sums of 64-bit hashes, so accidental collisions are negligible even with ten billion nodes.
_HASH_SEEDS = (1, 2)
_BRANCHES_PER_TASK = 1024


def plan_forest(
    turns: DataFrame, max_tokens: int, max_turns_in_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and members of the prefix trees.

    ``turns`` must have the ``TURN_ORDER`` columns, ``conv_id``, ``digest`` and ``n_tokens``. Each node has its tree
    key, its ``start`` offset in depth-first order, its ``position`` within its branch, and the ``row_no`` of one
    representative turn.
    """

    def split_small_groups(df: DataFrame) -> DataFrame:
        return _split_into_branches(
            df.repartition("conv_id"), running_unsplit, running_unsplit, max_tokens
        )

    running_by_band = partial(running, piece=_band(max_tokens))
    split_large_groups = partial(
        _split_into_branches,
        measure=running,
        chain=running_by_band,
        max_tokens=max_tokens,
    )
    # Sorting branches by their node ID paths puts them in depth-first order.
    branches = apply_by_group_size(
        turns, ["conv_id"], max_turns_in_task, split_small_groups, split_large_groups
    )
    ranked = with_global_position(branches, [F.col("turns.node_id")]).rows
    root_id = F.col("turns")[0]["node_id"].alias("root_id")
    exploded_turns = ranked.select(
        "conv_id", root_id, F.col("position").alias("rank"), F.inline("turns")
    )

    distinct_nodes = exploded_turns.groupBy(
        "root_id", "node_id", "parent_id", "position", "n_tokens"
    ).agg(
        F.min("rank").alias("rank"),
        F.min("row_no").alias("row_no"),
        F.count("*").alias("n_conversations"),
        F.count_if("is_last").alias("n_ending"),
    )
    rank_bucket = integer_divide("rank", _BRANCHES_PER_TASK)
    with_offsets = running(
        distinct_nodes,
        ["root_id"],
        ["rank", "position"],
        rank_bucket,
        end=RunningSum("n_tokens"),
    )
    start = F.col("end") - F.col("n_tokens")
    nodes = stage(
        with_offsets.withColumns(
            {"start": start, "tree_no": integer_divide(start, max_tokens)}
        ).drop("end", "rank")
    )

    joined = null_safe_join(
        exploded_turns, nodes.select("node_id", "tree_no"), ["node_id"]
    )
    last_node = F.max(
        F.struct("position", F.col("node_id").alias("leaf_id"), "is_last")
    ).alias("last")
    return nodes, joined.groupBy("conv_id", *TREE_KEY).agg(last_node).select(
        "conv_id", *TREE_KEY, "last.leaf_id", "last.is_last"
    )


def _band(max_tokens: int) -> Column:
    return integer_divide("position", max_tokens)


def _split_into_branches(
    turns: DataFrame, measure: Callable, chain: Callable, max_tokens: int
) -> DataFrame:
    """Assign node IDs to each conversation's ``turns`` and group those that start in the same ``max_tokens`` band.

    A group boundary depends only on the preceding turns, so conversations with a common prefix split identically.
    """
    next_turn_tokens = NearestNonNull("n_tokens", inclusive=False, backward=True)
    with_offsets = measure(
        turns,
        ["conv_id"],
        TURN_ORDER,
        end=RunningSum("n_tokens"),
        follows=next_turn_tokens,
    )
    with_positions = with_offsets.withColumn(
        "position", F.col("end") - F.col("n_tokens")
    ).drop("tie_break")
    hashes = {
        f"sum_{seed}": F.xxhash64(F.lit(seed), "position", "digest").cast(
            "decimal(19, 0)"
        )
        for seed in _HASH_SEEDS
    }
    with_sums = chain(
        with_positions,
        ["conv_id"],
        ["position"],
        **{name: RunningSum(value) for name, value in hashes.items()},
    )

    def to_node_id(hash_sums: list[Column]) -> Column:
        return F.unhex(F.md5(F.concat_ws(" ", *hash_sums)))

    parent_id = F.when(
        F.col("position") > 0,
        to_node_id([F.col(name) - value for name, value in hashes.items()]),
    )
    id_columns = to_node_id([F.col(name) for name in hashes]).alias(
        "node_id"
    ), parent_id.alias("parent_id")
    turn = F.struct(
        "position",
        *id_columns,
        "n_tokens",
        "row_no",
        F.col("follows").isNull().alias("is_last"),
    )
    by_band = with_sums.groupBy("conv_id", _band(max_tokens).alias("band"))
    return by_band.agg(F.sort_array(F.collect_list(turn)).alias("turns")).drop("band")
