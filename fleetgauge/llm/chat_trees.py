"""Chat formatting as prefix trees: conversations that begin with the same turns share those turns' tokens.

Turns are tokenized within their current partitions. The forest is then planned from their digests (see
``chat_nodes``), so only the tokens of distinct nodes are shuffled to the task that assembles their tree.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import map_rows, with_computed_fields
from fleetgauge.llm.bpe_transducer import PACKED_DTYPE, Decoder, Encoder
from fleetgauge.llm.bpe_vocabulary import Vocabulary
from fleetgauge.llm.chat_nodes import TREE_KEY, TURN_ORDER, plan_forest
from fleetgauge.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    parse_turns,
    format_role_line,
    unescape,
)
from fleetgauge.llm.corpus import stage, text_or_empty
from fleetgauge.plans.hot_keys import MAX_ROWS_IN_TASK, find_hot_keys
from fleetgauge.plans.joins import null_safe_join

TREE_SCHEMA = """
    root_id binary, tree_no long, token_ids array<int>, position_ids array<long>, loss_mask array<boolean>,
    nodes array<struct<
        node_id: binary, parent_id: binary, parent: int, start: int, end: int,
        ancestors: array<struct<start: int, end: int>>, n_conversations: long, n_ending: long>>
"""
BRANCH_SCHEMA = """
    leaf_id binary, formatted string, turns array<struct<role: string, text: string>>, loss_texts array<string>,
    n_tokens long, position_offset long, goes_on boolean
"""
MAX_TOKENS = 16_384


class Forest(NamedTuple):
    """The prefix ``trees`` and their ``members``, with one member row per conversation and tree that it spans.

    ``leaf_id`` is the conversation's last node in that tree, and ``is_last`` is true if that node is its final turn.
    """

    trees: DataFrame
    members: DataFrame


def build_prefix_trees(
    turns: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = MAX_TOKENS,
    trained_role: str = "assistant",
    max_turns_in_task: int = MAX_ROWS_IN_TASK,
) -> Forest:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training sequences, one row per tree.

    Each distinct conversation prefix appears in ``nodes`` exactly once across the forest. ``token_ids`` holds a tree's
    nodes in depth-first order. ``position_ids`` increase along each branch as they would for a standalone conversation,
    and ``loss_mask`` marks the texts of the trained role. A token attends to its node's ``ancestors`` (half-open token
    intervals) and causally within its own node. ``n_conversations`` can be used to weight the loss of a shared node.

    ``max_tokens`` only controls where rows are split: a tree accepts no more nodes once it reaches that many tokens,
    and a branch continues in another tree at each multiple of that depth. A node whose parent is in an earlier tree has
    a null ``parent`` index. It also attends to the branch ending at its ``parent_id``, and its positions continue from
    there. The result is independent of partitioning. As with documents, a single turn must fit in memory.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows are ordered by
    turn (nulls first), role and text; duplicate rows are kept as repeated turns. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError(f"a tree needs room for at least one token, not {max_tokens}")
    vocabulary = vocabulary.with_specials(TURN_START, TURN_END)
    id_dtype = np.min_scalar_type(max(vocabulary.spellings)).newbyteorder("<")
    make_tokenizer = partial(_TurnTokenizer, vocabulary, trained_role, id_dtype)
    role_and_text = F.array("role", "text")
    tokenized = with_computed_fields(
        _with_tie_breaker(turns),
        role_and_text,
        make_tokenizer,
        "ids binary, n_tokens int, loss_start int, loss_end int",
    )
    # Materialize so that row numbers stay stable across task retries.
    id_columns = {
        "row_no": F.monotonically_increasing_id(),
        "digest": F.unhex(F.sha2("ids", 256)).substr(1, 16),
    }
    tokens = stage(tokenized.drop("text").withColumns(id_columns))

    turn_metadata = tokens.select("conv_id", *TURN_ORDER, "digest", "n_tokens")
    nodes, members = plan_forest(turn_metadata, max_tokens, max_turns_in_task)
    nodes_with_tokens = tokens.select("row_no", "ids", "loss_start", "loss_end").join(
        nodes, "row_no"
    )

    def assemble_trees(rows: Iterator[dict]) -> Iterator[dict]:
        for tree_key, tree_rows in groupby(rows, itemgetter(*TREE_KEY)):
            yield dict(zip(TREE_KEY, tree_key)) | _assemble_tree(tree_rows, id_dtype)

    sorted_nodes = nodes_with_tokens.repartition(*TREE_KEY).sortWithinPartitions(
        *TREE_KEY, "start"
    )
    return Forest(
        map_rows(sorted_nodes, assemble_trees, TREE_SCHEMA, "token_ids"), members
    )


def decode_branches(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode one branch for each node where a conversation ends or continues in another tree.

    A branch consists of the tokens in that tree that the node's last token attends to. Each row has the node as
    ``leaf_id``, the ``formatted`` text, its ``turns``, the unescaped ``loss_texts`` selected by the loss mask,
    ``n_tokens``, the first token's ``position_offset``, and ``goes_on`` (whether any conversation continues in
    another tree).
    """
    vocabulary = vocabulary.with_specials(TURN_START, TURN_END)

    def decode_trees(rows: Iterator[dict]) -> Iterator[dict]:
        decode = Decoder(vocabulary).decode
        for ids, positions, mask, nodes in map(dict.values, rows):
            exit_counts = [node["n_conversations"] for node in nodes]
            for child in (node for node in nodes if node["parent"] is not None):
                exit_counts[child["parent"]] -= child["n_conversations"]
            for leaf, n_exits in filter(itemgetter(1), zip(nodes, exit_counts)):
                attended = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in [*leaf["ancestors"], leaf]
                    ]
                )
                offset, branch = positions[attended[0]], np.zeros_like(attended)
                branch[positions[attended] - offset] = attended
                loss_spans = np.flatnonzero(
                    np.diff(mask[branch], prepend=False, append=False)
                ).reshape(-1, 2)
                formatted = decode(ids[branch])
                yield {
                    "leaf_id": leaf["node_id"],
                    "formatted": formatted,
                    "turns": parse_turns(formatted),
                    "loss_texts": [
                        unescape(decode(ids[branch[start:end]]))
                        for start, end in loss_spans
                    ],
                    "n_tokens": len(branch),
                    "position_offset": offset,
                    "goes_on": n_exits > leaf["n_ending"],
                }

    return map_rows(
        trees.select("token_ids", "position_ids", "loss_mask", "nodes"),
        decode_trees,
        BRANCH_SCHEMA,
        "formatted",
    )


def decode_conversations(forest: Forest, vocabulary: Vocabulary) -> DataFrame:
    """Join each member to its :func:`decode_branches` row. ``position_offset`` orders the parts of a ``conv_id``."""
    return null_safe_join(
        forest.members,
        decode_branches(forest.trees, vocabulary).drop("goes_on"),
        ["leaf_id"],
    )


def _with_tie_breaker(turns: DataFrame) -> DataFrame:
    """Add a ``tie_break`` sort column. It holds the text only for rows that share a conversation, turn and role."""
    role = F.coalesce("role", F.lit("")).alias("role")
    key_columns = ["conv_id", "turn", "role"]
    normalized = turns.select(
        F.col("conv_id").cast("long"), "turn", role, text_or_empty().alias("text")
    )
    if (duplicate_keys := find_hot_keys(normalized, key_columns, 1)) is None:
        return normalized.withColumn("tie_break", F.lit(""))
    flagged = null_safe_join(
        normalized,
        duplicate_keys.withColumn("is_tied", F.lit(True)),
        key_columns,
        "left",
    )
    return flagged.withColumn(
        "tie_break", F.when(F.col("is_tied"), F.col("text"))
    ).drop("is_tied")


class _TurnTokenizer:
    """Encodes a turn's text separately from its template tokens, so the loss mask covers exactly the text."""

    def __init__(self, vocabulary: Vocabulary, trained_role: str, id_dtype: np.dtype):
        self._encoder = Encoder(vocabulary, specials=False)
        self._trained_role = trained_role
        self._id_type = id_dtype
        start_id = vocabulary.specials[TURN_START]
        end_id = vocabulary.specials[TURN_END]
        self._head = lru_cache(16)(
            lambda role: np.insert(self._encode(format_role_line(role)), 0, start_id)
        )
        self._tail = np.insert(self._encode("\n"), 0, end_id)

    def __call__(self, turn: list[str]) -> tuple[bytes, int, int, int]:
        role, text = turn
        header = self._head(role)
        body = self._encode(escape(text))
        ids = np.concatenate([header, body, self._tail]).astype(self._id_type)
        return (
            ids.tobytes(),
            len(ids),
            len(header),
            len(header) + len(body) * (role == self._trained_role),
        )

    def _encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self._encoder.encode(text), PACKED_DTYPE)


def _assemble_tree(rows: Iterable[dict], id_dtype: np.dtype) -> dict:
    """Build a tree's sequences and node metadata from its node rows, which must be in depth-first order."""
    nodes, index_by_id, sequences = [], {}, []
    for row in rows:
        parent_index = index_by_id.get(row["parent_id"])
        ancestors = []
        start = nodes[-1]["end"] if nodes else 0
        if parent_index is not None:
            parent = nodes[parent_index]
            ancestors = list(parent["ancestors"])
            span_start = (
                ancestors.pop()[0]
                if ancestors and ancestors[-1][1] == parent["start"]
                else parent["start"]
            )
            ancestors.append((span_start, parent["end"]))
        index_by_id[row["node_id"]] = len(nodes)
        nodes.append(
            row
            | {
                "parent": parent_index,
                "start": start,
                "end": start + row["n_tokens"],
                "ancestors": ancestors,
            }
        )
        mask = np.zeros(row["n_tokens"], bool)
        mask[row["loss_start"] : row["loss_end"]] = True
        sequences.append(
            (
                np.frombuffer(row["ids"], id_dtype),
                row["position"] + np.arange(len(mask)),
                mask,
            )
        )
    ids, positions, mask = map(np.concatenate, zip(*sequences))
    return {
        "token_ids": ids.astype(np.int32),
        "position_ids": positions,
        "loss_mask": mask,
        "nodes": nodes,
    }
