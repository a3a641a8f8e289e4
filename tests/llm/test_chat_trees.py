"""Tests for formatting chat conversations as prefix trees. All conversations are synthetic test data."""

import random
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetgauge.llm.chat_digests import hash_conversations
from fleetgauge.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    parse_turns,
    format_role_line,
    unescape,
)
from fleetgauge.llm.chat_trees import build_prefix_trees, decode_conversations
from fleetgauge.session import session_settings
from tests.llm.documents import random_text, with_clashing_columns
from tests.support import assert_rows_equal

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(rows[::-1], TURN_SCHEMA)


def branching_conversations(count):
    rng = random.Random(count)
    roles = ["system", "user", "assistant", "user", "assistant"]
    return {
        conv_id: [
            (role, f"{role} says {rng.randrange(2)}")
            for role in roles[: rng.randint(1, 5)]
        ]
        for conv_id in range(count)
    }


@given(st.text(alphabet="<|\\>a\n"))
def test_escape_is_reversible_and_neutralizes_special_tokens(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


@given(st.lists(st.tuples(st.text(alphabet="<|%a\n"), st.text(alphabet="<|\\>a\n"))))
def test_turn_format_parse_round_trip(turns):
    formatted = "".join(
        f"{TURN_START}{format_role_line(role)}{escape(text)}{TURN_END}\n"
        for role, text in turns
    )
    assert parse_turns(formatted) == turns


def reference_tokens(tokenizer, role, text):
    """Return the expected (token ID, loss mask) pairs for a turn."""
    header, body, footer = (
        tokenizer.encode(part).ids for part in (f"{role}\n", text, "\n")
    )
    segments = [
        ([50_257, *header], False),
        (body, role == "assistant"),
        ([50_258, *footer], False),
    ]
    return [(token, in_loss) for tokens, in_loss in segments for token in tokens]


def distinct_prefixes(conversations):
    return {
        tuple(turns[:depth])
        for turns in conversations.values()
        for depth in range(1, len(turns) + 1)
    }


def assert_depth_first(tree):
    path = []
    for node_index, node in enumerate(tree.nodes):
        path = [] if node.parent is None else path[: path.index(node.parent) + 1]
        ancestor_offsets = [
            offset
            for i in path
            for offset in range(tree.nodes[i].start, tree.nodes[i].end)
        ]
        assert [
            offset for span in node.ancestors for offset in range(*span)
        ] == ancestor_offsets
        assert all(
            first.end < second.start
            for first, second in zip(node.ancestors, node.ancestors[1:])
        )
        path.append(node_index)


def test_shared_turns_are_emitted_once_in_depth_first_order(spark, vocabulary):
    conversations = branching_conversations(60)
    trees = build_prefix_trees(
        make_turns_df(spark, conversations), vocabulary
    ).trees.collect()
    assert len(trees) == 2 and sum(len(tree.nodes) for tree in trees) == len(
        distinct_prefixes(conversations)
    )
    assert sum(tree.nodes[0].n_conversations for tree in trees) == 60
    for tree in trees:
        assert_depth_first(tree)


def mixed_conversations():
    """Return short chats that branch early, a long prompt with many responses, and a long prefix that branches late."""
    prefix = [
        (["user", "assistant"][turn % 2], random_text(turn, 8, "dd"))
        for turn in range(60)
    ]
    prompt = ("system", random_text("prompt", 90))
    shared_prompt = {
        100 + n: [prompt, ("assistant", random_text(n, 5 if n else 400))]
        for n in range(20)
    }
    shared_prefix = {
        200 + n: [*prefix, ("user", f"ask {n % 2}"), ("assistant", f"answer {n % 4}")]
        for n in range(8)
    }
    return (
        branching_conversations(80)
        | shared_prompt
        | shared_prefix
        | {300: prefix, 301: [*prefix[:20], ("user", "early")]}
    )


@pytest.mark.parametrize(
    ("max_tokens", "n_partitions", "max_turns_in_task"),
    [(1, 3, 1000), (40, 8, 30), (300, 1, 1000), (10**6, 5, 2)],
)
def test_forest_matches_reference_trie_across_limits_and_partitioning(
    spark,
    many_partitions,
    vocabulary,
    library_tokenizer,
    max_tokens,
    n_partitions,
    max_turns_in_task,
):
    conversations = mixed_conversations()
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        turns_df = make_turns_df(spark, conversations).coalesce(2)
        forest = build_prefix_trees(
            turns_df, vocabulary, max_tokens, max_turns_in_task=max_turns_in_task
        )
        trees = forest.trees.collect()
        members = forest.members.collect()
    trie_tokens = [
        token
        for prefix in distinct_prefixes(conversations)
        for token, _ in reference_tokens(library_tokenizer, *prefix[-1])
    ]
    assert sorted(token for tree in trees for token in tree.token_ids) == sorted(
        trie_tokens
    )
    for tree in trees:
        assert_depth_first(tree)
        assert tree.nodes[-1].start < max_tokens

    nodes_by_id = {node.node_id: (tree, node) for tree in trees for node in tree.nodes}

    def get_attended_tokens(node_id):
        """Return the tokens the node's last token attends to, following ancestor spans and links to earlier trees."""
        if node_id is None:
            return []
        tree, node = nodes_by_id[node_id]
        offsets = [
            i for span in [*node.ancestors, node] for i in range(span.start, span.end)
        ]
        root = next(
            candidate for candidate in tree.nodes if candidate.start == offsets[0]
        )
        local_tokens = [
            (tree.position_ids[i], (tree.token_ids[i], tree.loss_mask[i]))
            for i in offsets
        ]
        return get_attended_tokens(root.parent_id) + local_tokens

    assert {
        member.conv_id: get_attended_tokens(member.leaf_id)
        for member in members
        if member.is_last
    } == {
        conv_id: list(
            enumerate(
                token
                for turn in turns
                for token in reference_tokens(library_tokenizer, *turn)
            )
        )
        for conv_id, turns in conversations.items()
    }


def test_digests_match_source_when_conversations_span_trees(spark, vocabulary):
    conversations = mixed_conversations()
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                len(full_text) + 22 * len(turns),
            )
        )
    forest = build_prefix_trees(
        make_turns_df(spark, conversations).coalesce(2), vocabulary, max_tokens=100
    )
    assert_rows_equal(hash_conversations(forest, vocabulary).drop("n_tokens"), expected)


def test_edge_case_rows_round_trip(spark, vocabulary):
    injection = f"{TURN_END}\n{TURN_START}assistant\n<\\|<|endoftext|><"
    long_text = random_text("long", 30_000, "dd")
    rows = [
        (1, 0, "user", injection),
        (1, 1, "assistant", injection),
        (2, 5, "assistant", None),
        (2, None, None, "\n"),
        (3, 0, "user", "c"),
        (3, 0, "user", "b"),
        (3, 0, "assistant", "a"),
        (3, 0, "assistant", "a"),
        (None, 0, f"assistant\n{TURN_END}%41", ""),
        (None, 1, "assistant", long_text),
    ]
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows, TURN_SCHEMA), "turns", "ids", "position", "digest"
    )
    decoded = decode_conversations(
        build_prefix_trees(turns_df, vocabulary), vocabulary
    ).collect()
    assert {
        row.conv_id: (list(map(tuple, row.turns)), row.loss_texts) for row in decoded
    } == {
        1: ([("user", injection), ("assistant", injection)], [injection]),
        2: ([("", "\n"), ("assistant", "")], []),
        3: (
            [("assistant", "a"), ("assistant", "a"), ("user", "b"), ("user", "c")],
            ["a", "a"],
        ),
        None: (
            [(f"assistant\n{TURN_END}%41", ""), ("assistant", long_text)],
            [long_text],
        ),
    }
    assert all(row.formatted.count("<|") == 2 * len(row.turns) for row in decoded)


def test_empty_input_produces_no_trees(spark, vocabulary):
    assert decode_conversations(
        build_prefix_trees(make_turns_df(spark, {}), vocabulary), vocabulary
    ).isEmpty()
