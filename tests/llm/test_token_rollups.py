"""Tests for token totals maintained incrementally from signed deltas."""

from collections import Counter
from unittest import mock

import pytest

from fleetgauge.llm import token_rollups
from fleetgauge.llm.bpe import token_count
from fleetgauge.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
    word_count,
)
from fleetgauge.sources.filesystem import FileSystemClient
from tests.llm.documents import documents, edge_case_rows, with_clashing_columns
from tests.support import SimulatedCrash, assert_rows_equal, collect_sorted


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, f"{tmp_path}/totals")


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "source string, lang string, tokenizer string, n_tokens long"
    )


def test_totals_match_library_tokenizer_on_edge_case_rows(
    spark, rollup, vocabulary, library_tokenizer
):
    docs = with_clashing_columns(
        documents(spark, edge_case_rows()), "tokenizer", "n_tokens", "n_docs"
    )
    rollup.commit(
        insert_deltas(
            count_tokens(docs, {"bpe": token_count(vocabulary), "words": word_count()})
        ),
        "loader",
        0,
    )
    n_docs, n_tokens = Counter(), Counter()
    for row in edge_case_rows():
        text = row["text"] or ""
        for tokenizer_name, tokens in (
            ("bpe", library_tokenizer.encode(text).ids),
            ("words", text.encode().split()),
        ):
            n_docs[row["source"], row["lang"], tokenizer_name] += 1
            n_tokens[row["source"], row["lang"], tokenizer_name] += len(tokens)
    assert_rows_equal(
        rollup.totals(), [(*key, n_docs[key], n_tokens[key]) for key in n_docs]
    )


def test_totals_reflect_inserts_deletes_and_updates(rollup, counts):
    first = ("web", "en", "v1", 10)
    second = ("web", "en", "v1", 5)
    third = (None, None, "v1", None)
    rollup.commit(
        insert_deltas(counts(first, second, third, ("web", "fr", "v1", 7))), "loader", 0
    )
    rollup.commit(
        delete_deltas(counts(("web", "fr", "v1", 7), ("lost", "en", "v1", 2))),
        "loader",
        1,
    )
    rollup.commit(
        update_deltas(
            counts(first, third), counts(("web", "de", "v2", 12), (None, None, "v1", 3))
        ),
        "loader",
        2,
    )
    assert collect_sorted(rollup.totals()) == [
        (None, None, "v1", 1, 3),
        ("lost", "en", "v1", -1, -2),
        ("web", "de", "v2", 1, 12),
        ("web", "en", "v1", 1, 5),
    ]


def test_commit_is_idempotent_per_writer_and_rejects_batch_gaps(rollup, counts):
    deltas = insert_deltas(counts(("web", "en", "v1", 10)))
    batches = [("a", 0), ("a", 0), ("a", 1), ("a", 0), ("b", 0)]
    assert [rollup.commit(deltas, *batch) for batch in batches] == [
        True,
        False,
        True,
        False,
        True,
    ]
    with pytest.raises(ValueError, match="1 is next"):
        rollup.commit(deltas, "b", 2)
    assert collect_sorted(rollup.totals()) == [("web", "en", "v1", 3, 30)]


def test_failed_commit_leaves_state_unchanged_and_can_be_retried(rollup, counts):
    deltas = insert_deltas(counts(("web", "en", "v1", 10)))
    rollup.commit(deltas, "loader", 0)
    with mock.patch.object(
        FileSystemClient, "publish_text", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        rollup.commit(deltas, "loader", 1)
    assert (
        collect_sorted(rollup.totals(), "n_tokens") == [(10,)]
        and rollup.next_batch("loader") == 1
    )
    assert rollup.commit(deltas, "loader", 1) and collect_sorted(
        rollup.totals(), "n_tokens"
    ) == [(20,)]


def test_concurrent_commits_are_applied_exactly_once(rollup, counts, monkeypatch):
    def stage_with_concurrent_commits(df):
        monkeypatch.undo()
        assert all(
            rollup.commit(deltas, *batch)
            for batch in [("loader", 0), ("loader", 1), ("other/*", 0)]
        )
        return df

    deltas = insert_deltas(counts(("web", "en", "v1", 10)))
    monkeypatch.setattr(token_rollups, "stage", stage_with_concurrent_commits)
    rollup.commit(deltas, "loader", 0)
    assert not rollup.commit(deltas, "loader", 0)
    assert collect_sorted(rollup.totals()) == [("web", "en", "v1", 3, 30)]


def test_empty_batch_only_advances_batch_id(spark, rollup):
    assert rollup.totals().isEmpty()
    assert rollup.commit(
        insert_deltas(count_tokens(documents(spark, []), {"words": word_count()})),
        "loader",
        0,
    )
    assert rollup.totals().isEmpty() and rollup.next_batch("loader") == 1
