"""Tests for the class-based language model and its exchange clustering."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import word_classes
from fleetgauge.llm.class_lm import fit_class_model, score_documents
from fleetgauge.llm.lexicon import hash_suffix_groups
from fleetgauge.llm.queries import class_model_scores
from fleetgauge.llm.word_classes import (
    Layout,
    exchange_units,
    emit_head_pairs,
    log_likelihood,
)
from tests.llm.documents import (
    assert_clashing_columns_preserved,
    documents,
    reference_fold,
    edge_case_rows,
    texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, read_rows


def reference_tokenize(text):
    return [*(word.decode() for word in (text or "").encode().lower().split()), ""]


def lookup_word_classes(model, words):
    n_single = model.lexicon.n_single
    head_ranks = dict(
        model.vocabulary.where(F.col("rank") < n_single)
        .select("word", "rank")
        .collect()
    )
    suffix_groups = n_single + hash_suffix_groups(
        pa.array(words), model.lexicon.n_groups
    )
    tail_classes = dict(
        model.vocabulary.select("word", "word_class").dropna().collect()
    )
    return list(
        map(
            tail_classes.get,
            words,
            model.classes[list(map(head_ranks.get, words, suffix_groups))].tolist(),
        )
    )


def test_report_has_exact_counts_and_base_scores(spark, corpus_dir):
    docs = [
        (doc_id, reference_fold(doc_id, 5) == 1, reference_tokenize(text))
        for doc_id, text, *_ in map(dict.values, read_rows(corpus_dir, "documents"))
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            base_score,
            True,
        )
        for doc_id, held_out, tokens in docs
        for base_score in [
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            )
        ]
    ]
    report_df = class_model_scores(spark, corpus_dir)
    assert_rows_equal(
        report_df.withColumn("score", F.col("score").between(-1e9, 0)).drop(
            "perplexity"
        ),
        expected,
    )


def test_class_model_outperforms_unigram_baseline_on_held_out_text(spark, shared_dir):
    held_out_df = class_model_scores(spark, shared_dir).where("held_out")
    score, base_score, n_tokens = held_out_df.agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")
    ).first()
    assert (score - base_score) / n_tokens > 0.2


@pytest.mark.parametrize(
    "bounds",
    [{"lexicon_words": 1}, {"lexicon_words": 100_000}, {"head_words": 6}],
    ids=str,
)
def test_scores_match_reference_computed_from_classes_and_counts(
    spark, many_partitions, bounds
):
    rows = edge_case_rows()
    unseen_text = "never seen ka"
    options = {"n_classes": 5, "rare_groups": 7, "sweeps": 1, **bounds}
    model = fit_class_model(documents(spark, rows), **options)
    tokens = [token for row in rows for token in reference_tokenize(row["text"])]
    counts = Counter(tokens)
    words = sorted({*tokens, *reference_tokenize(unseen_text)})
    word_to_class = dict(zip(words, lookup_word_classes(model, words)))
    bigram_counts = Counter(pairwise(word_to_class[token] for token in ["", *tokens]))
    class_totals = 0.5 * np.bincount(model.classes[-7:], minlength=5)
    for word, n in counts.items():
        class_totals[word_to_class[word]] += n + 0.5
    transitions = np.array(
        [
            [
                bigram_counts[a, b] + 5 * class_totals[b] / class_totals.sum()
                for b in range(5)
            ]
            for a in range(5)
        ]
    )
    transitions /= transitions.sum(axis=1, keepdims=True)

    def expected_scores(text):
        score = math.fsum(
            math.log10(
                transitions[word_to_class[prev], word_to_class[token]]
                * (counts[token] + 0.5)
                / class_totals[word_to_class[token]]
            )
            for prev, token in pairwise(["", *reference_tokenize(text)])
        )
        return score, 10 ** (-score / len(reference_tokenize(text)))

    inputs = [unseen_text, *(row["text"] for row in rows)]
    scored_df = score_documents(
        with_clashing_columns(texts(spark, *inputs), "Score"), model
    )
    assert_clashing_columns_preserved(scored_df)
    assert_rows_equal(
        scored_df.select("doc_id", "score", "perplexity"),
        [(n, *expected_scores(text)) for n, text in enumerate(inputs)],
    )


def test_exchange_step_matches_brute_force_search():
    def count_class_bigrams(bigrams, classes):
        membership = np.eye(4)[classes]
        return membership.T @ bigrams @ membership

    rng = np.random.default_rng(1)
    tokens = rng.zipf(1.5, 2000) % 12
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes = np.append(0, rng.integers(1, 4, 11))
    counts = count_class_bigrams(bigrams, classes)
    for unit in range(1, 12):
        likelihoods = [
            log_likelihood(
                count_class_bigrams(
                    bigrams, np.where(np.arange(12) == unit, target, classes)
                )
            )
            for target in (1, 2, 3)
        ]
        other_membership = np.eye(4)[classes] * (np.arange(12) != unit)[:, None]
        idx = [unit]
        classes[idx] = exchange_units(
            bigrams[idx] @ other_membership,
            bigrams.T[idx] @ other_membership,
            bigrams[idx, idx],
            classes[idx],
            counts,
        )
        assert np.array_equal(
            counts, count_class_bigrams(bigrams, classes)
        ) and log_likelihood(counts) == pytest.approx(max(likelihoods))


def simple_grammar():
    rng = random.Random(0)
    pos_groups = [
        [f"{pos}{i}" for i in range(15)] for pos in ("article", "noun", "verb")
    ]
    return pos_groups, [
        " ".join(rng.choice(group) for group in pos_groups * 4) for _ in range(200)
    ]


def test_clustering_recovers_parts_of_speech(spark):
    pos_groups, sentences = simple_grammar()
    model = fit_class_model(texts(spark, *sentences), n_classes=4, rare_groups=1)
    assert sorted(
        tuple(set(lookup_word_classes(model, group))) for group in pos_groups
    ) == [(1,), (2,), (3,)]


def test_tail_words_are_clustered_without_being_broadcast(spark):
    pos_groups, sentences = simple_grammar()
    rare_pos_groups = [
        [f"rare{group[0]}x{i}" for i in range(40)] for group in pos_groups
    ]
    sentences += [
        f"{a} noun1 verb1 article1 {n} verb2 {a} {n} {v} article2 noun2 {v}"
        for a, n, v in zip(*rare_pos_groups)
    ]
    model = fit_class_model(
        texts(spark, *sentences), n_classes=4, rare_groups=1, sweeps=3, head_words=45
    )
    assert len(model.classes) == 47 and len(model.lexicon.words) == 46
    group_classes = [
        tuple(set(lookup_word_classes(model, frequent + rare)))
        for frequent, rare in zip(pos_groups, rare_pos_groups)
    ]
    assert sorted(group_classes) == [(1,), (2,), (3,)]


def test_head_pair_rows_are_independent_of_corpus_size():
    units = np.random.default_rng(0).zipf(1.1, 50_000) % 4_000_000

    def emit_rows(parts_per_shard, n_tail):
        layout = Layout(4_000_000, n_tail, np.full(490, parts_per_shard))
        return [
            row
            for batch in emit_head_pairs(layout, [(-(2**63), units)])
            for row in batch.to_pylist()
        ]

    small_corpus_rows = emit_rows(1, 0)
    large_corpus_rows = emit_rows(10**6, 10**10)
    assert (
        len(small_corpus_rows) <= 2 * 490
        and [row | {"part": 0} for row in large_corpus_rows] == small_corpus_rows
    )


def test_words_with_same_suffix_are_clustered_by_context(spark):
    # Each synthetic word occurs twice. Only context distinguishes nouns from verbs.
    phrases = [f"noun{n}ing is verb{n}ing" for n in range(3000)]
    swapped = [f"verb{n}ing is noun{n}ing" for n in range(3000)]
    model = fit_class_model(texts(spark, *phrases * 2), n_classes=5, lexicon_words=100)
    scores = [
        row.score
        for row in score_documents(texts(spark, *phrases, *swapped), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert min(scores[:3000]) > max(scores[3000:]) + 1


def test_classes_are_independent_of_lexicon_size_and_partitioning(
    spark, many_partitions, monkeypatch
):
    docs_df = documents(spark, edge_case_rows())
    baseline = fit_class_model(docs_df, n_classes=5, sweeps=1)
    monkeypatch.setattr(word_classes, "_TOKENS_PER_PART", 50)
    partitioned = fit_class_model(
        docs_df.repartition(3), n_classes=5, sweeps=1, lexicon_words=1
    )
    assert np.array_equal(baseline.classes, partitioned.classes) and np.array_equal(
        baseline.transitions, partitioned.transitions
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    (row,) = score_documents(
        texts(spark, "two words"), fit_class_model(documents(spark, []))
    ).collect()
    assert (
        (row.n_tokens, row.n_known) == (3, 0)
        and row.base_score == pytest.approx(0)
        and -math.inf < row.score < 0
    )
