"""Tests for the quality classifier: text statistics, lasso solver, compiled rules and held-out accuracy."""

import math
import os
import re
import unicodedata
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import read_documents, read_labels, text_or_empty
from fleetgauge.llm.quality import fit_quality_model, filter_high_quality, score_quality
from fleetgauge.llm.quality_audit import rule_report, threshold_report
from fleetgauge.llm.queries import quality_scores
from fleetgauge.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    evaluate_rule,
    fit_rule_ensemble,
    lasso_path,
)
from fleetgauge.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm.documents import (
    assert_clashing_columns_preserved,
    document,
    document_table,
    documents,
    reference_fold,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, executed_plan, read_rows, collect_sorted

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
HANDCRAFTED_MODEL = RuleEnsemble(
    1.5,
    (
        (Condition("n_words", True, 20), Condition("upper_share", True, 0.5)),
        (Condition("n_words", False, 2),),
        (Condition("repeated_word_share", True, 0.25),),
    ),
    (-4.0, -3.0, 0.5),
)


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = re.findall(r"[^\r\n]+", text)
    categories = list(map(unicodedata.category, text))
    n_letters = sum(category[0] in "LM" for category in categories)
    n_digits = sum(category[0] == "N" for category in categories)
    n_punctuation = sum(map(text.count, """.,;:?!'"()-。、，；：？！"""))
    n_non_space = sum(map(len, words))

    def ratio(numerator, denominator):
        return numerator / max(denominator, 1)

    def duplicate_ratio(items):
        return ratio(len(items) - len(set(items)), len(items))

    values = [
        *(
            len(text),
            len(words),
            len(lines),
            ratio(n_non_space, len(words)),
            max(map(len, words), default=0),
        ),
        *(
            ratio(len(words), len(lines)),
            ratio(n_letters, len(text)),
            ratio(categories.count("Lu"), n_letters),
        ),
        *(
            ratio(count, len(text))
            for count in (
                n_digits,
                n_punctuation,
                n_non_space - n_letters - n_digits - n_punctuation,
            )
        ),
        ratio(sum(len(word) <= 3 for word in words), len(words)),
        *(
            duplicate_ratio(words),
            duplicate_ratio(list(zip(words, [*words[1:], None]))),
            duplicate_ratio(lines),
        ),
        ratio(
            sum(line.rstrip(" ").endswith(tuple('.?!"。？！')) for line in lines),
            len(lines),
        ),
    ]
    return dict(zip(STATISTIC_NAMES, values))


def reference_score(model, text):
    matched_weights = [
        weight
        for rule, weight in zip(model.rules, model.weights)
        if evaluate_rule(rule, reference_statistics(text))
    ]
    return 1 / (1 + math.exp(-model.intercept - sum(matched_weights)))


def label_table(pairs):
    return pa.Table.from_pylist(
        [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs],
        LABEL_SCHEMA,
    )


def write_corpus(directory, rows, labels):
    directory.mkdir(exist_ok=True)
    pq.write_table(document_table(rows), directory / "documents.parquet")
    pq.write_table(label_table(labels), directory / "labels.parquet")
    return str(directory)


def test_statistics_match_reference(spark):
    rows = [
        *edge_case_rows(),
        document(1, "Buy NOW!!! 3 for $5 ### |\r\nsame line.\nsame line.\n\n本です。 "),
    ]
    for text, actual in (
        documents(spark, rows)
        .select("text", text_statistics(text_or_empty()))
        .collect()
    ):
        assert actual.asDict() == pytest.approx(reference_statistics(text))


def test_compiled_rules_match_reference_on_edge_case_rows(spark):
    rows = [*edge_case_rows(), document(1, random_text("huge", 5000).upper() * 200)]
    scored = score_quality(documents(spark, rows), HANDCRAFTED_MODEL).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert row.score == pytest.approx(
            reference_score(HANDCRAFTED_MODEL, row.text)
        ) and row.predicted == (row.score >= 0.3)
        is_mostly_upper, is_short, is_repetitive = (
            evaluate_rule(rule, reference_statistics(row.text))
            for rule in HANDCRAFTED_MODEL.rules
        )
        reasons = [
            "n_words > 20 and upper_share > 0.5",
            "n_words <= 2",
            "repeated_word_share <= 0.25",
        ]
        assert row.objections == list(
            compress(reasons, [is_mostly_upper, is_short, not is_repetitive])
        )


def test_scoring_is_single_pass_without_shuffle_or_python_udf(spark, shared_dir):
    plan = executed_plan(
        filter_high_quality(
            read_documents(spark, shared_dir), HANDCRAFTED_MODEL
        ).select("doc_id")
    )
    assert (
        "Exchange" not in plan and "Python" not in plan and plan.count("Generate") == 1
    )


def test_lasso_weights_satisfy_kkt_conditions():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(3000, bool), rng.random((3000, 40)) < 0.3])
    labels = (rng.logistic(size=3000) < design[:, 1:4] @ [2, -3, 1]).astype(float)
    penalties = [0.05, 0.015, 0.001]
    path = lasso_path(design, labels, penalties)
    for penalty, weights in zip(penalties, path):
        gradient = (
            (labels - 1 / (1 + np.exp(-(design @ weights)))) @ design / len(labels)
        )
        active_set = np.flatnonzero(weights[1:]) + 1
        assert abs(gradient[0]) < 1e-4 and np.abs(gradient).max() < penalty + 1e-4
        assert gradient[active_set] == pytest.approx(
            penalty * np.sign(weights[active_set]), abs=1e-4
        )
    assert list(np.flatnonzero(path[1])) == [0, 1, 2, 3]


def test_rule_ensemble_recovers_conjunction_from_noisy_data():
    rng = np.random.default_rng(1)
    features = {name: rng.random(4000) for name in "abcdef"}
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.3)
    model = fit_rule_ensemble(
        features,
        (true_labels ^ (rng.random(4000) < 0.02)).astype(float),
        n_trees=30,
        depth=3,
    )
    assert [condition[:2] for condition in model.rules[0]] == [
        ("a", True),
        ("b", False),
    ]
    assert ((model.log_odds(features) > 0) == true_labels).mean() > 0.99 and len(
        model.rules
    ) < 80
    assert RuleEnsemble.from_json(model.to_json()) == model


def test_accuracy_and_recall_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    report = quality_scores(spark, data_dir)
    assert report.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = report.collect()
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    assert len(rows) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    assert all(
        row.held_out == (reference_fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    labels_and_preds = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([label == predicted for label, predicted in labels_and_preds]) > 0.95
    assert np.mean([predicted for label, predicted in labels_and_preds if label]) > 0.99


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, shared_dir, tmp_path
):
    rows = [
        row | {"lang": "zz", "source": str(row["doc_id"])}
        for row in read_rows(shared_dir, "documents")
    ]
    labels = [
        (row["doc_id"], row["quality"]) for row in read_rows(shared_dir, "labels")
    ]
    flipped = [
        (doc_id, quality ^ (reference_fold(doc_id, 5) == 0))
        for doc_id, quality in labels
    ]
    altered_dir = write_corpus(tmp_path, rows[::-1], flipped)
    assert collect_sorted(quality_scores(spark, altered_dir)) == collect_sorted(
        quality_scores(spark, shared_dir)
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, shared_dir):
    docs = read_documents(spark, shared_dir)
    labels = read_labels(spark, shared_dir)
    assert fit_quality_model(
        docs.repartition(5), labels.union(labels), 150
    ) == fit_quality_model(docs, labels, 150)
    same_id_docs = docs.withColumn("doc_id", F.lit(1))
    positive_labels = spark.createDataFrame(label_table([(1, 1)]))
    assert fit_quality_model(
        same_id_docs, positive_labels, max_examples=7
    ) == RuleEnsemble(pytest.approx(math.log(7.5 / 0.5)))


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 1), (2, 1)],
        [
            (1, 0),
            (1, 1),
            (1, 1),
            (None, 0),
            (2, None),
            (3, 7),
            (999, 0),
            (100, 0),
            (200, 1),
        ],
    ],
)
def test_every_row_is_scored_with_edge_case_labels(spark, tmp_path, labels):
    scores = [
        row.score
        for row in quality_scores(
            spark, write_corpus(tmp_path, edge_case_rows(), labels)
        ).collect()
    ]
    assert len(scores) == len(edge_case_rows()) and all(
        0 < score < 1 for score in scores
    )
    assert labels or set(scores) == {0.5}


def test_handles_empty_table_and_clashing_columns(spark, tmp_path):
    assert quality_scores(spark, write_corpus(tmp_path, [], [(1, 1)])).isEmpty()
    docs = with_clashing_columns(
        documents(spark, edge_case_rows()[:50]),
        "Score",
        "statistics",
        "quality",
        "n_words",
    )
    model = fit_quality_model(
        docs,
        spark.createDataFrame(label_table([(n, int(n < 100)) for n in range(110)])),
    )
    assert_clashing_columns_preserved(score_quality(docs, model))
    filtered = filter_high_quality(docs, model)
    assert filtered.columns == docs.columns and collect_sorted(
        filtered, "doc_id", "Score"
    ) == [(n, "mine") for n in range(40)]


def test_rule_report_counts_every_document(spark):
    rows, expected = edge_case_rows(), []
    doc_statistics = [reference_statistics(row["text"]) for row in rows]
    for rule, weight in zip(HANDCRAFTED_MODEL.rules, HANDCRAFTED_MODEL.weights):
        matches = np.array(
            [evaluate_rule(rule, statistics) for statistics in doc_statistics]
        )
        expected.append(
            (
                " and ".join(map(str, rule)),
                weight,
                matches.sum(),
                matches.mean(),
                (weight * matches).std(),
            )
        )
    assert_rows_equal(
        rule_report(
            with_clashing_columns(documents(spark, rows), "statistics", "lines"),
            HANDCRAFTED_MODEL,
        ),
        expected,
    )
    assert (
        collect_sorted(
            rule_report(documents(spark, []), HANDCRAFTED_MODEL),
            "n_documents",
            "importance",
        )
        == [(0, None)] * 3
    )
    assert rule_report(documents(spark, rows), RuleEnsemble(0.0)).isEmpty()


def test_threshold_report_matches_reference_on_edge_case_labels(spark):
    rows = edge_case_rows()
    labels = [
        (row["doc_id"], quality)
        for n, row in enumerate(rows)
        for quality in (n % 2, n % 3, None)
    ]
    valid_labels = {
        (doc_id, quality)
        for doc_id, quality in labels
        if doc_id is not None and quality in (0, 1)
    }
    scores = [
        (row["doc_id"], reference_score(HANDCRAFTED_MODEL, row["text"])) for row in rows
    ]
    labelled_scores = [
        (score, quality)
        for doc_id, score in scores
        for label_doc_id, quality in valid_labels
        if label_doc_id == doc_id
    ]
    thresholds = (0.0, 0.3, 0.85, 1.0)
    n_positive = sum(quality for _, quality in labelled_scores)
    expected = []
    for threshold in thresholds:
        accepted = [quality for score, quality in labelled_scores if score >= threshold]
        expected.append(
            (
                threshold,
                len(accepted),
                sum(accepted) / len(accepted) if accepted else None,
                sum(accepted) / n_positive,
            )
        )
    docs = with_clashing_columns(documents(spark, rows), "score", "quality")
    assert_rows_equal(
        threshold_report(
            docs,
            spark.createDataFrame(label_table(labels)),
            HANDCRAFTED_MODEL,
            thresholds,
        ),
        expected,
    )
