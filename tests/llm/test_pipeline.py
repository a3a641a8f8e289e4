"""Tests for the corpus pipeline stages, from raw documents to tokens."""

from collections import Counter

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from fleetgauge.llm.corpus import stage
from fleetgauge.llm.language_id import fit_language_model
from tests.llm.documents import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    document,
    document_table,
    documents,
    nulls_last,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, read_rows, collect_sorted


def test_each_stage_consumes_previous_stage_output(spark):
    docs, ids_by_stage = (
        with_clashing_columns(
            documents(spark, edge_case_rows()), "score", "copy", "document", "token_ids"
        ),
        [],
    )
    for _, apply_stage in STAGES[:-1]:
        stage_input, docs = docs, stage(apply_stage(spark, docs, ""))
        assert docs.dtypes == stage_input.dtypes
        ids_by_stage.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
    identified, exact_deduped, near_deduped, mixed = ids_by_stage
    duplicate_ids = set(range(110, 116))
    assert not set(identified) & set(range(100, 106)) and duplicate_ids <= set(
        identified
    )
    assert (
        set(exact_deduped) & duplicate_ids == {113, 114, 115}
        and exact_deduped.count(200) == 1
    )
    assert set(near_deduped) & duplicate_ids == {113} and set(range(40)) <= set(
        near_deduped
    )
    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)
    tokenized = STAGES[-1][1](spark, docs, "")
    assert_clashing_columns_preserved(tokenized)
    assert collect_sorted(tokenized, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id in mixed
    ]


def applied(spark, stage_name, rows):
    return dict(STAGES)[stage_name](spark, documents(spark, rows), "")


def test_exact_dedup_keeps_longest_document_per_normalized_text(spark):
    def remove_whitespace(text):
        return b"".join((text or "").encode().split())

    preferred_last = sorted(
        edge_case_rows(),
        key=lambda row: (-len(row["text"] or ""), nulls_last(row["doc_id"])),
        reverse=True,
    )
    expected = {remove_whitespace(row["text"]): row["doc_id"] for row in preferred_last}
    deduped = applied(spark, "exact_dedup", edge_case_rows()).collect()
    assert (
        len(deduped) == len(expected)
        and {remove_whitespace(row.text): row.doc_id for row in deduped} == expected
    )


def test_near_dedup_keeps_one_edge_case_row_per_cluster(spark):
    id_counts = Counter(
        row.doc_id
        for row in applied(spark, "simhash_near_dedup", edge_case_rows()).collect()
    )
    assert [id_counts[doc_id] for doc_id in (*range(100, 104), *range(110, 116))] == [
        1,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert [id_counts[doc_id] for doc_id in (None, 200, 201, 202)] == [
        1,
        1,
        2,
        1,
    ] and set(range(40)) <= id_counts.keys()


def test_mixing_only_resamples_edge_case_rows_and_is_deterministic(spark):
    mixed = collect_sorted(applied(spark, "mix_sources", edge_case_rows()))
    assert set(mixed) < {tuple(row.values()) for row in edge_case_rows()} and len(
        set(mixed)
    ) < len(mixed)
    assert mixed == collect_sorted(
        applied(spark, "mix_sources", edge_case_rows()[::-1])
    )


def test_edge_case_rows_and_large_text_are_tokenized_without_truncation(
    spark, library_tokenizer
):
    rows = [*edge_case_rows(), document(300, random_text("huge", 1000) * 1000)]
    assert len(rows[-1]["text"]) > 5 << 20
    expected = [
        (row["doc_id"], len(library_tokenizer.encode(row["text"] or "")), True)
        for row in rows
    ]
    assert_rows_equal(
        applied(spark, "bpe_encode_decode", rows).select(
            "doc_id", "n_tokens", "round_trips"
        ),
        expected,
    )


def test_unlabelled_corpus_keeps_its_texts_or_uses_pretrained_model(spark, tmp_path):
    labelled = [
        document(doc_id, random_text(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 5)
    ]
    unlabelled = [
        row | {"lang": None}
        for row in [*labelled, document(20, "12 + 34"), labelled[0] | {"doc_id": 21}]
    ]
    assert collect_sorted(applied(spark, "language_id", unlabelled), "doc_id") == [
        (n,) for n in (*range(20), 21)
    ]

    pq.write_table(document_table(unlabelled), tmp_path / "documents.parquet")
    tokens = run(
        spark,
        str(tmp_path),
        fit_language_model(documents(spark, labelled)),
        f"{tmp_path}/dropped",
    )
    output_langs = dict(collect_sorted(tokens, "doc_id", "lang"))
    dropped = spark.read.parquet(f"{tmp_path}/dropped")
    assert output_langs and all(
        labelled[doc_id]["lang"] == lang for doc_id, lang in output_langs.items()
    )
    dropped_by_mixing = dict.fromkeys(
        set(range(20)) - output_langs.keys(), "mix_sources"
    )
    assert dict(collect_sorted(dropped, "doc_id", "reason")) == {
        **dropped_by_mixing,
        20: "language_id",
        21: "exact_dedup",
    }


def test_output_tokens_decode_to_input_documents(spark, corpus_dir, library_tokenizer):
    input_docs = {
        (row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")
    }
    result = run(spark, corpus_dir).collect()
    assert bool(result) == bool(input_docs)
    assert {
        (row.doc_id, library_tokenizer.decode(row.token_ids, skip_special_tokens=False))
        for row in result
    } <= input_docs
