"""Tests for language identification with error-correcting output codes."""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import combinations
from statistics import fmean
from string import ascii_lowercase

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_identified,
    make_codewords,
)
from fleetgauge.llm.queries import predicted_languages
from tests.llm.documents import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    document,
    document_table,
    documents,
    reference_fold,
    edge_case_rows,
    random_text,
    texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, read_rows, collect_sorted


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        document(doc_id, random_text(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    return fit_language_model(documents(spark, rows))


def test_report_has_valid_row_for_every_document(spark, corpus_dir):
    result = predicted_languages(spark, corpus_dir)
    actual = result.select(
        "doc_id", "held_out", F.col("lang_pred") == "und", F.col("score").between(0, 1)
    )
    expected = [
        (
            doc_id,
            reference_fold(doc_id, 4) == 2,
            not any(map(str.isalpha, text or "")),
            True,
        )
        for doc_id, text, *_ in map(dict.values, read_rows(corpus_dir, "documents"))
    ]
    assert_rows_equal(actual, expected)


def test_accuracy_on_held_out_documents(spark, shared_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(shared_dir, "documents")
    }
    held_out = (
        predicted_languages(spark, shared_dir)
        .where("held_out AND lang_pred != 'und'")
        .collect()
    )
    assert (
        len(held_out) > 200
        and np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out])
        > 0.97
    )


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 60])
def test_codewords_have_large_hamming_distance(n_languages):
    codewords = make_codewords(n_languages)
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) >= 0.3
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()


def test_decode_corrects_any_single_bit_error(model):
    for language, codeword in zip(model.languages, model.codewords):
        for error_mask in np.eye(len(codeword)):
            assert (
                model.decode(codeword * (1 - 2 * error_mask) * model.scales)[0]
                == language
            )


def test_decode_downweights_unreliable_bits(model):
    first, second = model.codewords[:2]
    differing_bits = np.flatnonzero(first != second)[:2]
    midpoint = first.copy()
    midpoint[differing_bits] = second[differing_bits]
    reliability = np.full(model.codewords.shape, 1 / len(first))
    assert (
        replace(model, reliability=reliability).decode(midpoint * model.scales)[1] == 0
    )
    reliability[0] = 1 / (len(first) - 2)
    reliability[0, differing_bits] = 0
    language, score = replace(model, reliability=reliability).decode(
        midpoint * model.scales
    )
    assert language == model.languages[0] and score > 0.5


def test_short_code_distinguishes_many_languages(spark):
    def make_text(language, seed):
        return "".join(
            random.Random(seed).choices(
                random.Random(language).sample("abcdefghijklmnop ", 6), k=300
            )
        )

    rows = [document(n, make_text(n % 12, n), f"l{n % 12}") for n in range(120)]
    model = fit_language_model(documents(spark, rows[:96]))
    assert (
        identify_languages(documents(spark, rows[96:]), model)
        .where("lang != lang_pred")
        .isEmpty()
    )


def test_model_scales_to_1000_languages(spark):
    rows = [
        document(n, "".join(random.Random(n).choices(ascii_lowercase, k=40)), f"l{n}")
        for n in range(1000)
    ]
    model = fit_language_model(documents(spark, rows))
    assert len(model.languages) == 1000
    assert (
        identify_languages(documents(spark, rows[::10]), model)
        .where("lang != lang_pred")
        .isEmpty()
    )


def test_predictions_and_scores_match_reference(spark, model):
    def hash_ngrams(text):
        data = (
            (
                " "
                + " ".join(re.sub(r"[\x00-\x40\x5b-\x60\x7b-\x7f]", " ", text).split())
                + "   "
            )
            .encode()
            .lower()
        )
        ngrams = [
            int.from_bytes(data[i : i + n], "little")
            for i in range(len(data) - 3)
            for n in (2, 3, 4)
        ]
        return [ngram * 0x9E3779B1 % 2**32 >> 15 for ngram in ngrams]

    langs, bits = sorted(SYLLABLES), range(7)
    code = dict(zip(langs, make_codewords(4).tolist()))
    train_texts = {
        lang: [random_text(n, lang=lang) for n in range(i, 40, 4)]
        for i, lang in enumerate(SYLLABLES)
    }
    counts = {
        lang: Counter(bucket for text in samples for bucket in hash_ngrams(text))
        for lang, samples in train_texts.items()
    }

    @cache
    def weight(bucket, bit):
        freqs = [
            [
                counts[n][bucket] / counts[n].total()
                for n in langs
                if code[n][bit] == sign
            ]
            for sign in (1, -1)
        ]
        return math.log((fmean(freqs[0]) + 1e-6) / (fmean(freqs[1]) + 1e-6))

    @cache
    def margin(text, bit):
        return fmean(weight(bucket, bit) for bucket in hash_ngrams(text))

    scales = [
        fmean(abs(fmean(margin(text, bit) for text in train_texts[n])) for n in langs)
        + 1e-6
        for bit in bits
    ]

    def loss(text, lang):
        reliability = [
            fmean(
                (margin(sample, bit) > 0) == (code[lang][bit] > 0)
                for sample in train_texts[lang]
            )
            + 1e-6
            for bit in bits
        ]
        outputs = [max(-2, min(2, margin(text, bit) / scales[bit])) for bit in bits]
        return fmean(
            [math.exp(-code[lang][bit] * outputs[bit]) for bit in bits], reliability
        )

    test_texts = [
        random_text("new", 9, "bb"),
        "Ka-MA, 12 ra!",
        random_text(1, 4, "cc") + " " + random_text(2, 3, "dd"),
    ]
    actual = collect_sorted(
        identify_languages(texts(spark, *test_texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    for text, (_, language, score) in zip(test_texts, actual, strict=True):
        (best_loss, best_lang), (second_loss, _), *_ = sorted(
            (loss(text, lang), lang) for lang in langs
        )
        assert (language, score) == (
            best_lang,
            pytest.approx(1 - best_loss / second_loss, abs=1e-4),
        )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    rows = [
        document(doc_id, random_text(doc_id, 9, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    relabelled = [
        (
            row | {"lang": "zz", "source": "zz"}
            if reference_fold(row["doc_id"], 4) == 2
            else row
        )
        for row in rows
    ]
    for name, table in (("true", rows), ("false", relabelled)):
        (tmp_path / name).mkdir()
        pq.write_table(document_table(table), tmp_path / name / "documents.parquet")
    assert rows != relabelled
    assert_rows_equal(
        predicted_languages(spark, f"{tmp_path}/false"),
        collect_sorted(predicted_languages(spark, f"{tmp_path}/true")),
    )


def test_unknown_script_is_ambiguous_and_text_without_letters_is_undetermined(
    spark, model
):
    docs = with_clashing_columns(
        texts(spark, random_text("new", 5, "cc"), "日本語のテキスト", "12 + 34", None),
        "SCORE",
    )
    result = identify_languages(docs, model)
    assert_clashing_columns_preserved(result)
    assert collect_sorted(result, "doc_id", "ambiguous") == [
        (0, False),
        (1, True),
        (2, True),
        (3, True),
    ]
    assert collect_sorted(result.where("doc_id != 1"), "doc_id", "lang_pred") == [
        (0, "cc"),
        (2, "und"),
        (3, "und"),
    ]


def test_models_with_zero_or_one_language(spark):
    docs = texts(spark, "words", "42")
    empty_model, single_lang_model = (
        fit_language_model(documents(spark, [document(1, "abc", lang)]))
        for lang in (None, "xx")
    )
    assert collect_sorted(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == [("und", 0.0), ("und", 0.0)]
    assert collect_sorted(
        identify_languages(docs, single_lang_model), "lang_pred", "score"
    ) == [("und", 0.0), ("xx", 1.0)]


def test_filter_keeps_unambiguous_documents_and_fills_in_language(spark, model):
    docs = with_clashing_columns(
        documents(spark, edge_case_rows()), "score", "ambiguous"
    )
    filtered = filter_identified(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert_clashing_columns_preserved(filtered)
    languages = dict(collect_sorted(filtered, "doc_id", "lang"))
    assert set(range(40)) <= languages.keys() and not languages.keys() & set(
        range(100, 106)
    )
    assert languages[-(2**63)] == "aa"
