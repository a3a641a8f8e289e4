"""Tests for byte-level BPE, using the tokenizers library as the reference."""

import json
import os
import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetgauge.llm.bpe import decode_tokens, encode_texts
from fleetgauge.llm.bpe_transducer import PACKED_DTYPE, Decoder, Encoder
from fleetgauge.llm.bpe_vocabulary import load_vocabulary, compute_lookahead_bytes
from fleetgauge.llm.queries import token_round_trip
from tests.llm.documents import (
    assert_clashing_columns_preserved,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, read_rows, collect_sorted

TEXT_FRAGMENTS = [
    "'",
    "l",
    "re",
    "s",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "é",
    "7",
    "!",
    "😀",
    "𝒳",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
TEXTS = st.lists(
    st.tuples(
        st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3),
        st.sampled_from([1, 1, 1, 2, 40, 300]),
    )
).map(lambda runs: "".join(fragment * repeats for fragment, repeats in runs))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_in_chunks(encoder, text, chunk_size):
    packed_chunks = [
        encoder.feed(text[offset : offset + chunk_size])
        for offset in range(0, len(text), chunk_size)
    ]
    return np.frombuffer(
        b"".join(packed_chunks) + encoder.feed("", final=True), PACKED_DTYPE
    ).tolist()


def small_tokenizer(path, merges):
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(path))
    return tokenizer


def test_report_matches_library(spark, corpus_dir, library_tokenizer):
    def expected_row(row):
        ids = library_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False).encode()
        return (
            row["doc_id"],
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    assert_rows_equal(
        token_round_trip(spark, corpus_dir),
        map(expected_row, read_rows(corpus_dir, "documents")),
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(text=TEXTS, size=st.sampled_from([1, 2, 3, 7, 50, 10_000]))
def test_chunked_encoding_matches_full_text_encoding(
    encoder, library_tokenizer, text, size
):
    assert (
        encode_in_chunks(encoder, text, size)
        == library_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_character_classes_match_library_across_unicode_planes(
    encoder, library_tokenizer
):
    text = "".join(
        f"{chr(code_point)}'s1"
        for code_point in range(1, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    assert (
        encode_in_chunks(encoder, text, 4096)
        == library_tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("unit", ["a", "tion", " ", "=", "0", "語"])
def test_encoder_state_stays_bounded_on_long_pretoken(vocabulary, unit):
    encoder = Encoder(vocabulary)
    for _ in range(200):
        encoder.feed(unit * 100)
        assert encoder.backlog < 3 * vocabulary.lookahead


def test_lookahead_covers_cascading_merges(tmp_path):
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    merges = list(zip(letters, letters[1:]))[::-1]
    assert (
        compute_lookahead_bytes(merges) == len(letters) - 1
        and compute_lookahead_bytes(merges[::-1]) == 1
    )
    tokenizer = small_tokenizer(tmp_path / "chain.json", merges)
    encoder = Encoder(load_vocabulary(str(tmp_path / "chain.json")))
    for text in (letters, letters[:-1], letters * 3):
        assert encode_in_chunks(encoder, text, 1) == tokenizer.encode(text).ids


@pytest.mark.parametrize("seed", range(10))
def test_lookahead_covers_random_merge_lists(tmp_path, seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 25:
        merge = rng.choice(
            [
                pair
                for pair in product(tokens, repeat=2)
                if len("".join(pair)) <= 2 + len(merges) // 4
            ]
        )
        if "".join(merge) not in tokens:
            tokens.append("".join(merge))
            merges.append(merge)
    tokenizer = small_tokenizer(tmp_path / "random.json", merges)
    text = "".join(rng.choices("abc", k=5000))
    assert (
        encode_in_chunks(
            Encoder(load_vocabulary(str(tmp_path / "random.json"))), text, 1
        )
        == tokenizer.encode(text).ids
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_incremental_decoding_matches_library_on_invalid_utf8(
    vocabulary, library_tokenizer, ids
):
    decoder = Decoder(vocabulary)
    text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
        [], final=True
    )
    assert text == library_tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_dataframe_encode_decode_round_trip(spark, vocabulary, packed):
    docs_df = with_clashing_columns(
        documents(spark, edge_case_rows()), "token_ids", "N_TOKENS", "decoded_text"
    )
    decoded_df = decode_tokens(encode_texts(docs_df, vocabulary, packed), vocabulary)
    assert_clashing_columns_preserved(decoded_df)
    assert_rows_equal(
        decoded_df.select("decoded_text"),
        [(row["text"] or "",) for row in edge_case_rows()],
    )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    tokens_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 99_999, 65],)], "token_ids array<int>"
    )
    assert collect_sorted(decode_tokens(tokens_df, vocabulary), "decoded_text") == [
        ("",),
        ("ab",),
    ]


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="not a plain"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = tmp_path / "unordered.json"
    config = json.loads(small_tokenizer(path, [("a", "b"), ("ab", "c")]).to_str())
    config["model"]["merges"].reverse()
    path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="out of order"):
        load_vocabulary(str(path))
