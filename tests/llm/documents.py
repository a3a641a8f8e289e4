"""Helpers for building small document tables. All text is synthetic test data."""

import random
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": ["ka", "ma", "ra", "ta", "na", "la"],
    "bb": ["sch", "ün", "ö", "eit", "pf", "ung"],
    "cc": ["qué", "ño", "oi", "eux", "çi", "vy"],
    "dd": ["да", "не", "ко", "ст", "ли", "мы"],
}
# Column names that the operators use internally for temporary columns.
INTERNAL_COLUMN_NAMES = [
    "carried_0",
    "key",
    "place",
    "data",
    "hash",
    "count",
    "first",
    "merit",
    "sums",
    "row_no",
    "a.b",
]


def random_text(seed, n_words=60, lang="aa"):
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def document(doc_id, text, lang="aa", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def edge_case_rows():
    """Return ordinary documents plus edge cases: nulls, blanks, ties, duplicate rows and IDs, and very long texts."""
    rows = [
        document(i, random_text(i, lang=lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    text = random_text("copied", 300)
    long_text = random_text("long", 60_000)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\xa0",
        "12 + 34",
        "Word",
        "two WORDS",
        "\x00",
        "😀 é́ 𝒳",
    ]
    texts += [
        text,
        text,
        text.replace(" ", "\n"),
        f" {text} ",
        text.upper(),
        text + " ma",
        "a <|endoftext|> b",
    ]
    texts += [
        long_text,
        long_text[:9000] + random_text("tail"),
        "a" * 70_000,
        " " * 5000 + "x",
        "é" * 150,
    ]
    rows += [
        document(100 + i, text, source=f"s{i % 3}") for i, text in enumerate(texts)
    ]
    rows += [
        document(None, text),
        document(None, random_text("no id")),
        document(None, None, None, None),
    ]
    rows += [document(200, random_text("twice"))] * 2 + [
        document(201, random_text("one")),
        document(201, random_text("other")),
    ]
    rows += [document(202, random_text("tie"), source=source) for source in ("y", "x")]
    return [
        *rows,
        document(-(2**63), random_text("least"), None, None),
        document(2**63 - 2, random_text("greatest"), None),
    ]


def document_table(rows):
    return pa.Table.from_pylist(rows, SCHEMA)


def documents(spark, rows):
    return spark.createDataFrame(document_table(rows)).repartition(3)


def texts(spark, *values):
    return documents(
        spark, [document(doc_id, text) for doc_id, text in enumerate(values)]
    )


def with_clashing_columns(df, *extra_names):
    return df.withColumns(
        {name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *extra_names]}
    )


def assert_clashing_columns_preserved(df):
    assert {
        tuple(row[name] for name in INTERNAL_COLUMN_NAMES) for row in df.collect()
    } == {("mine",) * len(INTERNAL_COLUMN_NAMES)}
    assert len({name.lower() for name in df.columns}) == len(df.columns)


def nulls_last(doc_id):
    return doc_id is None, doc_id or 0


def reference_fold(doc_id, n_folds):
    return None if doc_id is None else zlib.crc32(b"%d" % doc_id) % n_folds
