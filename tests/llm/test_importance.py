"""Tests that importance resampling matches Python and SQL references and its cutoff is exact despite sketch error."""

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.cutoffs import find_rank_bounds, get_row_at_rank
from fleetgauge.llm.importance import (
    HashedNgramFeatures,
    kl_divergence,
    fit_importance,
    rank_sample,
    resample,
    score_importance,
)
from fleetgauge.llm.queries import benchmark_like_draw
from fleetgauge.llm.queries_sql import BENCHMARK_LIKE_DRAW
from tests.llm.documents import (
    assert_clashing_columns_preserved,
    document,
    document_table,
    documents,
    nulls_last,
    edge_case_rows,
    random_text,
    texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, executed_plan, read_rows, collect_sorted

TARGET = [random_text(seed, 200, "bb") for seed in range(30)] + [
    None,
    "",
    "İSTANBUL Ünd_x9 K",
]


def reference_sample_report(
    rows, target_texts, percent=10, max_ngram=1, n_buckets=10_000
):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(words):
        ngrams = [
            words[i : i + n]
            for n in range(1, max_ngram + 1)
            for i in range(len(words) - n + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    features = [hash_ngrams(tokenize(row["text"])) for row in rows]
    source_counts = Counter(b for buckets in features for b in buckets)
    target_counts = Counter(
        b for text in target_texts for b in hash_ngrams(tokenize(text))
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in range(n_buckets)
    ]
    report, eligible = [], []
    for row, buckets in zip(rows, features):
        hash_key = f"2024:{'' if row['doc_id'] is None else row['doc_id']}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        report.append([row["doc_id"], len(buckets), weight, score, None])
        eligible += report[-1:] * (len(tokenize(row["text"])) >= 20)
    eligible.sort(key=lambda record: (-record[3], nulls_last(record[0])))
    for rank, record in enumerate(eligible[: percent * len(eligible) // 100], 1):
        record[4] = rank
    return report


@pytest.fixture(params=["shared", "odd", "no target", "no documents"])
def tables(request, shared_dir, tmp_path):
    if request.param == "shared":
        return shared_dir
    rows = edge_case_rows() * (request.param != "no documents")
    target_texts = TARGET * (request.param != "no target")
    pq.write_table(document_table(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"text": pa.array(target_texts, pa.string())}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_report_matches_python_and_sql_references(spark, tables):
    report_df = benchmark_like_draw(spark, tables)
    target_texts = [row["text"] for row in read_rows(tables, "benchmark")]
    assert report_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_rows_equal(
        report_df, reference_sample_report(read_rows(tables, "documents"), target_texts)
    )
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        assert_rows_equal(report_df, connection.sql(BENCHMARK_LIKE_DRAW).fetchall())


@pytest.mark.parametrize("percent", [0, 60, 100])
def test_ranking_with_trigrams_and_many_duplicate_rows(spark, many_partitions, percent):
    rows = edge_case_rows() + [document(7, random_text("flood", 30, "bb"))] * 200
    docs_df = documents(spark, rows)
    scored_df = score_importance(
        docs_df,
        fit_importance(docs_df, texts(spark, *TARGET), HashedNgramFeatures(3, 97)),
    ).drop("text")
    report_df = rank_sample(scored_df, percent, accuracy=2).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
    assert_rows_equal(report_df, reference_sample_report(rows, TARGET, percent, 3, 97))


def test_multi_megabyte_text_is_not_truncated(spark):
    rows = [
        document(
            1, f"{random_text('huge', 5000)} " * 200 + random_text("tail", 5000, "bb")
        ),
        document(2, random_text("short")),
    ]
    docs_df = documents(spark, rows)
    scored_df = score_importance(
        docs_df, fit_importance(docs_df, texts(spark, *TARGET))
    )
    assert_rows_equal(
        scored_df.select("doc_id", "n_features", "weight"),
        [record[:3] for record in reference_sample_report(rows, TARGET)],
    )


def test_rank_bounds_leave_few_rows_to_sort(spark):
    scores_df = spark.range(200_000, numPartitions=5).select(
        (F.col("id") * 7919 % 200_000).alias("score"), "id"
    )
    bounds = find_rank_bounds(scores_df, "score", 20_000, 200_000)
    assert (
        bounds.low <= 180_000 <= bounds.high and bounds.n_above == 199_999 - bounds.high
    )
    assert bounds.n_inside < 400


def test_rank_bounds_widen_when_sketch_is_inaccurate(spark, monkeypatch):
    original_percentile_approx = F.percentile_approx
    monkeypatch.setattr(
        F,
        "percentile_approx",
        lambda col, *args: original_percentile_approx(col + 300, *args),
    )
    scores_df = spark.range(1000, numPartitions=3).withColumn("score", F.col("id"))
    assert find_rank_bounds(scores_df, "score", 500, 1000, accuracy=20).n_tries > 1
    assert [
        get_row_at_rank(scores_df, "score", ["id"], rank, 1000, 20).id
        for rank in (1, 500, 1000)
    ] == [999, 500, 0]


def test_resampling_favours_target_without_shuffling_text(spark, tmp_path):
    rows = [
        document(n, random_text(f"corpus {n}", lang=lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc", "dd"] * 100)
    ]
    pq.write_table(document_table(rows), tmp_path / "documents.parquet")
    docs_df = with_clashing_columns(
        spark.read.parquet(str(tmp_path)),
        "score",
        "id",
        "no_id",
        "rank",
        "total",
        "position",
    )
    model = fit_importance(docs_df, texts(spark, *TARGET))
    sampled_df = resample(docs_df, model, 12.5)
    ranked_df = rank_sample(score_importance(docs_df, model), 12.5)
    assert sampled_df.columns == docs_df.columns and "Exchange" not in executed_plan(
        sampled_df
    )
    assert collect_sorted(sampled_df, "doc_id") == collect_sorted(
        ranked_df.dropna(subset="rank"), "doc_id"
    )
    assert sampled_df.count() == 50 and sampled_df.where("lang = 'bb'").count() > 35
    assert_clashing_columns_preserved(ranked_df)


def test_kl_divergence_matches_reference(spark):
    def bucket_probabilities(words):
        counts = Counter(zlib.crc32(word.encode()) % 7 for word in words)
        return [(counts[bucket] + 1) / (len(words) + 7) for bucket in range(7)]

    target_df = texts(spark, "a B b", None, "c c c")
    features = HashedNgramFeatures(n_buckets=7)
    for docs_df, words in (
        (texts(spark, "a a", "", "d, e!"), "aade"),
        (documents(spark, []), ""),
        (target_df, "abbccc"),
    ):
        expected = sum(
            p * math.log(p / q)
            for p, q in zip(bucket_probabilities("abbccc"), bucket_probabilities(words))
        )
        assert kl_divergence(docs_df, target_df, features) == pytest.approx(expected)
