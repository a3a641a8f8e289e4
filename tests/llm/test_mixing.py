"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.mixing import (
    mix_sources,
    poisson_levels,
    compute_sampling_rates,
    temperature_weights,
)
from fleetgauge.llm.queries import tempered_mixture
from tests.llm.documents import (
    assert_clashing_columns_preserved,
    document,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_sorted


@pytest.fixture
def skewed(spark):
    source = F.when(F.col("id") % 10 < 8, "large").when(F.col("id") % 10 == 8, "small")
    return spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def inverse_poisson(rate, quantile):
    pmf = (
        math.exp(-rate) * rate**count / math.factorial(count) for count in range(150)
    )
    return next(count for count, cdf in enumerate(accumulate(pmf)) if cdf > quantile)


def test_report_copy_counts_match_inverse_poisson_cdf_of_hash(spark, shared_dir):
    docs = spark.read.parquet(f"{shared_dir}/documents.parquet")
    rows = docs.select(
        "doc_id", "source", F.length("text"), F.xxhash64(F.lit(0), "doc_id", "text")
    ).collect()
    sizes = Counter()
    for _, source, size, _ in rows:
        sizes[source] += size
    total_weight = sum(map(math.sqrt, sizes.values()))
    rates = {
        name: sizes.total() / total_weight / math.sqrt(size)
        for name, size in sizes.items()
    }
    counts = {
        doc_id: inverse_poisson(rates[source], doc_hash % 2**64 / 2**64)
        for doc_id, source, _, doc_hash in rows
    }
    expected = [
        (doc_id, copy) for doc_id, count in counts.items() for copy in range(count)
    ]
    assert_rows_equal(
        tempered_mixture(spark, shared_dir).select("doc_id", "copy"), expected
    )


@pytest.mark.parametrize("rate", [1e-9, 0.3, 4.0, 900.0, 1e7])
def test_poisson_table_mean_and_variance_equal_rate(rate):
    min_count, cdf = poisson_levels(rate)
    pmf = np.diff(cdf, prepend=0, append=1)
    counts = min_count + np.arange(len(cdf) + 1)
    assert pmf @ counts == pytest.approx(rate) and pmf @ (
        counts - rate
    ) ** 2 == pytest.approx(rate)


def test_source_proportions_match_weights_throughout_shuffled_output(
    skewed, many_partitions
):
    mixed = mix_sources(
        skewed, {"large": 2, "small": 5, None: 3, "absent": 9}, total=160_000
    ).collect()
    assert len(mixed) == pytest.approx(40_000, rel=0.02)
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    for chunk in (mixed[:10_000], mixed[-10_000:]):
        proportions = {
            source: n / len(chunk)
            for source, n in Counter(row.source for row in chunk).items()
        }
        assert proportions == pytest.approx(
            {"large": 0.2, "small": 0.5, None: 0.3}, abs=0.02
        )


def test_sampling_depends_on_seed_but_not_on_partitioning(skewed):
    docs = skewed.where("doc_id < 500")
    baseline = mix_sources(docs, temperature_weights(2)).collect()
    assert (
        mix_sources(docs.repartition(5), temperature_weights(2)).collect() == baseline
    )
    assert mix_sources(docs, temperature_weights(2), seed=1).collect() != baseline


def test_single_document_can_be_heavily_upsampled(spark):
    copies = collect_sorted(
        mix_sources(documents(spark, [document(1, "a")]), {"web": 1}, total=50_000),
        "copy",
    )
    assert copies == list(zip(range(len(copies)))) and len(copies) == pytest.approx(
        50_000, rel=0.02
    )


def test_sources_without_weight_or_size_have_zero_rate(spark):
    docs = documents(
        spark,
        [
            document(1, "abcd", source="a"),
            document(2, None, source="b"),
            document(3, "ef"),
        ],
    )
    rates = compute_sampling_rates(docs, {"a": 1, "b": 1})
    assert_rows_equal(
        rates, [("a", 4, 1.0, 1.5), ("b", 0, 0.0, 0.0), ("web", 2, 0.0, 0.0)]
    )
    assert collect_sorted(
        compute_sampling_rates(docs, {"a": 1, "b": 1}, size=F.lit(1)), "rate"
    ) == [(0.0,), (1.5,), (1.5,)]
    assert (
        mix_sources(docs, {}).isEmpty()
        and mix_sources(documents(spark, []), temperature_weights(2)).isEmpty()
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"a": -1})


def test_edge_case_rows_are_replicated_unchanged(spark):
    docs = with_clashing_columns(
        documents(spark, edge_case_rows()), "Copy", "rate", "poisson"
    )
    mixed = mix_sources(
        docs, temperature_weights(1), size=F.lit(1), total=20 * len(edge_case_rows())
    )
    assert_clashing_columns_preserved(mixed)
    assert set(collect_sorted(mixed, *edge_case_rows()[0])) == {
        tuple(row.values()) for row in edge_case_rows()
    }
