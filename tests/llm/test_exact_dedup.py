"""Tests for exact deduplication."""

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.exact_dedup import drop_copies, find_frequent_digests, label_copies
from fleetgauge.llm.queries import exact_copies
from fleetgauge.llm.queries_sql import EXACT_COPIES
from tests.llm.documents import (
    assert_clashing_columns_preserved,
    document,
    documents,
    edge_case_rows,
    texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, executed_plan, collect_sorted


def test_report_matches_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        assert_rows_equal(
            exact_copies(spark, corpus_dir), connection.sql(EXACT_COPIES).fetchall()
        )


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    labels_df = label_copies(texts(spark, "ab", "a b", "a\tb", "A b", None, " "))
    assert collect_sorted(labels_df, "doc_id", "keep_id", "group_size", "kept") == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
    ]


def test_sketch_finds_all_heavy_hitters_with_few_counters(spark):
    row_id = F.col("id")
    digest = (
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 10 == 1, "warm")
        .otherwise(row_id.cast("string"))
    )
    heavy_hitters = collect_sorted(
        find_frequent_digests(
            spark.range(0, 60_000, 1, 7).select(digest.alias("text_sha256")), 100
        )
    )
    assert {("hot",), ("warm",)} <= set(heavy_hitters) and len(heavy_hitters) <= 100


@pytest.mark.parametrize("counters", [1, 20])
def test_hot_key_split_does_not_change_result(spark, many_partitions, counters):
    hot_key_rows = [
        document(1000 + i % 150, "the same" + " " * (i % 3)) for i in range(300)
    ]
    docs_df = documents(
        spark,
        edge_case_rows()
        + hot_key_rows
        + [document(2000 + n, f"text {n // 2}") for n in range(400)],
    )
    labels = collect_sorted(label_copies(docs_df))
    assert collect_sorted(label_copies(docs_df, counters)) == labels
    assert_rows_equal(
        drop_copies(docs_df, counters).select("doc_id"),
        [row[:1] for row in labels if row[3]],
    )


def test_drop_copies_preserves_columns_and_uses_them_as_tiebreakers(spark):
    docs_df = with_clashing_columns(
        documents(spark, edge_case_rows()), "text_sha256", "winner"
    )
    deduped_df = drop_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_clashing_columns_preserved(deduped_df)
    assert collect_sorted(
        deduped_df.where("doc_id IN (200, 202)"), "doc_id", "source"
    ) == [(200, "web"), (202, "x")]


def test_plan_uses_broadcast_join_and_no_python_udfs(spark):
    for operator in (label_copies, drop_copies):
        plan = executed_plan(operator(texts(spark, "a", "a", "b")))
        assert (
            "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
        )
