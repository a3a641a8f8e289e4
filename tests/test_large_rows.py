"""Tests that very long files, lines and arrays are fully processed. A quadratic implementation would not finish."""

import json

from pyspark.sql import functions as F

from fleetgauge.functions.numbers import format_as_integer
from fleetgauge.operators.log_parsing import (
    SUMMARY_KEYS,
    application_summaries,
    parse_text_events,
)
from fleetgauge.operators.samples import summarize_batches
from fleetgauge.sources.metric_json import parse_metric_posts, build_series_documents
from tests.support import batch, make_df, collect_sorted

LARGE_COUNT = 200_000
LOG_LINE_PREFIX = "2024-01-01 00:00:00,000 INFO a.B: "


def test_parses_large_log(spark):
    files = make_df(
        spark,
        "log_files",
        [{"content": f"{LOG_LINE_PREFIX}x\n\tat y\n".encode() * LARGE_COUNT}],
    )
    totals = parse_text_events(files).agg(
        F.count("ts_ms"), F.sum(F.size("stack")), F.max("line_no")
    )
    assert collect_sorted(totals) == [(LARGE_COUNT, LARGE_COUNT, 2 * LARGE_COUNT - 1)]


def test_parses_long_escaped_value(spark):
    line = (
        LOG_LINE_PREFIX
        + "".join(f"{key}=1," for key in SUMMARY_KEYS.values())
        + "name="
        + "a\\,\\\\" * LARGE_COUNT
    )
    files = make_df(spark, "log_files", [{"content": line.encode()}])
    assert application_summaries(files).select("app_name").first() == (
        "a,\\" * LARGE_COUNT,
    )


def test_deduplicates_timestamps_in_large_batch(spark):
    batches = make_df(
        spark,
        "metric_records",
        [batch(1, [(n // 2, n % 2) for n in range(LARGE_COUNT)])],
    )
    assert collect_sorted(summarize_batches(batches), "batch_min") == [(1,)]
    assert (
        len(json.loads(build_series_documents(batches).first().document)["points"])
        == LARGE_COUNT // 2
    )


def test_parses_large_metric_payload(spark):
    elements = [{"metricname": "long", "metrics": dict.fromkeys(range(LARGE_COUNT), 1)}]
    elements += [{"metricname": "short", "metrics": {0: 1}}] * (LARGE_COUNT // 10)
    posts = make_df(
        spark,
        "collector_posts",
        [{"endpoint": "metrics", "body": json.dumps({"metrics": elements})}],
    )
    assert collect_sorted(parse_metric_posts(posts).agg(F.sum(F.size("points")))) == [
        (LARGE_COUNT + LARGE_COUNT // 10,)
    ]


def test_formats_large_numbers_with_all_digits(spark):
    values = [-7.9, 2.0**63, 2.0**127, -1.7e308]
    formatted = spark.createDataFrame(zip(values), "value double").select(
        format_as_integer(F.col("value"))
    )
    assert formatted.collect() == [(str(int(value)),) for value in values]
