"""Tests for name and tag filters, metric naming, and statistics with known expected values."""

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.patterns import NameFilter, TagFilter, matches
from fleetgauge.operators.counters import snapshot_values
from fleetgauge.operators.records import (
    Route,
    derive_records,
    flatten_records,
    format_record_lines,
    typed_feed,
)
from fleetgauge.operators.statistics import (
    approximate_quantiles,
    compute_snapshot_stats,
)
from fleetgauge.queries import statistics_sql
from fleetgauge.sources.inputs import load_table
from tests.support import (
    assert_matches_sql,
    assert_within_rank_errors,
    make_df,
    collect_sorted,
)


def filter_names(spark, names, condition):
    return (
        spark.range(1)
        .select(F.filter(F.lit(names), lambda name: condition(name)))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("include", "exclude", "accepted"),
    [
        (None, None, ["foo", "bar", "foobar"]),
        ("foo", None, ["foo"]),
        (None, "foo", ["bar", "foobar"]),
        ("foo", "bar", ["foo", "foobar"]),
        ("foo", "foo*", ["foo", "bar"]),
    ],
)
def test_include_takes_precedence_over_exclude(spark, include, exclude, accepted):
    assert (
        filter_names(
            spark, ["foo", "bar", "foobar"], NameFilter(include, exclude).accepts
        )
        == accepted
    )


@pytest.mark.parametrize(
    ("glob", "hits", "misses"),
    [
        ("a.?", ["a.b", "a.\n", "a.😀"], ["axb", "a.", "a.b\n"]),
        ("[!a-c]*", ["d", "^x"], ["b", ""]),
        ("[a^&&[]", ["a", "^", "&", "["], ["b"]),
        ("{a,b{c,}},x", ["a,x", "bc,x", "b,x"], ["a", "x"]),
        (r"\*(+)|$", ["*(+)|$"], ["x(+)|$"]),
    ],
)
def test_glob_matching(spark, glob, hits, misses):
    assert filter_names(spark, hits + misses, lambda name: matches(name, glob)) == hits


@pytest.mark.parametrize(
    ("pattern", "syntax"),
    [
        *[(glob, "glob") for glob in ("[a", "{a,b", "a}", "a\\", "[z-a]")],
        ("a(", "regex"),
        ("a", "sql"),
    ],
)
def test_malformed_patterns_are_rejected(spark, pattern, syntax):
    with pytest.raises(ValueError):
        matches("name", pattern, syntax)


def test_selected_tags_preserve_record_order(spark):
    tags = [
        ("Context", "c"),
        ("first", "1"),
        ("second", "2"),
        ("third", "3"),
        ("unset", None),
        ("Hostname", "h"),
    ]
    row = {
        "context": "c",
        "record_name": "r",
        "tags": tags,
        "metrics": [("m", "gauge", "int", 1)],
    }
    records = make_df(spark, "source_records", [row])
    assert (
        flatten_records(records, {"c": "*"}).first().metric_name
        == "c.r.first=1.second=2.third=3.m"
    )
    assert (
        flatten_records(records, {"c": ["second", "first"]}).first().metric_name
        == "c.r.first=1.second=2.m"
    )


def test_derived_records_pass_through_filters_and_sinks(spark):
    samples = make_df(
        spark,
        "host_samples",
        [{"seq": n, "ts_ms": 5, "hostname": f"h{n}", "mem_free": n} for n in (1, 2)],
    )
    records = derive_records(
        samples,
        "Mem",
        tags={"Host": "hostname"},
        counters={"Free": "mem_free", "All": "mem_total"},
    )
    routed = Route(tags=TagFilter(include={"Host": "?2"})).select(records)
    assert collect_sorted(format_record_lines(routed), "line") == [
        ("5 derived.Mem: Host=h2, Free=2.0",)
    ]
    assert collect_sorted(typed_feed(routed, {}, dense=False), "name", "slope") == [
        ("derived.Mem.Free", "positive")
    ]


def test_approximate_quantiles_of_large_input_are_within_rank_error(spark):
    size = 200_003
    samples = spark.range(0, size, 1, 16).select(
        F.lit(0).alias("ts_ms"), (F.col("id") * 7919 % size).alias("value")
    )
    (row,) = approximate_quantiles(
        samples.withColumn("key", F.lit("k")), ["key"], 1000
    ).collect()
    assert_within_rank_errors(row, range(size))


def test_idle_period_is_forward_filled(spark):
    samples = spark.createDataFrame(
        [("k", 0, 0), ("k", 20, 1)], "key string, ts_ms bigint, value bigint"
    )
    snapshots = compute_snapshot_stats(samples, ["key"], 10)
    assert collect_sorted(snapshots, "period_ms", "total_samples", "period_mean") == [
        (0, 1, 0),
        (10, 1, 0),
        (20, 2, 1),
    ]


def test_touched_only_returns_only_updated_snapshots(spark, awkward_dir):
    snapshots = snapshot_values(
        load_table(spark, awkward_dir, "metric_updates"), 10_000, touched_only=True
    )
    assert_matches_sql(
        snapshots, awkward_dir, f"FROM ({statistics_sql.VALUE_SNAPSHOTS}) WHERE touched"
    )
