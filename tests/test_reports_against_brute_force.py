"""Tests that reports with no SQL equivalent match a pure Python reference or stay within their error bounds."""

import json
import math
from collections import Counter, defaultdict
from functools import partial
from statistics import fmean, stdev

import pytest

from fleetgauge.queries import (
    entities,
    hosts,
    keyed,
    logs,
    metrics,
    records,
    statistics,
)
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    assert_within_rank_errors,
    read_rows,
    run_sql,
)

REPORTS = [
    metrics.metric_ingest,
    metrics.metric_point_stream,
    metrics.collector_end_to_end,
    records.record_line_export,
    records.record_batching_stream,
    records.record_batching_history,
    hosts.heartbeat_expiry_stream,
    hosts.heartbeat_expiry_history,
    entities.entity_ingest,
    entities.entity_attribute_index,
    entities.entity_store_build,
    entities.entity_store_stream,
    entities.entity_lookup,
    entities.timeline_end_to_end,
    entities.entity_documents,
    entities.entity_search,
    entities.entity_page_from_cursor,
    entities.entity_event_timelines,
    entities.entity_store_browse,
    entities.entity_type_summary,
    entities.entity_retention,
    logs.log_event_load,
    logs.log_level_counts,
    logs.audit_log_load,
    logs.application_summary_load,
    logs.failed_application_triage,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_matches_brute_force(spark, data_dir, report):
    assert_rows_equal(
        report(spark, data_dir),
        getattr(brute_force, report.__name__)(partial(read_rows, data_dir)),
    )


def test_series_documents_match_source_batches(spark, data_dir):
    exported = {
        row.seq: row
        for row in metrics.series_document_export(spark, data_dir).collect()
    }
    batches = read_rows(data_dir, "metric_records")
    assert len(exported) == len(batches)
    for batch in batches:
        points = [
            point for point in batch["points"] or [] if point["value"] is not None
        ]
        samples = {
            point["ts_ms"]: point["value"]
            for point in points
            if math.isfinite(point["value"])
        }
        row, labels = exported[batch["seq"]], [
            batch["hostname"],
            batch["app_id"],
            batch["instance_id"],
        ]
        document = json.loads(row.document)
        assert "\n" not in row.document
        assert sorted(document.pop("points")) == [
            [*labels, *sample] for sample in sorted(samples.items())
        ]
        assert document == {
            "name": row.name,
            "columns": ["HOSTNAME", "APP_ID", "INSTANCE_ID", "TIME", "METRIC_VALUE"],
        }
        assert row.name == batch["metric_name"]
        assert (row.n_points, row.first_ms) == (
            len(samples),
            min(samples, default=None),
        )
        assert row.value_sum == (
            pytest.approx(sum(samples.values())) if samples else None
        )


def _calls_by_period(data_dir, period_ms):
    periods = defaultdict(list)
    for call in {
        update["seq"]: update for update in read_rows(data_dir, "metric_updates")
    }.values():
        if (
            call["op"] == "sample"
            and call["metric"] is not None
            and call["value"] is not None
        ):
            periods[
                call["record_name"],
                call["metric"],
                call["ts_ms"] // period_ms * period_ms,
            ].append(call["value"])
    return {key: sorted(values) for key, values in periods.items()}


def test_approximate_quantiles_are_within_rank_error(spark, data_dir):
    periods = _calls_by_period(data_dir, 300_000)
    starts_by_method = defaultdict(list)
    for *method, start in periods:
        starts_by_method[*method,].append(start)
    rows = statistics.latency_quantiles(spark, data_dir).collect()
    expected_keys = [
        (*method, t)
        for method, starts in starts_by_method.items()
        for t in range(min(starts), max(starts) + 1, 300_000)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_keys)
    for row in rows:
        if values := periods.get(row[:3]):
            assert row.n_samples == len(values)
            assert_within_rank_errors(row, values)
        else:
            assert row[3:] == (0,) * 6


def test_streaming_call_statistics_are_exact_except_quantiles(spark, data_dir):
    periods = _calls_by_period(data_dir, 60_000)
    rows = statistics.latency_statistics_stream(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(periods)
    for row in rows:
        values = periods[row[:3]]
        stddev = stdev(values) if len(values) > 1 else 0
        assert row[3:8] == pytest.approx(
            (len(values), fmean(values), stddev, values[0], values[-1])
        )
        assert_within_rank_errors(row, values)


def _containers(data_dir):
    """Return the container IDs in the history events, and the IDs of containers with logs, keyed by log type."""
    ids_by_log_type = defaultdict(set)
    for file in read_rows(data_dir, "log_files"):
        if file["log_type"] is not None and file["container_id"] is not None:
            ids_by_log_type[file["log_type"]].add(file["container_id"])
    return {
        row["record_id"]
        for row in read_rows(data_dir, "history_events")
        if row["level"] == "container"
    }, ids_by_log_type


def _assert_filter_accuracy(outcomes):
    """Assert that the (actual, predicted) membership pairs have no false negatives and few false positives."""
    counts = Counter(outcomes)
    assert counts[True, False] == 0
    assert (
        counts[False, True] <= 0.01 * (counts[False, True] + counts[False, False]) + 10
    )


def test_bloom_filter_per_log_type(spark, data_dir):
    known_ids, ids_by_log_type = _containers(data_dir)
    rows = keyed.bloom_filter_build(spark, data_dir).collect()
    expected = [
        (log_type, cid, cid in members)
        for log_type, members in ids_by_log_type.items()
        for cid in known_ids
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for log_type in ids_by_log_type:
        _assert_filter_accuracy(row[2:] for row in rows if row.log_type == log_type)


def test_bloom_filter_union_and_intersection(spark, data_dir):
    known_ids, ids_by_log_type = _containers(data_dir)
    rows = keyed.bloom_filter_combine(spark, data_dir).collect()
    expected = [
        (cid, cid in ids_by_log_type["stdout"], cid in ids_by_log_type["stderr"])
        for cid in known_ids
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    _assert_filter_accuracy((row.in_a or row.in_b, row.maybe_either) for row in rows)
    _assert_filter_accuracy((row.in_a and row.in_b, row.maybe_both) for row in rows)
    assert all(row.maybe_either for row in rows if row.maybe_both)


def test_bloom_filter_xor_detects_symmetric_difference(spark, data_dir):
    _, ids_by_log_type = _containers(data_dir)
    rows = keyed.bloom_filter_xor(spark, data_dir).collect()
    assert sorted(row.container_id for row in rows) == sorted(
        ids_by_log_type["stdout"] | ids_by_log_type["stderr"]
    )
    _assert_filter_accuracy((row.in_a and row.in_b, not row.differs) for row in rows)


def test_counting_filter_rarely_overestimates(spark, data_dir):
    _, exact_counts = run_sql(
        data_dir,
        """SELECT application_id, count(*) FILTER (NOT list_contains(phases, 'finish'))
           FROM (SELECT application_id, record_id, list(phase) AS phases FROM history_events
                 WHERE level = 'container' GROUP BY ALL)
           WHERE list_contains(phases, 'start') GROUP BY ALL""",
    )
    rows = keyed.counting_filter_frequency(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    assert all(min(row.true_count, 15) <= row.estimate <= 15 for row in rows)
    assert sum(row.estimate > row.true_count for row in rows) <= 0.01 * len(rows) + 5
