"""Tests for CLI argument parsing and for chaining jobs through their input and output directories."""

import pytest

from fleetgauge.cli import build_parser, main
from fleetgauge.jobs.collector import dashboard
from fleetgauge.jobs.metric_store import MetricStore
from tests.support import collect_sorted, write_tables


def test_host_samples_to_dashboard_end_to_end(spark, tmp_path):
    samples = [
        {
            "seq": n,
            "ts_ms": n,
            "hostname": f"h{n}",
            "app_instance": "HOST_",
            "mem_free": n,
        }
        for n in (2, 4)
    ]
    main(
        [
            "emit-host-envelopes",
            write_tables(tmp_path / "in", host_samples=samples),
            f"{tmp_path}/sent",
        ]
    )
    main(
        [
            "collect-posts",
            f"{tmp_path}/sent/envelopes",
            f"{tmp_path}/posts",
            "metrics",
            "--one-per-line",
        ]
    )
    main(["run-collector", f"{tmp_path}/posts", f"{tmp_path}/store"])
    main(["report", "metric_name_filter", f"{tmp_path}/store", f"{tmp_path}/report"])
    slices_df = dashboard(MetricStore(spark, f"{tmp_path}/store"))
    assert collect_sorted(
        slices_df, "metric_name", "app_id", "hosts_count", "value"
    ) == [("mem_free", "host", 2, 3)]
    assert ("only", "mem_free", 2, 2) in collect_sorted(
        spark.read.parquet(f"{tmp_path}/report")
    )


def test_option_types_are_inferred_from_job_signature():
    args = build_parser().parse_args(
        ["roll-up-cycles", "1", "2", "--until-ms", "5", "--skip-backlog"]
    )
    assert (args.input_dir, args.until_ms, args.skip_backlog) == ("1", 5, True)
    assert build_parser().parse_args(
        ["screen-puts", "a", "b", "--admins", '["root"]']
    ).admins == ["root"]
    with pytest.raises(SystemExit):
        build_parser().parse_args(["report", "unknown", "a", "b"])
