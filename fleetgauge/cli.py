"""Command-line interface for all jobs, streams and reports. Arguments are derived from function signatures."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import queries
from fleetgauge.jobs import (
    collector,
    compaction,
    entities,
    exports,
    history,
    logs,
    posts,
    rollups,
    series,
)
from fleetgauge.jobs.housekeeping import list_unused
from fleetgauge.jobs.log_service import print_logs, run_log_service
from fleetgauge.jobs.timeline import run_timeline
from fleetgauge.session import build_session, scratch_scope
from fleetgauge.streaming import (
    batching,
    latency,
    liveness,
    metrics,
    records,
    telemetry,
)
from fleetgauge.streaming.entities import stream_entities


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in report functions, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(
            queries.__path__, f"{queries.__name__}."
        )
    ]
    return {
        name: function
        for module_name in module_names
        if not module_name.endswith("_sql")
        for name, function in vars(importlib.import_module(module_name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module_name
        and not name.startswith("_")
    }


def report(spark: SparkSession, name: str, input_dir: str, output_dir: str) -> None:
    """Run a built-in report and write the result as Parquet to a new directory."""
    get_reports()[name](spark, input_dir).write.parquet(output_dir)


COMMANDS = (
    report,
    list_unused,
    posts.collect_posts,
    posts.load_envelope_files,
    collector.run_collector,
    collector.ingest_metrics,
    collector.import_batches,
    rollups.roll_up_cycles,
    rollups.backfill_slices,
    rollups.roll_up_host_hours,
    rollups.roll_up_cluster_hours,
    rollups.expire_metrics,
    series.write_merged_series,
    series.write_points_by_timing,
    series.export_series_documents,
    series.admit_senders,
    exports.emit_host_envelopes,
    exports.export_record_lines,
    exports.export_typed_feed,
    entities.ingest_entities,
    entities.screen_puts,
    entities.build_entity_store,
    entities.write_entity_documents,
    entities.index_attributes,
    entities.expire_entities,
    run_timeline,
    history.load_history,
    history.trim_history,
    history.account_usage,
    logs.load_log_events,
    logs.load_log_tree,
    logs.load_audit_log,
    logs.load_application_summaries,
    logs.bundle_logs,
    run_log_service,
    print_logs,
    logs.sweep_logs,
    compaction.compact_files,
    telemetry.run_telemetry,
    telemetry.stream_senders,
    telemetry.stream_collector,
    metrics.stream_points,
    metrics.stream_cluster_rollup,
    metrics.stream_cluster_hours,
    metrics.stream_host_hours,
    batching.stream_batches,
    records.stream_latest_values,
    latency.stream_call_statistics,
    latency.roll_up_call_statistics,
    latency.expire_calls,
    liveness.stream_expiries,
    stream_entities,
)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument, positional if required. Strings are used as is; numbers, lists and maps are parsed as JSON."""
    arg_type = str if parameter.annotation in (str, str | None) else json.loads
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "name":
        parser.add_argument(
            "name",
            choices=sorted(get_reports()),
            metavar="name",
            help="one of: %(choices)s",
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )


def build_parser(functions: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetgauge", description="Jobs on Spark, from folder to folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in functions:
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=description.split("\n")[0],
            description=description,
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Callable] = COMMANDS
) -> None:
    options = vars(build_parser(commands).parse_args(argv))
    function = options.pop("function")
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        function(spark, **options)
