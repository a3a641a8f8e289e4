"""Streams of tagged records: routing them to destinations and tracking their latest values."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.records import LATEST_VALUE_KEY, Route, latest_values
from fleetgauge.schemas import SOURCE_RECORDS_SCHEMA
from fleetgauge.session import run_concurrently
from fleetgauge.sources.layouts import DatePartitioning
from fleetgauge.sources.stream_tables import ChangeLog
from fleetgauge.sources.table import MicroBatchId, Table
from fleetgauge.streaming.runner import read_inbox_stream, run_stream

# Takes records and their micro-batch ID. The last batch may be replayed after a restart and should then be skipped.
Writer = Callable[[DataFrame, MicroBatchId | None], object]

_LATEST_VALUES_SCHEMA = """
    hostname string, app_id string, record_name string, tags_text string, metric string,
    value double, kind string, ts_ms bigint, seq bigint, position int"""


def publish(
    records: DataFrame,
    batch: MicroBatchId | None = None,
    *,
    routes: Mapping[str, Route],
    writers: Mapping[str, Writer],
) -> None:
    """Pass the records that each route selects from a table or micro-batch to the writer with the same name."""
    write_tasks = [
        partial(writers[name], route.select(records), batch)
        for name, route in routes.items()
    ]
    run_concurrently(records.sparkSession, *write_tasks)


def route_table(spark: SparkSession, output_dir: str, route_name: str) -> Table:
    """Return the output table for a route. Its ``append`` method is an idempotent writer."""
    return Table(
        spark,
        f"{output_dir}/routes/{route_name}",
        SOURCE_RECORDS_SCHEMA,
        layout=DatePartitioning("ts_ms"),
    )


def stream_routes(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    routes: Mapping[str, Route],
    writers: Mapping[str, Writer],
    every_seconds: int | None = None,
) -> None:
    """Read the incoming records once and publish them to every route."""
    if routes.keys() != writers.keys():
        raise ValueError("every route needs exactly one writer")
    write_batch = partial(publish, routes=routes, writers=writers)
    records = read_inbox_stream(spark, inbox, "source_records")
    run_stream(
        records,
        f"{output_dir}/checkpoints/routes",
        write_batch,
        every_seconds=every_seconds,
    )


def stream_latest_values(
    spark: SparkSession, inbox: str, output_dir: str, every_seconds: int | None = None
) -> Table:
    """Maintain a table of the latest value of every metric. Late and replayed records never overwrite a newer value.

    Each micro-batch appends its own latest values. The table is read only for occasional compaction.
    """
    order_cols = ["ts_ms", "seq", "position"]
    latest_table = ChangeLog(
        spark,
        f"{output_dir}/latest_values",
        _LATEST_VALUES_SCHEMA,
        LATEST_VALUE_KEY,
        newest_by=order_cols,
    )
    records = read_inbox_stream(spark, inbox, "source_records")
    checkpoint = f"{output_dir}/checkpoints/latest_values"

    def write_batch(latest_df: DataFrame, batch: MicroBatchId) -> None:
        latest_table.append(latest_df, batch).compact()

    run_stream(
        records,
        checkpoint,
        write_batch,
        prepare=latest_values,
        every_seconds=every_seconds,
    )
    return latest_table
