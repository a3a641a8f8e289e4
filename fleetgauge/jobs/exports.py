"""Export tagged records and host readings to external systems. Text output requires a new directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import period_start
from fleetgauge.operators.hosts import unpivot_readings, get_latest_valid_points
from fleetgauge.operators.records import format_record_lines, typed_feed
from fleetgauge.session import run_concurrently
from fleetgauge.sources.envelope_files import read_envelopes, write_envelopes
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.table import Table


def export_record_lines(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the plain-text metrics file, one line per record."""
    lines = format_record_lines(load_table(spark, input_dir, "source_records"))
    lines.select("line").write.text(output_dir)
    return lines


def export_typed_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    slopes: Mapping[str, str] | None = None,
    dense: bool = True,
) -> Table:
    """Write the typed feed for an external monitoring system."""
    feed = typed_feed(
        load_table(spark, input_dir, "source_records"), slopes or {}, dense
    )
    return Table(spark, f"{output_dir}/typed_feed").replace(feed)


def emit_host_envelopes(
    spark: SparkSession, input_dir: str, output_dir: str, interval_ms: int | None = None
) -> DataFrame:
    """Write host readings as JSON Lines, one envelope per host, and read them back. Invalid readings are quarantined.

    Each series is written as a single element and read back in one-hour fragments. With ``interval_ms``, there is one
    envelope per host and interval.
    """
    readings = unpivot_readings(load_table(spark, input_dir, "host_samples"))
    points, interval_cols = get_latest_valid_points(readings), []
    if interval_ms is not None:
        points, interval_cols = points.withColumn(
            "interval", period_start("ts_ms", interval_ms)
        ), ["interval"]
    invalid_readings = readings.where(F.col("reason").isNotNull()).drop("value")
    run_concurrently(
        spark,
        lambda: write_envelopes(
            points, ["hostname", *interval_cols], f"{output_dir}/envelopes"
        ),
        lambda: Table(spark, f"{output_dir}/unusable_readings").replace(
            invalid_readings
        ),
    )
    return read_envelopes(spark, f"{output_dir}/envelopes")
