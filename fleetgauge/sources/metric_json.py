"""Parse and serialize metric envelopes, the JSON payloads that clients post::

{"metrics": [{"metricname": "cpu_user", "hostname": "h1", "appid": "host", "instanceid": "1",
              "starttime": 1000, "metrics": {"1000": 0.5, "16000": "0.75"}}]}
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import (
    deduplicate_by_field,
    size_or_zero,
    bind_once,
    array_sum,
)
from fleetgauge.functions.exact_json import as_text, require_type
from fleetgauge.functions.json_text import (
    for_all,
    is_text_or_null,
    parse_json_object,
    with_parsed_json,
)
from fleetgauge.functions.numbers import parse_decimal, parse_integer
from fleetgauge.operators.samples import is_sample, with_batch_samples
from fleetgauge.plans.staging import with_non_inlined_column
from fleetgauge.schemas import SERIES_KEYS

# Maps series key columns to envelope field names.
_LABEL_FIELDS = {
    "metric_name": "metricname",
    "hostname": "hostname",
    "app_id": "appid",
    "instance_id": "instanceid",
}
_ENVELOPE_SCHEMA = """metrics: array<struct<
    metricname: variant, hostname: variant, appid: variant, instanceid: variant,
    timestamp: bigint, starttime: bigint, metrics: map<string, string>>>"""
_ELEMENTS_SCHEMA = """array<struct<
    metricname: string, hostname: string, appid: string, instanceid: string,
    timestamp: bigint, starttime: bigint, metrics: array<struct<key: string, value: string>>>>"""
OPENING, CLOSING = '{"metrics":[', "]}"

# Column headers of an exported series document.
DOCUMENT_COLUMNS = ["HOSTNAME", "APP_ID", "INSTANCE_ID", "TIME", "METRIC_VALUE"]


def _parse_envelope_native(envelope: Column) -> Column:
    def get_labels(element: Column) -> list[Column]:
        return [element[field] for field in _LABEL_FIELDS.values()]

    def normalize_element(element: Column) -> Column:
        string_labels = [label.cast("string") for label in get_labels(element)]
        return F.struct(
            *string_labels,
            element["timestamp"],
            element["starttime"],
            F.map_entries(element["metrics"]),
        )

    is_valid = envelope.isNotNull() & for_all(
        envelope["metrics"], lambda element: is_text_or_null(*get_labels(element))
    )
    return F.when(
        is_valid,
        F.coalesce(F.transform(envelope["metrics"], normalize_element), F.array()),
    )


def _listed_in_python(envelope: dict) -> list[tuple]:
    def normalize_element(element: dict) -> tuple:
        labels = [
            require_type(element.get(field), str) for field in _LABEL_FIELDS.values()
        ]
        timestamps = [
            require_type(element.get(field), int)
            for field in ("timestamp", "starttime")
        ]
        entries = require_type(element.get("metrics"), dict, {}).items()
        return (
            *labels,
            *timestamps,
            [(as_text(timestamp), as_text(value)) for timestamp, value in entries],
        )

    return [
        normalize_element(require_type(element, dict, {}))
        for element in require_type(envelope.get("metrics"), list, [])
    ]


def _parse_point_entry(entry: Column) -> Column:
    point = F.struct(
        parse_integer(entry["key"]).alias("ts_ms"),
        parse_decimal(entry["value"]).alias("value"),
    )
    return F.struct(point.alias("point"), entry.alias("posted"))


def parse_envelopes(posts_df: DataFrame) -> DataFrame:
    """Parse each ``body`` into one row per batch, or one row if it is malformed. Other columns are passed through.

    ``reason`` is null for a valid batch, whose valid samples are in ``points`` and invalid samples in ``dropped``.
    Otherwise it is ``bad_body`` or ``no_metric_name``, and ``payload`` holds the rejected input.
    """
    native_result = bind_once(
        parse_json_object("body", _ENVELOPE_SCHEMA), _parse_envelope_native
    )
    element = F.col("element")
    parsed_df = with_parsed_json(
        posts_df, "listed", "body", _ELEMENTS_SCHEMA, native_result, _listed_in_python
    )
    passthrough_cols = [name for name in posts_df.columns if name != "body"]
    elements_df = parsed_df.select(
        *passthrough_cols,
        F.col("listed").isNotNull().alias("ok"),
        F.when(F.col("listed").isNull(), F.col("body")).alias("payload"),
        "listed",
    ).select("*", F.posexplode_outer("listed").alias("index", "element"))
    elements_df = with_non_inlined_column(
        elements_df.where(~F.col("ok") | F.col("index").isNotNull()),
        "entries",
        F.transform(
            deduplicate_by_field(element["metrics"], "key"), _parse_point_entry
        ),
    )

    labels = {
        name: element[field].cast("string") for name, field in _LABEL_FIELDS.items()
    }
    is_name_missing = F.col("ok") & (F.coalesce(labels["metric_name"], F.lit("")) == "")
    return elements_df.select(
        *passthrough_cols,
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("position"),
        F.when(~F.col("ok"), "bad_body")
        .when(is_name_missing, "no_metric_name")
        .alias("reason"),
        F.when(is_name_missing, F.to_json(element))
        .otherwise(F.col("payload"))
        .alias("payload"),
        labels["metric_name"].alias("metric_name"),
        labels["hostname"].alias("hostname"),
        F.lower(labels["app_id"]).alias("app_id"),
        F.nullif(labels["instance_id"], F.lit("")).alias("instance_id"),
        F.coalesce(element["starttime"], F.lit(0)).alias("start_ms"),
        F.coalesce(F.filter("entries.point", is_sample), F.array()).alias("points"),
        F.filter(
            "entries", lambda entry: ~is_sample(entry["point"]).eqNullSafe(True)
        ).alias("dropped"),
    )


def parse_metric_posts(posts_df: DataFrame) -> DataFrame:
    """Apply :func:`parse_envelopes` to the posts sent to the metrics endpoint."""
    return parse_envelopes(
        posts_df.where(F.col("endpoint") == "metrics").select(
            "post_id", "received_ms", "body"
        )
    )


def get_accepted_batches(parsed_df: DataFrame) -> DataFrame:
    """Return the valid batches as raw rows plus their ``position``, using the post ID as ``seq``."""
    valid_df = parsed_df.where(F.col("reason").isNull())
    return valid_df.select(
        F.col("post_id").alias("seq"),
        *SERIES_KEYS,
        "received_ms",
        "start_ms",
        "points",
        "position",
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per rejected body, batch or sample, with the rejection reason and payload."""
    source_cols = ["post_id", "received_ms", "position"]
    rejected_df = parsed_df.where(F.col("reason").isNotNull()).select(
        *source_cols, "reason", "payload"
    )
    dropped_samples_df = parsed_df.where(F.col("reason").isNull()).select(
        *source_cols, F.inline("dropped")
    )
    reason = F.when(F.col("point.ts_ms").isNull(), "bad_sample_time").otherwise(
        "bad_sample_value"
    )
    return rejected_df.unionByName(
        dropped_samples_df.select(
            *source_cols, reason.alias("reason"), F.to_json("posted").alias("payload")
        )
    )


def group_points_into_batches(
    points_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Group deduplicated samples into one batch per series and ``group_cols``, starting at its earliest sample."""
    return points_df.groupBy(*SERIES_KEYS, *group_cols).agg(
        F.min("ts_ms").alias("start_ms"),
        F.sort_array(F.collect_list(F.struct("ts_ms", "value"))).alias("points"),
    )


def build_element_labels() -> list[Column]:
    """Return a batch's series key and start time columns, aliased to the envelope field names."""
    return [
        F.col(name).alias(field)
        for name, field in (_LABEL_FIELDS | {"start_ms": "starttime"}).items()
    ]


def build_envelope_element() -> Column:
    """Build the struct that represents a batch in an envelope's ``metrics`` array."""
    return F.struct(
        *build_element_labels(), F.map_from_entries("points").alias("metrics")
    )


def build_envelope_body() -> Column:
    """Serialize each row as a single-batch JSON envelope, omitting null fields."""
    return F.concat(
        F.lit(OPENING),
        F.to_json(build_envelope_element(), {"ignoreNullFields": "true"}),
        F.lit(CLOSING),
    )


def build_series_documents(batches_df: DataFrame) -> DataFrame:
    """Serialize each batch as a ``{"name", "columns", "points"}`` document, with statistics to validate the export."""

    def replace_closing_bracket(json: Column) -> Column:
        return F.regexp_replace(json, r"[\]}]\z", ",")

    header = F.to_json(
        F.struct(
            F.col("metric_name").alias("name"), F.lit(DOCUMENT_COLUMNS).alias("columns")
        )
    )
    # Samples serialize as [{"ts_ms":1,"value":2.0}]. Insert the labels last so the replacements cannot alter them.
    labels_prefix = replace_closing_bracket(
        F.to_json(F.array("hostname", "app_id", "instance_id"))
    )
    points_json = F.to_json("samples")
    for old, new in (
        ('"value":', F.lit("")),
        ("}", F.lit("]")),
        ('{"ts_ms":', labels_prefix),
    ):
        points_json = F.replace(points_json, F.lit(old), new)
    return with_batch_samples(batches_df).select(
        "seq",
        F.concat(
            replace_closing_bracket(header),
            F.lit('"points":'),
            F.coalesce(points_json, F.lit("[]")),
            F.lit("}"),
        ).alias("document"),
        F.col("metric_name").alias("name"),
        size_or_zero("samples").alias("n_points"),
        F.array_min("samples.ts_ms").alias("first_ms"),
        array_sum("samples.value", "double").alias("value_sum"),
    )
