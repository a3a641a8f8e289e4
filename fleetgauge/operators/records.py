"""Transformations for tagged records, the counter and gauge snapshots emitted by daemons."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import deduplicate_by_field, format_key_value
from fleetgauge.functions.numbers import to_column, format_double, format_as_integer
from fleetgauge.functions.patterns import NameFilter, TagFilter
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.picking import last_per_key
from fleetgauge.plans.ranking import with_global_position
from fleetgauge.plans.running import NearestNonNull, explode_range, running

# These tags duplicate record columns, so they are never included in metric names.
STANDARD_TAGS = ("Context", "Hostname")
ALL_TAGS = "*"
# Unique key of the latest values table.
LATEST_VALUE_KEY = ("hostname", "app_id", "record_name", "tags_text", "metric")

_RECENCY_ORDER = ("ts_ms", "seq", "position")
_RECORDS_PER_CHUNK = 8192


def filter_names(df: DataFrame, name_col: str, name_filter: NameFilter) -> DataFrame:
    """Return the rows whose ``name_col`` is accepted by the filter."""
    return df.where(name_filter.accepts(name_col))


def filter_tags(records: DataFrame, tag_filter: TagFilter) -> DataFrame:
    """Return the records whose tags are accepted by the filter."""
    return records.where(tag_filter.accepts("tags"))


def flatten_records(
    records: DataFrame, tags_by_context: Mapping[str, Sequence[str] | str] | str
) -> DataFrame:
    """Explode each record into one point per metric, named ``context.record[.tag=value].metric``.

    ``tags_by_context`` lists the tags to include in the name. ``"*"`` selects all tags, either for one context or
    for every context. The record's tag order is preserved.
    """

    def should_include(tag: Column) -> Column:
        is_eligible = ~tag["name"].isin(*STANDARD_TAGS) & tag["value"].isNotNull()
        if tags_by_context == ALL_TAGS:
            return is_eligible
        is_selected = F.lit(False)
        for context, names in tags_by_context.items():
            is_selected |= (F.col("context") == context) & (
                F.lit(True) if names == ALL_TAGS else tag["name"].isin(*names)
            )
        return is_eligible & is_selected

    tags = F.transform(
        F.filter("tags", should_include),
        lambda tag: format_key_value(tag["name"], tag["value"]),
    )
    with_prefix = records.withColumn(
        "prefix", F.concat_ws(".", "context", "record_name", tags)
    )
    return with_prefix.select(
        "*", F.posexplode("metrics").alias("index", "metric")
    ).select(
        "seq",
        (F.col("index") + 1).alias("position"),
        F.concat_ws(".", "prefix", "metric.name").alias("metric_name"),
        "hostname",
        "app_id",
        "ts_ms",
        "metric.value",
    )


@dataclass(frozen=True)
class Route:
    """Filters that select the records for a sink. The ``metric`` filter removes metrics but never drops a record."""

    context: str | None = None
    source: NameFilter = field(default_factory=NameFilter)
    record: NameFilter = field(default_factory=NameFilter)
    tags: TagFilter = field(default_factory=TagFilter)
    metric: NameFilter = field(default_factory=NameFilter)

    def select(self, records: DataFrame) -> DataFrame:
        """Apply this route's filters to a batch or streaming DataFrame of records."""
        if self.context is not None:
            records = records.where(F.col("context") == self.context)
        records = filter_names(
            filter_names(records, "source", self.source), "record_name", self.record
        )
        filtered_metrics = F.filter(
            "metrics", lambda entry: self.metric.accepts(entry["name"])
        )
        return filter_tags(records, self.tags).withColumn("metrics", filtered_metrics)


def format_record_lines(records: DataFrame) -> DataFrame:
    """Format each record as ``<time> <context>.<name>: tag=value, metric=value``."""

    def format_tag(tag: Column) -> Column:
        return format_key_value(tag["name"], F.coalesce(tag["value"], F.lit("null")))

    def format_metric(metric: Column) -> Column:
        value = metric["value"]
        is_integer = metric["value_type"].isin("int", "long")
        return format_key_value(
            metric["name"],
            F.when(is_integer, format_as_integer(value)).otherwise(
                format_double(value)
            ),
        )

    prefix = F.concat("ts_ms", F.lit(" "), "context", F.lit("."), "record_name")
    pairs = F.concat_ws(
        ", ", F.transform("tags", format_tag), F.transform("metrics", format_metric)
    )
    has_pairs = F.array_size("tags") + F.array_size("metrics") > 0
    return records.select(
        "seq", F.concat_ws(": ", prefix, F.when(has_pairs, pairs)).alias("line")
    )


def forward_fill_metrics(records: DataFrame) -> DataFrame:
    """Forward-fill metrics within each series of records with the same host, app, record name and tags.

    Returns one row per record and metric seen so far in its series. ``metric`` is the latest entry, and ``carried``
    is true if it came from an earlier record. Records are numbered consecutively by series, and each entry is
    exploded over the positions before the next entry of the same metric, so the cost is proportional to the
    output size.
    """
    series_hash = F.unhex(
        F.sha2(F.to_json(F.struct("hostname", "app_id", "record_name", "tags")), 256)
    )
    projected = records.select(
        series_hash.alias("history"),
        "ts_ms",
        "seq",
        "context",
        "record_name",
        "metrics",
    )
    numbered = with_global_position(projected, ["history", "ts_ms", "seq"]).rows
    entries = numbered.select(
        "history",
        F.col("position").alias("origin"),
        F.explode(deduplicate_by_field("metrics", "name")).alias("metric"),
    )
    entries = running(
        entries.withColumn("name", F.col("metric.name")),
        ["history", "name"],
        ["origin"],
        piece=F.floor(F.col("origin") / _RECORDS_PER_CHUNK),
        next_origin=NearestNonNull("origin", inclusive=False, backward=True),
    )
    series_ends = numbered.groupBy("history").agg(
        F.max("position").alias("history_end")
    )
    fill_end = F.coalesce(F.col("next_origin") - 1, "history_end")
    filled = explode_range(
        null_safe_join(entries, series_ends, ["history"]),
        "position",
        F.col("origin"),
        fill_end,
    )
    return filled.join(numbered.drop("history", "metrics"), "position").select(
        "seq",
        "ts_ms",
        "context",
        "record_name",
        "metric",
        (F.col("position") > F.col("origin")).alias("carried"),
    )


def typed_feed(
    records: DataFrame, slopes: Mapping[str, str], dense: bool = True
) -> DataFrame:
    """Build a feed for an external monitoring system that requires a type and a slope for each value.

    ``slopes`` maps full metric names to slopes. Counters default to ``positive`` and gauges to ``both``. If
    ``dense`` is true, metrics missing from a record are forward-filled with their last known value.
    """
    metrics_df = (
        forward_fill_metrics(records)
        if dense
        else records.withColumns(
            {"metric": F.explode("metrics"), "carried": F.lit(False)}
        )
    )
    metric = F.col("metric")
    group_name = F.concat_ws(".", "context", "record_name")
    name = F.concat_ws(".", group_name, metric["name"])
    feed_type = F.when(metric["value_type"] == "int", "int32").when(
        metric["value_type"].isin("long", "float"), "float"
    )
    slope_overrides = [
        F.when(name == full_name, slope) for full_name, slope in slopes.items()
    ]
    return metrics_df.select(
        "seq",
        name.alias("name"),
        group_name.alias("group_name"),
        feed_type.otherwise("double").alias("feed_type"),
        "metric.value",
        F.coalesce(
            *slope_overrides,
            F.when(metric["kind"] == "counter", "positive").otherwise("both")
        ).alias("slope"),
        "carried",
    )


def latest_values(records: DataFrame) -> DataFrame:
    """Return the latest entry of each metric per host, app, record name and tags."""
    tags_text = F.concat_ws(
        ",",
        F.transform("tags", lambda tag: F.concat_ws("=", tag["name"], tag["value"])),
    )
    entries = (
        records.withColumn("tags_text", tags_text)
        .select("*", F.posexplode("metrics").alias("position", "entry"))
        .withColumn("metric", F.col("entry.name"))
        .select(*LATEST_VALUE_KEY, "entry.value", "entry.kind", *_RECENCY_ORDER)
    )
    return last_per_key(entries, LATEST_VALUE_KEY, _RECENCY_ORDER)


def derive_records(
    df: DataFrame,
    name: str,
    where: Column | None = None,
    tags: Mapping[str, Column | str] | None = None,
    counters: Mapping[str, Column | str] | None = None,
    gauges: Mapping[str, Column | str] | None = None,
    context: str = "derived",
    app_id: str = "derived",
) -> DataFrame:
    """Build a tagged record from each row matching ``where``. ``df`` must have ``seq``, ``ts_ms`` and ``hostname``.

    Tags, counters and gauges are caller-supplied expressions, which may be pandas UDFs. Null metrics are dropped.
    """
    tag_structs = [
        F.struct(F.lit(tag), to_column(value).cast("string"))
        for tag, value in (tags or {}).items()
    ]
    metric_structs = [
        F.struct(
            F.lit(metric), F.lit(kind), F.lit("double"), to_column(value).cast("double")
        )
        for kind, values in (("gauge", gauges), ("counter", counters))
        for metric, value in (values or {}).items()
    ]
    metrics = F.array(*metric_structs).cast(
        "array<struct<name: string, kind: string, value_type: string, value: double>>"
    )
    return (df if where is None else df.where(where)).select(
        "seq",
        "ts_ms",
        "hostname",
        F.lit(app_id).alias("app_id"),
        F.lit(name).alias("source"),
        F.lit(context).alias("context"),
        F.lit(name).alias("record_name"),
        F.array(*tag_structs)
        .cast("array<struct<name: string, value: string>>")
        .alias("tags"),
        F.filter(metrics, lambda metric: metric["value"].isNotNull()).alias("metrics"),
    )
