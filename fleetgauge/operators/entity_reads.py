"""Entity read queries. Time windows are start-exclusive and end-inclusive."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.exact_json import canonical_json
from fleetgauge.operators.entities import EntityTables
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.picking import top, top_n_per_key
from fleetgauge.plans.staging import materialize
from fleetgauge.schemas import ENTITY_KEYS

DEFAULT_LIMIT = 100
ALL_FIELDS = ("events", "related", "primary_filters", "other_info")
# Pseudo-field that selects ``events`` but returns only the latest event.
LAST_EVENT = "last_event"


def in_window(time_col: str, start_ms: int | None, end_ms: int | None) -> Column:
    after_start = F.lit(True) if start_ms is None else F.col(time_col) > start_ms
    return after_start if end_ms is None else after_start & (F.col(time_col) <= end_ms)


def at_or_after_cursor(start_ms: Column, entity_id: str) -> Column:
    """Return a keyset pagination predicate matching the cursor entity and all entities listed after it."""
    start = F.col("start_ms")
    return (start < start_ms) | (
        (start == start_ms) & (F.col("entity_id") >= entity_id)
    )


def _validate_fields(fields: Collection[str]) -> None:
    if unknown := set(fields) - {*ALL_FIELDS, LAST_EVENT}:
        raise ValueError(f"unknown fields: {sorted(unknown)}")


def assemble_entities(
    entities: DataFrame, tables: EntityTables, fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Add the requested fields as array columns. A requested field with no entries is empty; other fields are null.

    The tables are already deduplicated, so a collected array is never larger than the resulting document. For
    entities too large for a single row, use :func:`get_entity_parts` or :func:`build_document_chunks`.
    """
    _validate_fields(fields)

    def collect_sorted(entry: Column) -> Column:
        return F.sort_array(F.collect_list(entry))

    event = F.struct(
        F.bitwise_not("ts_ms"),
        F.struct("ts_ms", "event_type", "info_json").alias("event"),
    )
    events = (
        collect_sorted(event)["event"]
        if "events" in fields
        else F.array(F.min(event)["event"])
    )
    attributes = collect_sorted(F.struct("name", "value_json"))
    related = collect_sorted(
        F.struct(
            F.col("related_type").alias("entity_type"),
            F.col("related_id").alias("entity_id"),
        )
    )
    field_specs = {
        "events": (tables.events, events),
        "related": (tables.relations, related),
        "primary_filters": (
            tables.attributes.where(F.col("kind") == "primary"),
            attributes,
        ),
        "other_info": (tables.attributes.where(F.col("kind") == "other"), attributes),
    }
    requested = {"events" if name == LAST_EVENT else name for name in fields}
    for name, (source_df, agg_expr) in field_specs.items():
        collected = source_df.groupBy(*ENTITY_KEYS).agg(agg_expr.alias(name))
        if name in requested:
            entities = entities.join(collected, list(ENTITY_KEYS), "left").withColumn(
                name, F.coalesce(name, F.array())
            )
        else:
            entities = entities.withColumn(
                name, F.lit(None).cast(collected.schema[name].dataType)
            )
    return entities


def get_entity(
    tables: EntityTables,
    entity_type: str,
    entity_id: str,
    fields: Collection[str] = ALL_FIELDS,
) -> DataFrame:
    """Return one entity with the requested fields, or an empty DataFrame if it does not exist."""
    filtered = tables.where(
        (F.col("entity_type") == entity_type) & (F.col("entity_id") == entity_id)
    )
    return assemble_entities(filtered.entities, filtered, fields)


def _to_part_rows(df: DataFrame, part: Column, **source_cols: str) -> DataFrame:
    types = {"ts_ms": "bigint", "name": "string", "value": "string"}
    values = [
        (F.col(source_cols[name]) if name in source_cols else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name, dtype in types.items()
    ]
    return df.select(*ENTITY_KEYS, part.alias("part"), *values)


def _union_parts(tables: EntityTables, fields: Collection[str]) -> DataFrame:
    events = tables.events
    if "events" not in fields:
        events = top_n_per_key(events, ENTITY_KEYS, [F.desc("ts_ms"), "event_type"], 1)
    kinds = [
        kind
        for kind, name in (("primary", "primary_filters"), ("other", "other_info"))
        if name in fields
    ]
    attributes = tables.attributes.where(F.col("kind").isin(kinds))
    parts = [_to_part_rows(tables.entities, F.lit("entity"), ts_ms="start_ms")]
    if "events" in fields or LAST_EVENT in fields:
        parts.append(
            _to_part_rows(
                events,
                F.lit("event"),
                ts_ms="ts_ms",
                name="event_type",
                value="info_json",
            )
        )
    if kinds:
        parts.append(
            _to_part_rows(attributes, F.col("kind"), name="name", value="value_json")
        )
    if "related" in fields:
        parts.append(
            _to_part_rows(
                tables.relations,
                F.lit("related"),
                name="related_type",
                value="related_id",
            )
        )
    return reduce(DataFrame.union, parts)


def get_entity_parts(
    tables: EntityTables,
    requested_keys: DataFrame,
    fields: Collection[str] = ALL_FIELDS,
) -> DataFrame:
    """Return entities in long format (``part``, ``ts_ms``, ``name``, ``value``) to avoid oversized rows.

    An unknown entity gets a single ``missing`` row. An existing one gets an ``entity`` row with its start time, plus
    one row per ``event``, ``primary`` filter, ``other`` info and ``related`` entity in the requested fields.
    """
    _validate_fields(fields)
    requested_keys = requested_keys.select(*ENTITY_KEYS).distinct()
    matched = EntityTables(
        *[
            null_safe_join(table, requested_keys, ENTITY_KEYS, "left_semi")
            for table in tables
        ]
    )
    missing = null_safe_join(
        requested_keys, tables.entities.select(*ENTITY_KEYS), ENTITY_KEYS, "left_anti"
    )
    return _union_parts(matched, fields).union(_to_part_rows(missing, F.lit("missing")))


def build_document_chunks(tables: EntityTables) -> DataFrame:
    """Split each entity into nested rows whose arrays, concatenated in ``chunk`` order, form the full document.

    Entries are range-partitioned evenly, and a chunk holds one entity's entries in one partition. A large entity is
    therefore sorted by many tasks, and no row is larger than a partition. Only its first chunk has ``start_ms``.
    """
    part = F.col("part")
    newest_first = F.bitwise_not("ts_ms")
    entries = materialize(_union_parts(tables, ALL_FIELDS))
    partitioned = entries.repartitionByRange(
        *ENTITY_KEYS, part, newest_first, "name", "value"
    )

    def collect_sorted(part_name: str, *fields: Column) -> Column:
        entry = F.struct(newest_first, F.struct(*fields).alias("entry"))
        return F.sort_array(F.collect_list(F.when(part == part_name, entry)))["entry"]

    name, value = F.col("name"), F.col("value")
    chunks = partitioned.withColumn("chunk", F.spark_partition_id()).groupBy(
        *ENTITY_KEYS, "chunk"
    )
    return chunks.agg(
        F.max(F.when(part == "entity", F.col("ts_ms"))).alias("start_ms"),
        collect_sorted(
            "event", F.col("ts_ms"), name.alias("event_type"), value.alias("info_json")
        ).alias("events"),
        collect_sorted(
            "related", name.alias("entity_type"), value.alias("entity_id")
        ).alias("related"),
        collect_sorted("primary", name, value.alias("value_json")).alias(
            "primary_filters"
        ),
        collect_sorted("other", name, value.alias("value_json")).alias("other_info"),
    )


def merge_document_chunks(chunks: DataFrame) -> DataFrame:
    """Merge each entity's chunks into a single row, which must stay under Spark's 2 GB limit."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", *ALL_FIELDS))).alias(
        "chunks"
    )
    merged = chunks.groupBy(*ENTITY_KEYS).agg(
        F.max("start_ms").alias("start_ms"), sorted_chunks
    )
    return merged.select(
        *ENTITY_KEYS,
        "start_ms",
        *[F.flatten(f"chunks.{name}").alias(name) for name in ALL_FIELDS],
    )


def summarize_entity_types(entities: DataFrame) -> DataFrame:
    """Return entity counts and the range of start times per entity type, sorted by type."""
    return (
        entities.groupBy("entity_type")
        .agg(
            F.count("*").alias("n_entities"),
            F.count_if("is_stub").alias("n_stubs"),
            F.min("start_ms").alias("first_start_ms"),
            F.max("start_ms").alias("last_start_ms"),
        )
        .orderBy("entity_type")
    )


@dataclass(frozen=True)
class EntitySearch:
    """Search parameters for one page of entities of a given type, newest first.

    Filter values are Python values compared as typed JSON, so ``1`` does not match ``"1"``. The ``primary`` pair
    must match a primary filter; each ``secondary`` pair may also match other info. ``inserted_by_ms`` excludes
    entities inserted later, which keeps pagination stable. ``from_id`` is an inclusive pagination cursor.
    """

    entity_type: str
    window_start_ms: int | None = None
    window_end_ms: int | None = None
    inserted_by_ms: int | None = None
    primary: tuple[str, object] | None = None
    secondary: Mapping[str, object] = field(default_factory=dict)
    from_id: str | None = None
    limit: int = DEFAULT_LIMIT


def _filter_by_attributes(
    entities: DataFrame, attributes: DataFrame, search: EntitySearch
) -> DataFrame:
    def attribute_equals(name: str, value: object) -> Column:
        return (F.col("name") == name) & (F.col("value_json") == canonical_json(value))

    predicates = [
        attribute_equals(name, value) for name, value in search.secondary.items()
    ]
    if search.primary:
        predicates.append(
            attribute_equals(*search.primary) & (F.col("kind") == "primary")
        )
    if not predicates:
        return entities
    names = [*search.secondary, *(search.primary or ())[:1]]
    grouped = attributes.where(F.col("name").isin(*names)).groupBy(*ENTITY_KEYS)
    matching = grouped.agg(
        F.array_min(F.array(*map(F.bool_or, predicates))).alias("has_all")
    ).where("has_all")
    return entities.join(matching, list(ENTITY_KEYS), "left_semi")


def search_entities(
    tables: EntityTables, search: EntitySearch, fields: Collection[str] = ()
) -> DataFrame:
    """Return one page of entities with a 1-based ``position`` and the requested fields.

    An unknown ``from_id`` yields an empty page. This scans the tables, so it is meant for tables that have not been
    stored; ``EntityStore.search`` uses the index instead.
    """
    tables = tables.where(F.col("entity_type") == search.entity_type)
    start = F.col("start_ms")
    candidates = tables.entities.where(
        in_window("start_ms", search.window_start_ms, search.window_end_ms)
    )
    if search.inserted_by_ms is not None:
        candidates = candidates.where(F.col("inserted_ms") <= search.inserted_by_ms)
    if search.from_id is not None:
        cursor_start = (
            tables.entities.where(F.col("entity_id") == search.from_id)
            .select("start_ms")
            .scalar()
        )
        candidates = candidates.where(at_or_after_cursor(cursor_start, search.from_id))
    page = top(
        _filter_by_attributes(candidates, tables.attributes, search),
        [start.desc(), "entity_id"],
        search.limit,
    )
    if not fields:
        return page
    page_tables = EntityTables(
        *[table.join(page, list(ENTITY_KEYS), "left_semi") for table in tables]
    )
    return assemble_entities(page, page_tables, fields)


def entity_timelines(
    tables: EntityTables,
    entity_type: str | None = None,
    entity_ids: Sequence[str] | None = None,
    window_start_ms: int | None = None,
    window_end_ms: int | None = None,
    event_types: Sequence[str] = (),
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return each entity's latest matching events, ranked by ``position``. An entity with none gets position 0."""
    if entity_type is not None:
        tables = tables.where(F.col("entity_type") == entity_type)
    if entity_ids is not None:
        tables = tables.where(F.col("entity_id").isin(*entity_ids))
    events = tables.events.where(in_window("ts_ms", window_start_ms, window_end_ms))
    if event_types:
        events = events.where(F.col("event_type").isin(*event_types))
    latest = top_n_per_key(events, ENTITY_KEYS, [F.desc("ts_ms"), "event_type"], limit)
    latest = latest.select(*ENTITY_KEYS, "position", "ts_ms", "event_type", "info_json")
    return null_safe_join(
        tables.entities.select(*ENTITY_KEYS), latest, ENTITY_KEYS, "left"
    ).fillna({"position": 0})
