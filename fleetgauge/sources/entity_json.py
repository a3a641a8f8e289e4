"""Parse entity envelopes, the JSON payloads posted by clients::

    {"entities": [{"entitytype": "JOB", "entity": "j1", "starttime": 1000,
                   "events": [{"timestamp": 1000, "eventtype": "STARTED", "eventinfo": {"done": 0}}],
                   "relatedentities": {"FLOW": ["f1"]}, "primaryfilters": {"user": ["etl"]},
                   "otherinfo": {"limits": {"mb": 2048}}}]}

Values are free-form and must be stored as canonical JSON. Spark's variant type already serializes typical values in
that form, so most bodies are parsed natively in the JVM. The rest fall back to an exact parser in Python.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import bind_once
from fleetgauge.functions.exact_json import canonical_json, require_type
from fleetgauge.functions.json_text import (
    for_all,
    is_text_or_null,
    parse_json_object,
    with_parsed_json,
)

_ENVELOPE = """entities: array<struct<
    entitytype: variant, entity: variant, starttime: bigint,
    events: array<struct<timestamp: bigint, eventtype: variant, eventinfo: variant>>,
    relatedentities: map<string, array<variant>>, primaryfilters: map<string, array<variant>>,
    otherinfo: map<string, variant>>>"""
# Input that variants serialize or sort non-canonically: exponents, very long numbers, escaped control characters and
# surrogates, and characters whose UTF-16 and UTF-8 sort orders differ.
_UNUSUAL = r"[0-9](?:[eE][-+]?[0-9]++\s*+[,\]}]|[0-9.]{30})|\\u(?:00[01]|[d-fD-F])|[\x{E000}-\x{FFFF}]"
_PAIRS = "array<struct<name: string, value_json: string>>"
_PUTS = f"""array<struct<
    entity_type: string, entity_id: string, start_ms: bigint,
    events: array<struct<ts_ms: bigint, event_type: string, info_json: string>>,
    related: array<struct<entity_type: string, entity_id: string>>,
    primary_filters: {_PAIRS}, other_info: {_PAIRS}, n_primary_names: int>>"""


def _transform_or_empty(items: Column, convert: Callable[[Column], Column]) -> Column:
    return F.coalesce(F.transform(items, convert), F.array())


def _map_entries_or_empty(mapping: Column) -> Column:
    return F.coalesce(F.map_entries(mapping), F.array())


def _flatten_multimap_column(
    mapping: Column, convert: Callable[[Column], Column]
) -> Column:
    def to_pairs(entry: Column) -> Column:
        return _transform_or_empty(
            entry["value"],
            lambda value: F.struct(entry["key"], convert(value).alias("value")),
        )

    return F.flatten(F.transform(_map_entries_or_empty(mapping), to_pairs))


def _value_to_json(value: Column) -> Column:
    return F.coalesce(F.to_json(value), F.lit("null"))


def _is_well_formed(entity: Column) -> Column:
    """Check that every field has the expected type and no map has duplicate keys."""

    def is_valid_event(event: Column) -> Column:
        return is_text_or_null(event["eventtype"]) & _value_to_json(
            event["eventinfo"]
        ).substr(1, 1).isin("{", "n")

    key_lists = F.array(
        *[
            F.map_keys(entity[name])
            for name in ("relatedentities", "primaryfilters", "otherinfo")
        ]
    )
    return (
        is_text_or_null(entity["entitytype"], entity["entity"])
        & for_all(entity["events"], is_valid_event)
        & for_all(
            F.map_values(entity["relatedentities"]),
            lambda entity_ids: for_all(entity_ids, is_text_or_null),
        )
        & for_all(key_lists, lambda keys: F.array_distinct(keys) == keys)
    )


def _parse_entity_native(entity: Column) -> Column:
    def parse_event(event: Column) -> Column:
        info_json = bind_once(
            _value_to_json(event["eventinfo"]),
            lambda text: F.when(text != "null", text),
        )
        return F.struct(
            event["timestamp"], event["eventtype"].cast("string"), info_json
        )

    related = _flatten_multimap_column(
        entity["relatedentities"], lambda entity_id: entity_id.cast("string")
    )
    return F.struct(
        entity["entitytype"].cast("string"),
        entity["entity"].cast("string"),
        entity["starttime"],
        _transform_or_empty(entity["events"], parse_event),
        F.array_distinct(F.filter(related, lambda pair: pair["value"].isNotNull())),
        _flatten_multimap_column(entity["primaryfilters"], _value_to_json),
        F.transform(
            _map_entries_or_empty(entity["otherinfo"]),
            lambda entry: F.struct(entry["key"], _value_to_json(entry["value"])),
        ),
        F.array_size(_map_entries_or_empty(entity["primaryfilters"])),
    )


def _parse_body_native(body: Column) -> Column:
    def parse_entities(envelope: Column) -> Column:
        is_valid = envelope.isNotNull() & for_all(envelope["entities"], _is_well_formed)
        return F.when(
            is_valid, _transform_or_empty(envelope["entities"], _parse_entity_native)
        )

    return F.when(
        ~body.rlike(_UNUSUAL),
        bind_once(parse_json_object(body, _ENVELOPE), parse_entities),
    )


def _stored(value: object) -> str:
    return require_type(canonical_json(value), str)


def _named(mapping: object) -> list[tuple[str, object]]:
    return [
        (require_type(name, str), value)
        for name, value in require_type(mapping, dict, {}).items()
    ]


def _flatten_multimap(mapping: object) -> list[tuple[str, object]]:
    return [
        (name, value)
        for name, values in _named(mapping)
        for value in require_type(values, list, [])
    ]


def _parse_event(event: dict) -> tuple:
    info = require_type(event.get("eventinfo"), dict)
    info_json = None if info is None else _stored(info)
    return (
        require_type(event.get("timestamp"), int),
        require_type(event.get("eventtype"), str),
        info_json,
    )


def _parse_entity(entity: dict) -> tuple:
    related = [
        (type_, require_type(id_, str))
        for type_, id_ in _flatten_multimap(entity.get("relatedentities"))
    ]
    return (
        require_type(entity.get("entitytype"), str),
        require_type(entity.get("entity"), str),
        require_type(entity.get("starttime"), int),
        [
            _parse_event(require_type(event, dict, {}))
            for event in require_type(entity.get("events"), list, [])
        ],
        [pair for pair in dict.fromkeys(related) if pair[1] is not None],
        [
            (name, _stored(value))
            for name, value in _flatten_multimap(entity.get("primaryfilters"))
        ],
        [(name, _stored(value)) for name, value in _named(entity.get("otherinfo"))],
        len(entity.get("primaryfilters") or ()),
    )


def _listed_in_python(envelope: dict) -> list[tuple]:
    return [
        _parse_entity(require_type(entity, dict, {}))
        for entity in require_type(envelope.get("entities"), list, [])
    ]


def parse_entity_posts(posts: DataFrame) -> DataFrame:
    """Parse posts to the entities endpoint into one row per entity or malformed body.

    ``status`` is ``ok``, ``no_id`` or ``bad_body``. Valid rows have the put columns, with canonical JSON values.
    In rejected rows those columns are null and ``payload`` holds the rejected input.
    """
    entity_posts = posts.where(F.col("endpoint") == "entities")
    parsed = with_parsed_json(
        entity_posts,
        "puts",
        "body",
        _PUTS,
        _parse_body_native(F.col("body")),
        _listed_in_python,
    )
    is_malformed, put = F.col("broken"), F.col("put")
    exploded = parsed.select(
        "post_id",
        F.col("received_ms").alias("inserted_ms"),
        "caller",
        F.col("puts").isNull().alias("broken"),
        F.when(F.col("puts").isNull(), F.col("body")).alias("payload"),
        F.posexplode_outer("puts").alias("index", "put"),
    ).where(is_malformed | put.isNotNull())
    has_id = put["entity_type"].isNotNull() & put["entity_id"].isNotNull()
    return exploded.withColumns(
        {
            "position": F.coalesce(F.col("index") + 1, F.lit(0)),
            "status": F.when(is_malformed, "bad_body")
            .when(has_id, "ok")
            .otherwise("no_id"),
            "payload": F.when(is_malformed, F.col("payload")).when(
                ~has_id, F.to_json(put)
            ),
            "put": F.when(has_id, put),
        }
    ).select(
        "post_id", "position", "status", "payload", "inserted_ms", "caller", "put.*"
    )
