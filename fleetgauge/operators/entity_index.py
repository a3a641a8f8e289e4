"""Inverted index over entities.

A *posting* records that an entity has a name/value pair, either as a ``primary`` filter or as ``other`` info. Every
entity also has a posting of kind ``entity`` with a null name and value. Postings with the same type, name and value
form a posting list, ordered newest entity first and looked up by the hash of those columns, the ``term``. Postings
include every column shown on a result page, so searches need no other table. When other info changes, a tombstone
(a posting with ``holds`` set to false) retracts the old value.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.exact_json import canonical_json
from fleetgauge.operators.entity_reads import (
    DEFAULT_LIMIT,
    EntitySearch,
    at_or_after_cursor,
    in_window,
)
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.picking import top_n_per_key
from fleetgauge.schemas import ENTITY_KEYS

POSTING_LIST_KEY = ("entity_type", "name", "value_json")
POSTING_KEY = (
    "term",
    *POSTING_LIST_KEY,
    "kind",
    "start_ms",
    "entity_id",
    "inserted_ms",
)
POSTINGS_SCHEMA = """
    term bigint, entity_type string, name string, value_json string, kind string, start_ms bigint, entity_id string,
    inserted_ms bigint, holds boolean"""


def newest_first_order() -> list[Column]:
    return [F.desc("start_ms"), F.col("entity_id")]


def build_postings(new_entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build postings for new entities and for attributes, which must include their entity's start and insert times."""
    null_string = F.lit(None).cast("string")
    entity_rows = new_entities.withColumns(
        {"name": null_string, "value_json": null_string, "kind": F.lit("entity")}
    )
    return _to_postings(entity_rows, True).union(
        _to_postings(_rename_entity_time_columns(attributes), True)
    )


def build_tombstones(stored_attributes: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build tombstones for stored ``other`` info values that are replaced by a different value in ``attributes``."""
    is_other_info = F.col("kind") == "other"
    join_keys = [*ENTITY_KEYS, "name"]
    old_values = stored_attributes.where(is_other_info).select(
        *join_keys, F.col("value_json").alias("old_json")
    )
    changed = null_safe_join(
        attributes.where(is_other_info), old_values, join_keys
    ).where(~F.col("old_json").eqNullSafe(F.col("value_json")))
    return _to_postings(
        _rename_entity_time_columns(changed).withColumn(
            "value_json", F.col("old_json")
        ),
        False,
    )


def posting_list_predicates(search: EntitySearch) -> list[Column]:
    """Return one predicate for each posting list that a matching entity must appear in."""

    def build_predicate(name: str | None, value_json: str | None) -> Column:
        literals = [
            F.lit(key_value).cast("string")
            for key_value in (search.entity_type, name, value_json)
        ]
        key_conditions = [
            F.col(column).eqNullSafe(literal)
            for column, literal in zip(POSTING_LIST_KEY, literals)
        ]
        return reduce(and_, key_conditions, F.col("term") == F.xxhash64(*literals))

    predicates = [
        build_predicate(name, canonical_json(value))
        for name, value in search.secondary.items()
    ]
    if search.primary:
        name, value = search.primary
        predicates.append(
            build_predicate(name, canonical_json(value)) & (F.col("kind") == "primary")
        )
    return predicates or [build_predicate(None, None) & (F.col("kind") == "entity")]


def intersect_postings(
    postings: DataFrame, search: EntitySearch, cursor_start_ms: int | None = None
) -> DataFrame:
    """Return entities that appear in every required posting list, within the search's time bounds and at or after its cursor."""
    predicates = posting_list_predicates(search)
    candidates = postings.where(
        reduce(or_, predicates)
        & in_window("start_ms", search.window_start_ms, search.window_end_ms)
    )
    if search.inserted_by_ms is not None:
        candidates = candidates.where(F.col("inserted_ms") <= search.inserted_by_ms)
    if cursor_start_ms is not None:
        candidates = candidates.where(
            at_or_after_cursor(F.lit(cursor_start_ms), search.from_id)
        )
    matches_all = reduce(and_, map(F.bool_or, predicates)).alias("on_all")
    return (
        candidates.where("holds")
        .groupBy(*ENTITY_KEYS, "start_ms", "inserted_ms")
        .agg(matches_all)
        .where("on_all")
        .drop("on_all")
    )


def get_first_pages(postings: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the newest entities per primary filter value, ranked by ``position``. Lists are truncated before the shuffle."""
    primary_postings = postings.where((F.col("kind") == "primary") & F.col("holds"))
    return top_n_per_key(
        primary_postings.select(*POSTING_LIST_KEY, "entity_id", "start_ms"),
        POSTING_LIST_KEY,
        newest_first_order(),
        limit,
    )


def _rename_entity_time_columns(attributes: DataFrame) -> DataFrame:
    return attributes.withColumnsRenamed(
        {"entity_start_ms": "start_ms", "entity_inserted_ms": "inserted_ms"}
    )


def _to_postings(df: DataFrame, is_active: bool) -> DataFrame:
    return df.withColumn("term", F.xxhash64(*POSTING_LIST_KEY)).select(
        *POSTING_KEY, F.lit(is_active).alias("holds")
    )
