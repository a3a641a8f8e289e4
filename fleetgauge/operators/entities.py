"""Merge partial updates (*puts*) into entities with events, attributes and relations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.entity_origins import resolve_entities
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.picking import last_per_key
from fleetgauge.schemas import ENTITY_KEYS

# Error code for a put that targets an unknown entity and has no timestamp.
NO_START_TIME = 1

EVENT_KEY = (*ENTITY_KEYS, "ts_ms", "event_type")
# ``set_member`` holds the value for primary filters, so that their values accumulate, and is null for other info.
ATTRIBUTE_KEY = (*ENTITY_KEYS, "kind", "name", "set_member")
# A relation is stored on the referenced entity and points back to the referrer.
RELATION_KEY = (*ENTITY_KEYS, "related_type", "related_id")
_ENTITY_TIME_COLUMNS = ("entity_start_ms", "entity_inserted_ms")


class EntityTables(NamedTuple):
    """The four tables of an entity store."""

    entities: DataFrame
    events: DataFrame
    attributes: DataFrame
    relations: DataFrame

    def where(self, condition: Column) -> "EntityTables":
        """Filter all four tables by a condition on entity type and ID."""
        return EntityTables(*[table.where(condition) for table in self])


def with_put_acceptance(puts: DataFrame, entities: DataFrame) -> DataFrame:
    """Add the entity's start and insert times, and ``accepted``: whether the entity existed once the put was applied."""
    origins = entities.select(
        *ENTITY_KEYS, "created_seq", "start_ms", "inserted_ms"
    ).toDF(*ENTITY_KEYS, "created_seq", *_ENTITY_TIME_COLUMNS)
    is_accepted = (F.col("created_seq") <= F.col("seq")).eqNullSafe(True)
    return (
        null_safe_join(puts, origins, ENTITY_KEYS, "left")
        .withColumn("accepted", is_accepted)
        .drop("created_seq")
    )


def rejected_puts(flagged_puts: DataFrame) -> DataFrame:
    """Return the puts that ``with_put_acceptance`` flagged as not accepted, with their ``error_code``."""
    return (
        flagged_puts.where(~F.col("accepted"))
        .drop("accepted", *_ENTITY_TIME_COLUMNS)
        .withColumn("error_code", F.lit(NO_START_TIME))
    )


def merge_events(puts: DataFrame) -> DataFrame:
    """Return the latest event per entity, timestamp and type. Events with a null timestamp or type are dropped."""
    events = puts.select(
        *ENTITY_KEYS,
        "entity_start_ms",
        "seq",
        F.posexplode("events").alias("place", "event")
    )
    valid_events = (
        events.select("*", "event.*")
        .drop("event")
        .dropna(subset=["ts_ms", "event_type"])
    )
    return last_per_key(valid_events, EVENT_KEY, ["seq", "place"]).drop("seq", "place")


def merge_attributes(
    puts: DataFrame, order_by: Sequence[str] = ("seq",), keep: Sequence[str] = ()
) -> DataFrame:
    """Return all distinct values of each ``primary`` filter and the latest value per name of ``other`` info."""

    def explode_attributes(kind: str, source_col: str) -> DataFrame:
        exploded = puts.select(
            *ENTITY_KEYS,
            *keep,
            *order_by,
            F.lit(kind).alias("kind"),
            F.posexplode(source_col)
        )
        set_member = F.when(F.lit(kind == "primary"), F.col("col.value_json"))
        return exploded.select("*", "col.*", set_member.alias("set_member")).drop("col")

    attributes = explode_attributes("primary", "primary_filters").unionByName(
        explode_attributes("other", "other_info")
    )
    return last_per_key(attributes, ATTRIBUTE_KEY, [*order_by, "pos"]).drop(
        *order_by, "pos"
    )


def merge_relations(puts: DataFrame) -> DataFrame:
    """Return the distinct (referenced entity, referrer) pairs with the referrer's start time."""
    pairs = puts.select(F.inline("related"), *ENTITY_KEYS, "entity_start_ms")
    return pairs.toDF(*RELATION_KEY, "related_start_ms").distinct()


def build_entity_tables(entities: DataFrame, flagged_puts: DataFrame) -> EntityTables:
    """Combine ``entities`` with the events, attributes and relations merged from the accepted puts."""
    accepted_puts = flagged_puts.where("accepted")
    attributes = merge_attributes(accepted_puts, keep=_ENTITY_TIME_COLUMNS)
    return EntityTables(
        entities,
        merge_events(accepted_puts),
        attributes,
        merge_relations(accepted_puts),
    )


def apply_puts(puts: DataFrame) -> EntityTables:
    """Apply the puts and return the resulting entity tables."""
    entities = resolve_entities(puts)
    return build_entity_tables(entities, with_put_acceptance(puts, entities))


def summarize_put_outcomes(
    puts: DataFrame, entities: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return the origin and the accepted and rejected put counts of each entity that exists or had a rejected put."""
    flags = puts.select(*ENTITY_KEYS, F.lit(False).alias("rejected")).union(
        rejects.select(*ENTITY_KEYS, F.lit(True))
    )
    n_rejected = F.count_if("rejected")
    counts = flags.groupBy(*ENTITY_KEYS).agg(
        (F.count_if(~F.col("rejected")) - n_rejected).alias("n_accepted"),
        n_rejected.alias("n_rejected"),
    )
    origins = entities.select(
        *ENTITY_KEYS, "start_ms", "created_seq", "inserted_ms", "is_stub"
    )
    return origins.join(counts, list(ENTITY_KEYS), "full").fillna(
        0, ["n_accepted", "n_rejected"]
    )
