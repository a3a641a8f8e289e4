"""Entity access control: the first caller to write an entity owns it.

These functions only filter data; they do not authenticate callers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import matching_labels
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.schemas import ENTITY_KEYS


def entity_owners(puts: DataFrame) -> DataFrame:
    """Return the ``owner`` of each entity that has at least one put with a non-null caller."""
    return (
        puts.where(F.col("caller").isNotNull())
        .groupBy(*ENTITY_KEYS)
        .agg(F.min_by("caller", "seq").alias("owner"))
    )


def authorize_puts(
    puts: DataFrame, owners: DataFrame, admins: Sequence[str]
) -> DataFrame:
    """Add the ``owner`` of each put's entity, and ``allowed``: whether the caller is that owner or an admin."""
    caller = F.col("caller")
    is_allowed = ((caller == F.col("owner")) | caller.isin(*admins)).eqNullSafe(True)
    return null_safe_join(puts, owners, ENTITY_KEYS, "left").withColumn(
        "allowed", is_allowed
    )


def visible_entities(
    puts: DataFrame, readers: Sequence[str], admins: Sequence[str]
) -> DataFrame:
    """Return the entities visible to each reader, with a count of allowed puts.

    Readers see the entities they own; admins see every entity that has an owner.
    """
    caller_stats = puts.groupBy(*ENTITY_KEYS, "caller").agg(
        F.min("seq").alias("seq"),
        F.count("*").alias("n_puts"),
        F.max("inserted_ms").alias("inserted_ms"),
    )
    owned_entities = (
        authorize_puts(caller_stats, entity_owners(caller_stats), admins)
        .where("allowed")
        .groupBy(*ENTITY_KEYS, "owner")
        .agg(
            F.sum("n_puts").alias("n_puts"),
            F.max("inserted_ms").alias("last_inserted_ms"),
        )
    )
    visibility_by_reader = {
        reader: F.lit(reader in admins) | (F.col("owner") == reader)
        for reader in readers
    }
    return owned_entities.select(
        F.explode(matching_labels(visibility_by_reader)).alias("reader"), "*"
    )
