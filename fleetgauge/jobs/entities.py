"""Jobs that populate and maintain the entity store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY_MS
from fleetgauge.jobs.entity_store import N_BUCKETS, EntityStore
from fleetgauge.operators.entities import apply_puts, merge_attributes
from fleetgauge.operators.entity_access import authorize_puts, entity_owners
from fleetgauge.operators.entity_reads import (
    build_document_chunks,
    merge_document_chunks,
)
from fleetgauge.plans.ranking import with_global_position
from fleetgauge.plans.staging import materialize
from fleetgauge.schemas import ENTITY_KEYS
from fleetgauge.session import run_concurrently
from fleetgauge.sources.entity_json import parse_entity_posts
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.layouts import DatePartitioning
from fleetgauge.sources.table import Table

RETENTION_MS = 7 * DAY_MS


def put_log(spark: SparkSession, base_dir: str) -> Table:
    return Table(
        spark,
        f"{base_dir}/entity_puts",
        keys=["post_id"],
        layout=DatePartitioning("inserted_ms"),
    )


def ingest_entities(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Append entities from posted envelopes to the put log and return the status of each.

    New puts get sequence numbers in arrival order, continuing from the log. Posts already in the log are skipped.
    """
    log_table = put_log(spark, output_dir)
    rejects_table = Table(
        spark,
        f"{output_dir}/entity_rejects",
        keys=["post_id"],
        layout=DatePartitioning("inserted_ms"),
    )
    parsed_df = materialize(
        parse_entity_posts(load_table(spark, input_dir, "collector_posts", spread=True))
    )
    is_valid = F.col("status") == "ok"

    def append_puts() -> None:
        new_puts_df = log_table.unseen(
            parsed_df.where(is_valid).drop("status", "payload", "n_primary_names")
        )
        numbered = with_global_position(
            new_puts_df.withColumnRenamed("position", "place"), ["post_id", "place"]
        )
        first_seq = log_table.notes().get("next_seq", 1)
        puts_df = numbered.rows.select(
            (F.col("position") + first_seq).alias("seq"), "*"
        ).drop("position", "place")
        log_table.append(puts_df, notes={"next_seq": first_seq + numbered.n_rows})

    rejected_df = parsed_df.where(~is_valid).select(
        "post_id",
        "position",
        "inserted_ms",
        "caller",
        F.col("status").alias("reason"),
        "payload",
    )
    run_concurrently(spark, append_puts, lambda: rejects_table.upsert(rejected_df))
    return parsed_df


def index_attributes(spark: SparkSession, input_dir: str, output_dir: str) -> Table:
    """Write the attributes of all posted entities, sorted by name and value so that lookups can skip most files."""
    parsed_df = parse_entity_posts(
        load_table(spark, input_dir, "collector_posts", spread=True)
    )
    order_cols = ["post_id", "position"]
    puts_df = materialize(
        parsed_df.where(F.col("status") == "ok").select(
            *ENTITY_KEYS, *order_cols, "primary_filters", "other_info"
        )
    )
    index_table = Table(
        spark,
        f"{output_dir}/attribute_index",
        order=["name", "value_json", *ENTITY_KEYS],
    )
    return index_table.replace(merge_attributes(puts_df, order_cols).drop("set_member"))


def build_entity_store(
    spark: SparkSession, input_dir: str, output_dir: str, n_buckets: int = N_BUCKETS
) -> EntityStore:
    """Build the entity, event, attribute and relation tables and their index from the put log (``entity_puts``)."""
    store = EntityStore(spark, output_dir, n_buckets)
    store.rebuild(load_table(spark, input_dir, "entity_puts"))
    return store


def expire_entities(
    spark: SparkSession, store_dir: str, now_ms: int, lifetime_ms: int = RETENTION_MS
) -> EntityStore:
    """Delete entities that started at least ``lifetime_ms`` ago, along with their child rows and index entries."""
    store = EntityStore(spark, store_dir)
    store.expire(now_ms - lifetime_ms + 1)
    return store


def write_entity_documents(
    spark: SparkSession, input_dir: str, output_dir: str, chunked: bool = False
) -> Table:
    """Write each entity in the put log as one nested row or, if ``chunked``, as ordered rows of bounded size."""
    chunks_df = build_document_chunks(
        apply_puts(load_table(spark, input_dir, "entity_puts"))
    )
    return Table(spark, f"{output_dir}/entity_documents").replace(
        chunks_df if chunked else merge_document_chunks(chunks_df)
    )


def screen_puts(
    spark: SparkSession, input_dir: str, output_dir: str, admins: Sequence[str] = ()
) -> list[Table]:
    """Authorize puts by entity ownership. Writes the owners table and returns the tables of allowed and denied puts."""
    puts_df = load_table(spark, input_dir, "entity_puts")
    owners_table = Table(spark, f"{output_dir}/entity_owners").replace(
        entity_owners(puts_df)
    )
    auth_results_df = authorize_puts(puts_df, owners_table.read(), admins)
    denial_reason = F.when(F.col("caller").isNull(), "no_caller").otherwise("not_owner")
    denied_df = auth_results_df.where(~F.col("allowed")).withColumn(
        "reason", denial_reason
    )
    return run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/entity_puts").replace(
            auth_results_df.where("allowed").drop("allowed")
        ),
        lambda: Table(spark, f"{output_dir}/denied_puts").replace(
            denied_df.drop("allowed")
        ),
    )
