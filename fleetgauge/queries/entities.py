"""Reports on timeline entities: ingestion, merging, search and retention."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import format_key_value
from fleetgauge.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from fleetgauge.jobs.entities import (
    build_entity_store,
    expire_entities,
    index_attributes,
    ingest_entities,
    screen_puts,
    write_entity_documents,
)
from fleetgauge.jobs.entity_store import EntityStore
from fleetgauge.jobs.timeline import run_timeline
from fleetgauge.operators.entities import summarize_put_outcomes
from fleetgauge.operators.entity_access import visible_entities
from fleetgauge.operators.entity_origins import resolve_entities
from fleetgauge.operators.entity_reads import (
    LAST_EVENT,
    EntitySearch,
    entity_timelines,
    summarize_entity_types,
)
from fleetgauge.queries import ADMINS, NOW_MS, SEARCH_FROM_MS
from fleetgauge.schemas import ENTITY_KEYS
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.inputs import load_table
from fleetgauge.streaming.entities import stream_entities
from fleetgauge.streaming.replay import replay


def _count_rows_per_key(
    dfs_by_count_col: dict[str, DataFrame], keys: list[str]
) -> DataFrame:
    """Count the rows of several DataFrames per key in a single shuffle."""
    labelled_dfs = [
        df.select(*keys, F.lit(name).alias("part"))
        for name, df in dfs_by_count_col.items()
    ]
    count_exprs = [
        F.count_if(F.col("part") == name).alias(name) for name in dfs_by_count_col
    ]
    return reduce(DataFrame.union, labelled_dfs).groupBy(*keys).agg(*count_exprs)


def entity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posted entities into the put log and return the status and a content summary of each."""
    return ingest_entities(spark, data_dir, new_scratch_path(spark, "puts")).select(
        "post_id",
        "position",
        "status",
        "inserted_ms",
        "caller",
        *ENTITY_KEYS,
        "start_ms",
        F.array_size("events").alias("n_events"),
        F.array_min("events.ts_ms").alias("first_event_ms"),
        F.array_size("related").alias("n_related"),
        F.col("n_primary_names").alias("n_primary"),
        F.array_size("other_info").alias("n_other"),
    )


def entity_attribute_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the index of all posted attribute values."""
    return index_attributes(spark, data_dir, new_scratch_path(spark, "index")).read()


def entity_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new entity store and return each entity's origin and number of accepted puts."""
    store = build_entity_store(spark, data_dir, new_scratch_path(spark, "entities"))
    return summarize_put_outcomes(
        load_table(spark, data_dir, "entity_puts"),
        store.entities.read(),
        store.rejects.read(),
    )


def entity_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all puts into the store, restarting halfway, and summarize each entity's contents."""
    store_path = new_scratch_path(spark, "entities")
    for batch in replay(load_table(spark, data_dir, "entity_puts"), ["seq"]):
        store = stream_entities(spark, batch.inbox, store_path)
    entities, events, attributes, relations = store.read()
    primary_filters, other_info = (
        attributes.where(F.col("kind") == kind) for kind in ("primary", "other")
    )
    dfs_by_count_col = {
        "n_events": events,
        "n_primary": primary_filters,
        "n_other": other_info,
        "n_related": relations,
    }
    status_df = other_info.where(F.col("name") == "status").select(
        *ENTITY_KEYS, F.col("value_json").alias("status_json")
    )
    keys = list(ENTITY_KEYS)
    summary_df = (
        entities.join(_count_rows_per_key(dfs_by_count_col, keys), keys, "left")
        .join(status_df, keys, "left")
        .fillna(0, list(dfs_by_count_col))
    )
    return summary_df.select(
        *ENTITY_KEYS,
        "start_ms",
        "n_events",
        "n_primary",
        "n_other",
        "status_json",
        "n_related",
    )


def entity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the nightly flow with all fields, and each application's job with only its latest event."""
    store = build_entity_store(spark, data_dir, new_scratch_path(spark, "entities"))
    flow_keys = spark.range(1).select(
        F.lit("FLOW"), F.explode(F.lit(["flow_nightly", "Flow_Nightly"]))
    )
    history = load_table(spark, data_dir, "history_events").where(
        F.col("application_id").startswith("application_")
    )
    job_keys = history.select(
        F.lit("JOB"), F.regexp_replace("application_id", r"\Aapplication_", "job_")
    )
    results_by_request = {
        "flow": store.look_up(flow_keys.toDF(*ENTITY_KEYS)),
        "jobs": store.look_up(
            job_keys.toDF(*ENTITY_KEYS), ["primary_filters", "other_info", LAST_EVENT]
        ),
    }
    labelled_dfs = [
        df.select(F.lit(request).alias("request"), "*")
        for request, df in results_by_request.items()
    ]
    return reduce(DataFrame.union, labelled_dfs).drop("entity_type")


def timeline_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge posted envelopes into the store, expire old entities and summarize each remaining entity's contents."""
    store = run_timeline(spark, data_dir, new_scratch_path(spark, "timeline"), NOW_MS)
    entities, events, attributes, relations = store.read()
    primary_filters, other_info = (
        attributes.where(F.col("kind") == kind) for kind in ("primary", "other")
    )
    keys = list(ENTITY_KEYS)
    dfs_by_count_col = {
        "n_events": events,
        "n_primary": primary_filters,
        "n_related": relations,
    }
    sorted_pairs = F.sort_array(
        F.collect_list(
            F.struct(
                "name",
                format_key_value(F.col("name"), F.col("value_json")).alias("text"),
            )
        )
    )
    other_text_df = other_info.groupBy(*keys).agg(
        F.array_join(sorted_pairs["text"], "|").alias("other_text")
    )
    summary_df = entities.join(
        _count_rows_per_key(dfs_by_count_col, keys), keys, "left"
    ).join(other_text_df, keys, "left")
    filled_df = summary_df.fillna(
        {"other_text": "", **dict.fromkeys(dfs_by_count_col, 0)}
    )
    return filled_df.select(
        *keys, "start_ms", "n_events", "n_primary", "other_text", "n_related"
    )


def entity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored entity document with its array columns formatted as delimited strings."""

    def format_array(array_col: str, formatter: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(array_col, formatter), "|")

    def format_event(event: Column) -> Column:
        return F.concat_ws(
            ":",
            event["ts_ms"],
            event["event_type"],
            F.coalesce(event["info_json"], F.lit("")),
        )

    def format_attribute(attribute: Column) -> Column:
        return format_key_value(attribute["name"], attribute["value_json"])

    def format_related_entity(entity: Column) -> Column:
        return F.concat_ws("/", entity["entity_type"], entity["entity_id"])

    documents = write_entity_documents(
        spark, data_dir, new_scratch_path(spark, "documents")
    ).read()
    return documents.select(
        *ENTITY_KEYS,
        "start_ms",
        format_array("events", format_event).alias("events_text"),
        format_array("primary_filters", format_attribute).alias("primary_text"),
        format_array("other_info", format_attribute).alias("other_text"),
        format_array("related", format_related_entity).alias("related_text"),
    )


def entity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the store's index for the ETL user's latest successful jobs with priority 1."""
    search = EntitySearch(
        "JOB",
        window_start_ms=SEARCH_FROM_MS,
        window_end_ms=NOW_MS - HOUR_MS,
        inserted_by_ms=NOW_MS - 70 * MINUTE_MS,
        primary=("user", "svc_etl"),
        secondary={"status": "SUCCEEDED", "priority": 1},
    )
    page = build_entity_store(
        spark, data_dir, new_scratch_path(spark, "entities")
    ).search(search)
    return page.select("position", "entity_id", "start_ms", "inserted_ms")


def entity_page_from_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of the ETL user's jobs with their last event, starting at the latest job as of two hours ago."""
    store = build_entity_store(spark, data_dir, new_scratch_path(spark, "entities"))
    is_cursor_candidate = (F.col("entity_type") == "JOB") & (
        F.col("inserted_ms") <= NOW_MS - 2 * HOUR_MS
    )
    cursor = (
        store.entities.read()
        .where(is_cursor_candidate)
        .orderBy(F.desc("created_seq"), F.desc("entity_id"))
        .first()
    )
    search = EntitySearch(
        "JOB", primary=("user", "svc_etl"), from_id=cursor and cursor["entity_id"]
    )
    page = store.search(search, [LAST_EVENT])
    last_event = F.get("events", 0)
    return page.where(F.lit(cursor is not None)).select(
        "position",
        "entity_id",
        "start_ms",
        last_event["ts_ms"].alias("last_event_ms"),
        last_event["event_type"].alias("last_event_type"),
    )


def entity_event_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 PROGRESS and FINISHED events for each entity in the store."""
    return entity_timelines(
        build_entity_store(spark, data_dir, new_scratch_path(spark, "entities")).read(),
        window_start_ms=SEARCH_FROM_MS,
        window_end_ms=NOW_MS - HOUR_MS,
        event_types=["PROGRESS", "FINISHED"],
    )


def entity_store_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 entities per primary filter value with their timelines, from the index and event tables.

    The store is built from the puts up to one day ago, then later puts are merged incrementally.
    """
    store = EntityStore(spark, new_scratch_path(spark, "entities"))
    puts = load_table(spark, data_dir, "entity_puts")
    (first_incremental_seq,) = (
        puts.where(F.col("inserted_ms") > NOW_MS - DAY_MS).agg(F.min("seq")).first()
    )
    is_incremental = (
        F.lit(False)
        if first_incremental_seq is None
        else F.col("seq") >= first_incremental_seq
    )
    store.rebuild(puts.where(~is_incremental))
    store.merge(puts.where(is_incremental))
    entity_cols = [
        "entity_type",
        F.col("name").alias("filter_name"),
        "value_json",
        "entity_no",
        "entity_id",
        "start_ms",
    ]
    return store.browse().select(
        *entity_cols, "event_no", "ts_ms", "event_type", "info_json"
    )


def entity_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity count, stub count and start time range for each entity type."""
    return summarize_entity_types(
        resolve_entities(load_table(spark, data_dir, "entity_puts"))
    )


def entity_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven-day retention to the store and count expired entities and retained rows per entity type."""
    store_path = new_scratch_path(spark, "entities")
    entities_before = build_entity_store(spark, data_dir, store_path).entities.read()
    tables_after = expire_entities(spark, store_path, NOW_MS).read()
    retained_dfs = dict(
        zip(
            ["n_kept", "events_kept", "attributes_kept", "relations_kept"], tables_after
        )
    )
    counts = _count_rows_per_key(
        {"n_before": entities_before, **retained_dfs}, ["entity_type"]
    )
    return counts.select(
        "entity_type",
        (F.col("n_before") - F.col("n_kept")).alias("n_expired"),
        *retained_dfs,
    )


def entity_put_authorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every put with its entity's owner and whether it was authorized."""
    allowed_table, denied_table = screen_puts(
        spark, data_dir, new_scratch_path(spark, "screened"), ADMINS
    )
    decisions = allowed_table.read().unionByName(
        denied_table.read(), allowMissingColumns=True
    )
    return decisions.select(
        "seq",
        *ENTITY_KEYS,
        "caller",
        "owner",
        F.col("reason").isNull().alias("allowed"),
    )


def entity_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities visible to each of three readers."""
    return visible_entities(
        load_table(spark, data_dir, "entity_puts"),
        ["svc_etl", "svc_report", "ops_admin"],
        ADMINS,
    )
