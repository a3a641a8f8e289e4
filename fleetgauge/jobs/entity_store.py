"""Timeline entity storage: applies puts to the entity tables and serves queries from them."""

from collections.abc import Collection, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.entities import (
    ATTRIBUTE_KEY,
    EVENT_KEY,
    RELATION_KEY,
    EntityTables,
    with_put_acceptance,
    build_entity_tables,
    rejected_puts,
)
from fleetgauge.operators.entity_index import (
    POSTING_KEY,
    POSTINGS_SCHEMA,
    get_first_pages,
    intersect_postings,
    build_postings,
    newest_first_order,
    posting_list_predicates,
    build_tombstones,
)
from fleetgauge.operators.entity_origins import ALREADY_STORED_SEQ, resolve_entities
from fleetgauge.operators.entity_reads import (
    ALL_FIELDS,
    DEFAULT_LIMIT,
    EntitySearch,
    assemble_entities,
    get_entity_parts,
    entity_timelines,
    get_entity,
)
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.picking import validate_limit, top
from fleetgauge.plans.pushdown import MAX_LITERALS, build_in_predicate
from fleetgauge.plans.staging import materialize
from fleetgauge.schemas import ENTITY_KEYS, ENTITY_PUTS_SCHEMA
from fleetgauge.session import run_concurrently
from fleetgauge.sources.key_access import lookup_rows, locate_keys, read_key_locations
from fleetgauge.sources.layouts import DatePartitioning, HashPartitioning
from fleetgauge.sources.stream_tables import ChangeLog
from fleetgauge.sources.table import MAX_WRITES, MicroBatchId, Table

N_BUCKETS = 2
# A search scans the latest daily partitions first, and widens the scan by the growth factor until its page is full.
_INITIAL_SCAN_DAYS = 2
_SCAN_GROWTH_FACTOR = 8

_ENTITY_KEY_SCHEMA = "entity_type string, entity_id string"
_ENTITIES_SCHEMA = f"{_ENTITY_KEY_SCHEMA}, created_seq bigint, is_stub boolean, start_ms bigint, inserted_ms bigint"
_EVENTS_SCHEMA = f"{_ENTITY_KEY_SCHEMA}, entity_start_ms bigint, ts_ms bigint, event_type string, info_json string"
_ATTRIBUTES_SCHEMA = f"{_ENTITY_KEY_SCHEMA}, entity_start_ms bigint, kind string, name string, value_json string, set_member string"
_RELATIONS_SCHEMA = f"{_ENTITY_KEY_SCHEMA}, related_type string, related_id string, oldest_start_ms bigint"


class EntityStore:
    """The entity tables stored under one directory.

    Tables are partitioned by the entity's immutable start date, so retention drops whole partitions. A relation is
    partitioned by the earlier start of its two entities. Updates are append-only.

    Each daily partition of ``entities`` is hash-bucketed by type and id. A key lookup checks one bucket per day,
    where Bloom filters prune all but one file. The entity's start time then identifies its partition in the child
    tables. ``n_buckets`` is fixed by the first write; aim for a few million entities per bucket per day.
    """

    def __init__(self, spark: SparkSession, base_dir: str, n_buckets: int = N_BUCKETS):
        def make_table(
            table_cls: type[Table],
            name: str,
            schema: str,
            keys: Sequence[str],
            layout: DatePartitioning,
        ) -> Table:
            return table_cls(
                spark,
                f"{base_dir}/{name}",
                schema,
                keys,
                ["entity_id", *keys],
                layout,
                True,
                "entity_id",
            )

        self.spark = spark
        self._shape = {
            "n_buckets": Table(spark, f"{base_dir}/entities")
            .notes()
            .get("n_buckets", n_buckets)
        }
        bucketed_layout = DatePartitioning(
            "start_ms", buckets=HashPartitioning(ENTITY_KEYS, **self._shape)
        )
        self.entities = make_table(
            Table, "entities", _ENTITIES_SCHEMA, ENTITY_KEYS, bucketed_layout
        )
        self.events = make_table(
            ChangeLog,
            "entity_events",
            _EVENTS_SCHEMA,
            EVENT_KEY,
            DatePartitioning("entity_start_ms"),
        )
        self.attributes = make_table(
            ChangeLog,
            "entity_attributes",
            _ATTRIBUTES_SCHEMA,
            ATTRIBUTE_KEY,
            DatePartitioning("entity_start_ms"),
        )
        self.relations = make_table(
            ChangeLog,
            "entity_relations",
            _RELATIONS_SCHEMA,
            RELATION_KEY,
            DatePartitioning("oldest_start_ms"),
        )
        index_order = ["term", *newest_first_order()]
        index_layout = DatePartitioning("start_ms")
        self.index = ChangeLog(
            spark,
            f"{base_dir}/entity_index",
            POSTINGS_SCHEMA,
            POSTING_KEY,
            index_order,
            index_layout,
            True,
            "term",
        )
        self.rejects = Table(
            spark, f"{base_dir}/rejected_puts", f"{ENTITY_PUTS_SCHEMA}, error_code int"
        )
        self._parts = (self.index, self.events, self.attributes, self.relations)

    def is_built(self) -> bool:
        return all(
            table.exists() for table in (self.entities, self.rejects, *self._parts)
        )

    def read(self) -> EntityTables:
        return EntityTables(
            self.entities.read(),
            self.events.read(),
            self.attributes.read(),
            self.relations.read(),
        )

    def get(
        self, entity_type: str, entity_id: str, fields: Collection[str] = ALL_FIELDS
    ) -> DataFrame:
        """Return one entity with the selected fields nested, or no rows if it does not exist."""
        return get_entity(
            self._around(self._named(entity_type, [entity_id])),
            entity_type,
            entity_id,
            fields,
        )

    def look_up(
        self, keys_df: DataFrame, fields: Collection[str] = ALL_FIELDS
    ) -> DataFrame:
        """Return the selected fields of the requested entities, one row per entry. See :func:`get_entity_parts`."""
        return get_entity_parts(
            self._around(lookup_rows(self.entities, keys_df, ENTITY_KEYS)),
            keys_df,
            fields,
        )

    def timelines(
        self,
        entity_type: str,
        entity_ids: Sequence[str],
        window_start_ms: int | None = None,
        window_end_ms: int | None = None,
        event_types: Sequence[str] = (),
        limit: int = DEFAULT_LIMIT,
    ) -> DataFrame:
        """Return :func:`entity_timelines` for the given ids using a key lookup. Unknown ids are omitted."""
        tables = self._around(self._named(entity_type, entity_ids))
        return entity_timelines(
            tables,
            entity_type,
            None,
            window_start_ms,
            window_end_ms,
            event_types,
            limit,
        )

    def search(self, search: EntitySearch, fields: Collection[str] = ()) -> DataFrame:
        """Return a page of index matches with a 1-based ``position``. An unknown ``from_id`` returns an empty page.

        The other tables are read only for the selected ``fields``, using the keys on the page.
        """
        page = top(self._enough_matches(search), newest_first_order(), search.limit)
        if not fields:
            return page
        tables = self._around(page)
        page_tables = EntityTables(
            *[
                null_safe_join(df, tables.entities, ENTITY_KEYS, "left_semi")
                for df in tables
            ]
        )
        return assemble_entities(tables.entities, page_tables, fields)

    def browse(
        self, n_entities: int = DEFAULT_LIMIT, n_events: int = DEFAULT_LIMIT
    ) -> DataFrame:
        """Return the latest entities per primary filter value and their events, ranked by ``entity_no`` and ``event_no``."""
        pages = materialize(
            get_first_pages(self.index.read(), n_entities)
        ).withColumnRenamed("position", "entity_no")
        tables = self._around(pages.select(*ENTITY_KEYS, "start_ms").distinct())
        page_tables = tables._replace(
            events=null_safe_join(
                tables.events, tables.entities, ENTITY_KEYS, "left_semi"
            )
        )
        return null_safe_join(
            pages,
            entity_timelines(page_tables, limit=n_events).withColumnRenamed(
                "position", "event_no"
            ),
            ENTITY_KEYS,
        )

    def rebuild(self, puts: DataFrame) -> None:
        """Rebuild all tables from the full put log. Rerun it if interrupted."""
        tables, rejected = self._applied(puts)
        writes = [
            (self.entities, tables.entities),
            (self.index, build_postings(tables.entities, tables.attributes)),
            (self.events, tables.events),
            (self.attributes, tables.attributes.drop("entity_inserted_ms")),
            (self.relations, tables.relations),
            (self.rejects, rejected),
        ]
        run_concurrently(
            self.spark,
            *[partial(table.replace, df, self._shape) for table, df in writes],
        )

    def merge(self, puts: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        """Incrementally apply puts to the tables and the index, reading only the affected entities.

        Each table is written after the steps that read it: attributes after the index, and new entities last. A retry
        after a failure therefore sees the same state as the first attempt and writes the same rows.
        """
        if self.entities.has_batch(batch_id):
            return
        affected_keys, existing_entities = (
            puts.select(*ENTITY_KEYS).union(puts.select(F.inline("related"))),
            None,
        )
        if self.entities.partitions():
            existing_entities = lookup_rows(self.entities, affected_keys, ENTITY_KEYS)
        tables, rejected = self._applied(puts, existing_entities)
        new_entities = tables.entities.where(F.col("created_seq") != ALREADY_STORED_SEQ)

        def write_index_and_attributes() -> None:
            attributes = materialize(tables.attributes)
            postings = build_postings(new_entities, attributes)
            attribute_updates = attributes.where(F.col("kind") == "other")
            if existing_entities is not None:
                previous_attributes = read_key_locations(
                    self.attributes, locate_keys(self.attributes, attribute_updates)
                )
                postings = postings.union(
                    build_tombstones(previous_attributes, attribute_updates)
                )
            self.index.append(postings, batch_id)
            self.attributes.append(attributes.drop("entity_inserted_ms"), batch_id)

        writes = [
            (self.events, tables.events),
            (self.relations, tables.relations),
            (self.rejects, rejected),
        ]
        run_concurrently(
            self.spark,
            write_index_and_attributes,
            *[partial(table.append, df, batch_id) for table, df in writes],
        )
        self.entities.append(new_entities, batch_id, self._shape)

    def expire(self, cutoff_ms: int) -> None:
        """Drop entities that started before the cutoff. Postings and child rows are dropped first to avoid orphans."""
        run_concurrently(
            self.spark, *[partial(table.expire, cutoff_ms) for table in self._parts]
        )
        self.entities.expire(cutoff_ms)

    def compact(self, max_writes: int = MAX_WRITES) -> None:
        """Compact the partitions fragmented by repeated merges. Older partitions that no longer change are skipped."""
        tables = (self.entities, self.rejects, *self._parts)
        run_concurrently(
            self.spark, *[partial(table.compact, max_writes) for table in tables]
        )

    def _applied(
        self, puts: DataFrame, existing_entities: DataFrame | None = None
    ) -> tuple[EntityTables, DataFrame]:
        """Return the tables built from accepted puts, and the rejected puts. All tables share one put-to-entity join."""
        entities = resolve_entities(puts, existing_entities)
        validated_puts = materialize(with_put_acceptance(puts, entities))
        tables = build_entity_tables(entities, validated_puts)
        relations = null_safe_join(
            tables.relations, entities.select(*ENTITY_KEYS, "start_ms"), ENTITY_KEYS
        ).select(
            *RELATION_KEY,
            F.least("start_ms", "related_start_ms").alias("oldest_start_ms"),
        )
        return tables._replace(relations=relations), rejected_puts(validated_puts)

    def _named(self, entity_type: str, entity_ids: Sequence[str]) -> DataFrame:
        ids_df = self.spark.createDataFrame(
            pa.table({"entity_id": pa.array(entity_ids, pa.string())})
        )
        return lookup_rows(
            self.entities,
            ids_df.withColumn("entity_type", F.lit(entity_type)),
            ENTITY_KEYS,
        )

    def _around(self, entities: DataFrame) -> EntityTables:
        """Return the entities with the child tables pruned to the data pages that may contain their rows."""
        entities = materialize(entities)
        locations = locate_keys(
            self.events, entities.withColumn("entity_start_ms", F.col("start_ms"))
        )
        relation_partitions = [
            day
            for day in self.relations.partitions()
            if day <= max(locations.folders, default="")
        ]
        events = read_key_locations(self.events, locations)
        attributes = read_key_locations(self.attributes, locations)
        return EntityTables(
            entities,
            events,
            attributes,
            read_key_locations(self.relations, locations, relation_partitions),
        )

    def _enough_matches(self, search: EntitySearch) -> DataFrame:
        """Return matching entities, scanning as many of the latest daily partitions as needed to fill the page."""
        limit = validate_limit(search.limit)
        end_ms = search.window_end_ms
        cursor_ms = None
        if search.from_id is not None:
            if (
                cursor := self._named(search.entity_type, [search.from_id]).first()
            ) is None:
                return intersect_postings(self.index.read([]), search)
            cursor_ms = cursor["start_ms"]
            end_ms = cursor_ms if end_ms is None else min(end_ms, cursor_ms)
        partitions = self.index.partitions_in(
            search.window_start_ms, None if end_ms is None else end_ms + 1
        )
        if (
            start_times := self._starts_on_a_short_list(search, partitions)
        ) is not None:
            postings = self.index.read(map(self.index.layout.partition_at, start_times))
            return intersect_postings(
                postings.where(
                    build_in_predicate("start_ms", [f"{ms}L" for ms in start_times])
                ),
                search,
                cursor_ms,
            )
        n_days = _INITIAL_SCAN_DAYS
        while True:
            matches = intersect_postings(
                self.index.read(partitions[-n_days:]), search, cursor_ms
            )
            if n_days >= len(partitions) or matches.count() >= limit:
                return matches
            n_days *= _SCAN_GROWTH_FACTOR

    def _starts_on_a_short_list(
        self, search: EntitySearch, partitions: Sequence[str]
    ) -> set[int] | None:
        """Return the start times in the shortest posting list, to push down as a filter on the longer lists.

        Returns None if the search has only one list or every list exceeds ``MAX_LITERALS``.
        """
        if len(predicates := posting_list_predicates(search)) == 1:
            return None
        changes = self.index.changes(partitions)
        probes = [
            partial(changes.where(predicate).select("start_ms").take, MAX_LITERALS + 1)
            for predicate in predicates
        ]
        shortest = min(run_concurrently(self.spark, *probes), key=len)
        return (
            {start_ms for (start_ms,) in shortest}
            if len(shortest) <= MAX_LITERALS
            else None
        )
