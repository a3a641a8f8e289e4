"""Tests for the entity store, using a small timeline with known expected results."""

import json
import random
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetgauge.functions.exact_json import canonical_json
from fleetgauge.jobs.entities import (
    build_entity_store,
    expire_entities,
    ingest_entities,
)
from fleetgauge.jobs.entity_store import EntityStore
from fleetgauge.jobs.timeline import run_timeline
from fleetgauge.operators.entities import apply_puts
from fleetgauge.operators.entity_origins import resolve_entities
from fleetgauge.operators.entity_reads import (
    LAST_EVENT,
    EntitySearch,
    build_document_chunks,
    entity_timelines,
    summarize_entity_types,
    get_entity,
    search_entities,
    merge_document_chunks,
)
from fleetgauge.sources.inputs import load_table
from tests import brute_force
from tests.support import (
    arrow_table,
    dying_before_commit,
    make_df,
    collect_sorted,
    write_tables,
)

FILTERS = [("user", '"ann"'), ("size", "123"), ("code", '"123"')]
RUNNING = [("status", '"RUNNING"')]


def put(seq, name, **fields):
    entity_type, entity_id = name.split("/")
    return {
        "seq": seq,
        "inserted_ms": 10 * seq,
        "entity_type": entity_type,
        "entity_id": entity_id,
        **fields,
    }


STARTED_FIELDS = {
    "events": [(123, "start", None)],
    "related": [("flow", "f")],
    "primary_filters": FILTERS,
}
PUTS = [
    put(1, "flow/f", events=[(789, "launch", None), (-123, "init", None)]),
    put(2, "job/a", start_ms=123, **STARTED_FIELDS, other_info=RUNNING),
    put(3, "job/b", **STARTED_FIELDS, other_info=RUNNING),
    put(4, "job/a", events=[(456, "end", "{}")]),
    put(5, "job/b", start_ms=789, events=[(456, "end", "{}")]),
    put(6, "note/timeless", other_info=RUNNING),
    put(7, "step/s", start_ms=42, related=[("stub", "t")]),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("entities")
    return build_entity_store(
        spark, write_tables(base_dir / "in", entity_puts=PUTS), f"{base_dir}/out"
    )


def test_keeps_first_start_time_and_propagates_it_to_stubs(store):
    expected_starts = [("a", 123), ("b", 123), ("f", -123), ("s", 42), ("t", 42)]
    assert (
        collect_sorted(store.entities.read(), "entity_id", "start_ms")
        == expected_starts
    )
    assert collect_sorted(store.rejects.read(), "seq", "error_code") == [(6, 1)]
    assert [
        row.entity_type
        for row in summarize_entity_types(store.entities.read()).collect()
    ] == ["flow", "job", "step", "stub"]


def test_get_entity_returns_requested_fields(store):
    full_entity = get_entity(store.read(), "flow", "f").first()
    assert [event.ts_ms for event in full_entity.events] == [789, -123]
    assert (full_entity.related, full_entity.other_info) == (
        [("job", "a"), ("job", "b")],
        [],
    )
    projected = get_entity(store.read(), "flow", "f", [LAST_EVENT]).first()
    assert (projected.events, projected.related) == ([(789, "launch", None)], None)
    assert get_entity(store.read(), "note", "timeless").isEmpty()


def test_store_lookup_prunes_day_partitions(store):
    flow = store.get("flow", "f", ["events", LAST_EVENT, "related"])
    assert collect_sorted(flow, "events.ts_ms", "related.entity_id") == [
        ([789, -123], ["a", "b"])
    ]
    assert {path.split("/")[-2] for path in flow.inputFiles() if "day=" in path} == {
        "day=1969-12-31"
    }
    assert store.get("job", "A").isEmpty()
    with pytest.raises(ValueError, match="unknown fields"):
        store.get("job", "a", ["colour"])


def test_skewed_entity_is_assembled_in_chunks(spark, many_partitions):
    puts = [
        put(n, f"job/{n:04d}", start_ms=1, related=[("flow", "f")]) for n in range(1000)
    ]
    chunks = build_document_chunks(
        apply_puts(make_df(spark, "entity_puts", puts))
    ).where("entity_id = 'f'")
    assert max(len(chunk.related) for chunk in chunks.collect()) < 400
    assert collect_sorted(
        merge_document_chunks(chunks), "start_ms", "related.entity_id"
    ) == [(1, [f"{n:04d}" for n in range(1000)])]


def test_timeline_job_recovers_from_crash_in_each_stage(spark, tmp_path):
    def post(post_id, name, **fields):
        body = json.dumps(
            {"entities": [{"entitytype": "job", "entity": name, **fields}]}
        )
        return {
            "post_id": post_id,
            "received_ms": 0,
            "endpoint": "entities",
            "body": body,
        }

    posts = [
        post(1, "new"),
        post(2, "a", otherinfo={"status": 1.0}),
        post(3, "new", events=[{"timestamp": 500}]),
    ]
    output_dir = f"{tmp_path}/out"
    initial_input = write_tables(
        tmp_path / "first", entity_puts=PUTS, collector_posts=posts[:2]
    )
    for table in ("entity_events", "entity_puts", "entities"):
        with dying_before_commit(table):
            run_timeline(spark, initial_input, output_dir)
    full_input = write_tables(
        tmp_path / "both", entity_puts=PUTS, collector_posts=posts
    )
    for _ in range(2):
        store = run_timeline(spark, full_input, output_dir, now_ms=42, lifetime_ms=0)
        assert collect_sorted(store.entities.read(), "entity_id", "start_ms") == [
            ("a", 123),
            ("b", 123),
            ("new", 500),
        ]
    statuses = store.attributes.read().where("name = 'status'")
    assert collect_sorted(statuses, "entity_id", "value_json") == [
        ("a", "1"),
        ("b", '"RUNNING"'),
    ]
    assert collect_sorted(
        store.rejects.read(), "post_id", "entity_id", "error_code"
    ) == [(None, "timeless", 1), (1, "new", 1)]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"window_start_ms": 123}, ""),
        ({"window_end_ms": 123}, "ab"),
        ({"limit": 1}, "a"),
        ({"inserted_by_ms": 29}, "a"),
        ({"from_id": "b"}, "b"),
        ({"from_id": "unknown"}, ""),
        ({"primary": ("size", 123.0)}, "ab"),
        ({"primary": ("code", 123)}, ""),
        ({"primary": ("status", "RUNNING")}, ""),
        ({"secondary": {"size": 123, "status": "RUNNING"}}, "ab"),
        ({"secondary": {"size": 123, "absent": 1}}, ""),
    ],
)
def test_search(store, filters, expected):
    search = EntitySearch("job", **filters)
    for page in (store.search(search), search_entities(store.read(), search)):
        assert (
            "".join(
                entity_id
                for _, entity_id in collect_sorted(page, "position", "entity_id")
            )
            == expected
        )


def test_index_reflects_merges_and_expiry_after_crashes(spark, tmp_path):
    def search_job_ids(**secondary):
        return "".join(
            entity_id
            for (entity_id,) in collect_sorted(
                store.search(EntitySearch("job", secondary=secondary)), "entity_id"
            )
        )

    store = build_entity_store(
        spark,
        write_tables(tmp_path / "in", entity_puts=PUTS),
        f"{tmp_path}/out",
        n_buckets=3,
    )
    new_puts = [
        put(8, "job/a", other_info=[("status", '"DONE"')]),
        put(9, "job/c", start_ms=500, other_info=RUNNING),
    ]
    for table in ("entity_attributes", "entities"):
        with dying_before_commit(table):
            store.merge(make_df(spark, "entity_puts", new_puts))
    store = EntityStore(spark, f"{tmp_path}/out")
    store.merge(make_df(spark, "entity_puts", new_puts))
    assert (
        search_job_ids(status="RUNNING"),
        search_job_ids(status="DONE", user="ann"),
    ) == ("bc", "a")
    store.merge(make_df(spark, "entity_puts", [put(10, "job/a", other_info=RUNNING)]))
    store.compact(max_writes=1)
    assert (search_job_ids(status="RUNNING"), search_job_ids(status="DONE")) == (
        "abc",
        "",
    )
    store.expire(124)
    assert (search_job_ids(status="RUNNING"), search_job_ids()) == ("c", "c")


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"limit": 1}, (1, "end")),
        ({"window_start_ms": 123}, (1, "end")),
        ({"window_end_ms": 123}, (1, "start")),
        ({"event_types": ["other"]}, (0, None)),
    ],
)
def test_timelines(store, filters, expected):
    for query_fn in (store.timelines, partial(entity_timelines, store.read())):
        assert collect_sorted(
            query_fn("job", ["a", "unknown"], **filters), "position", "event_type"
        ) == [expected]


def test_interrupted_expiry_leaves_no_orphans_and_can_be_retried(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    store = build_entity_store(
        spark, write_tables(tmp_path / "in", entity_puts=PUTS), output_dir
    )
    with dying_before_commit("entities"):
        expire_entities(spark, output_dir, now_ms=-123, lifetime_ms=0)
    assert collect_sorted(store.relations.read(), "entity_id", "related_id") == [
        ("t", "s")
    ]
    assert [
        table.count() for table in expire_entities(spark, output_dir, -123, 0).read()
    ] == [4, 4, 8, 1]
    assert [
        table.count() for table in expire_entities(spark, output_dir, 123, 0).read()
    ] == [0, 0, 0, 0]


@pytest.mark.parametrize("seed", [1, 2])
def test_resolving_chains_across_tasks_matches_brute_force(spark, seed):
    rng = random.Random(seed)

    def random_nearby_id(seq):
        return str(seq // 3 + rng.randint(-3, 5))

    starts = {seq: seq if rng.random() < 0.02 else None for seq in range(600)}
    puts = [
        put(
            seq,
            f"x/{random_nearby_id(seq)}",
            start_ms=start,
            related=[
                ("x", random_nearby_id(seq + 6)) for _ in range(rng.randint(0, 2))
            ],
        )
        for seq, start in starts.items()
    ]
    resolved = resolve_entities(
        make_df(spark, "entity_puts", puts), mentions_per_task=120
    )
    entities, _ = brute_force.entity_store(arrow_table("entity_puts", puts).to_pylist())
    expected = [
        (entity_id, entity.start, entity.seq, entity.is_stub)
        for (_, entity_id), entity in entities.items()
    ]
    assert collect_sorted(
        resolved, "entity_id", "start_ms", "created_seq", "is_stub"
    ) == sorted(expected)


def test_put_log_preserves_order_and_value_types_without_duplicates(spark, tmp_path):
    def post(post_id, *values):
        entities = [
            {
                "entitytype": "job",
                "entity": "a",
                "starttime": 1,
                "otherinfo": {"v": value},
            }
            for value in values
        ]
        return {
            "post_id": post_id,
            "received_ms": 0,
            "endpoint": "entities",
            "body": json.dumps({"entities": entities}),
        }

    output_dir = f"{tmp_path}/out"
    ingest_entities(
        spark,
        write_tables(tmp_path / "first", collector_posts=[post(1, 1.0, "1")]),
        output_dir,
    )
    ingest_entities(
        spark,
        write_tables(
            tmp_path / "both", collector_posts=[post(2, None), post(1, 1.0, "1")]
        ),
        output_dir,
    )
    put_log = load_table(spark, output_dir, "entity_puts")
    assert collect_sorted(put_log, "seq", "other_info.value_json") == [
        (1, ["1"]),
        (2, ['"1"']),
        (3, ["null"]),
    ]
    assert collect_sorted(
        build_entity_store(spark, output_dir, output_dir).attributes.read(),
        "value_json",
    ) == [("null",)]


SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text()


@given(
    st.recursive(
        SCALARS,
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=8,
    )
)
def test_canonical_json_round_trips_and_is_idempotent(value):
    text = canonical_json(value)
    assert json.loads(text) == value
    assert canonical_json(json.loads(text)) == text
