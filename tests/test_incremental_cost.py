"""Tests that small micro-batches and lookups read and write few rows, regardless of table size."""

import hashlib
import json
from contextlib import contextmanager
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY_MS
from fleetgauge.jobs.entity_store import EntityStore
from fleetgauge.jobs.metric_store import MetricStore
from fleetgauge.operators.entity_reads import EntitySearch
from fleetgauge.session import session_settings
from fleetgauge.sources.key_access import locate_keys, read_key_locations
from fleetgauge.sources.sorted_datasets import SortedDataset
from fleetgauge.streaming.batching import stream_batches
from fleetgauge.streaming.entities import stream_entities
from fleetgauge.streaming.latency import stream_call_statistics
from fleetgauge.streaming.liveness import stream_expiries
from fleetgauge.streaming.metrics import stream_points
from fleetgauge.streaming.records import stream_latest_values
from tests.support import write_inbox_file, make_df, collect_sorted
from tests.test_entities import put
from tests.test_keyed import read_rows_in_file_order
from tests.test_streams import make_call, record

STORED_ROW_COUNT = 20_000


@pytest.fixture(autouse=True)
def small_pages(spark):
    """Use small Parquet pages so that page skipping works on these small tables as it does on large ones."""
    with session_settings(spark, {"parquet.page.row.count.limit": "100"}):
        yield


def rows_scanned(spark, after_stage_id=-1, measure="inputRecords"):
    """Return the latest stage ID and the sum of a metric (input rows by default) over stages after `after_stage_id`."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark._sc._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    newest_first, total = stages.iterator(), 0
    while (
        after_stage_id >= 0
        and newest_first.hasNext()
        and (stage := newest_first.next()).stageId() > after_stage_id
    ):
        total += getattr(stage, measure)()
    return stages.head().stageId(), total


@contextmanager
def measured(spark, folder):
    cost, existing_files, (stage_id, _) = (
        SimpleNamespace(),
        set(folder.rglob("*.parquet")),
        rows_scanned(spark),
    )
    yield cost
    cost.read, cost.shuffled = (
        rows_scanned(spark, stage_id)[1],
        rows_scanned(spark, stage_id, "shuffleWriteRecords")[1],
    )
    cost.written = sum(
        pq.read_metadata(file).num_rows
        for file in set(folder.rglob("*.parquet")) - existing_files
    )


def state_changes(spark, checkpoint, start_batch_id):
    """Read the state store change feed, starting at the given micro-batch."""
    reader = spark.read.format("statestore").options(
        readChangeFeed=True, changeStartBatchId=start_batch_id
    )
    return reader.load(str(checkpoint))


def measure_single_record_cost(spark, tmp_path, run_stream):
    records = [
        record(n, 0, 1) | {"hostname": f"h{n:05d}"} for n in range(STORED_ROW_COUNT)
    ]
    run_stream(
        spark,
        write_inbox_file(tmp_path / "inbox", "source_records", records),
        f"{tmp_path}/out",
    )
    inbox = write_inbox_file(
        tmp_path / "inbox",
        "source_records",
        [record(STORED_ROW_COUNT, 1, 2) | {"hostname": "h00777"}],
    )
    with measured(spark, tmp_path / "out") as cost:
        run_stream(spark, inbox, f"{tmp_path}/out")
    return cost


def test_single_record_updates_latest_values_incrementally(spark, tmp_path):
    cost = measure_single_record_cost(spark, tmp_path, stream_latest_values)
    assert cost.written == 1 and 0 < cost.read < STORED_ROW_COUNT / 10


def test_single_record_updates_only_its_own_buffer(spark, tmp_path):
    cost = measure_single_record_cost(spark, tmp_path, stream_batches)
    assert cost.written == 0 and 0 < cost.read < STORED_ROW_COUNT / 10
    changes = state_changes(spark, tmp_path / "out/checkpoints/batches", 1)
    assert collect_sorted(changes, "key.hostname", "value.groupState.times") == [
        ("h00777", [0, 1])
    ]


def test_single_call_updates_statistics_incrementally(spark, tmp_path):
    calls = [make_call(n, n * 7919 % 3_600_000) for n in range(STORED_ROW_COUNT)]
    stream_call_statistics(
        spark,
        write_inbox_file(tmp_path / "inbox", "metric_updates", calls),
        f"{tmp_path}/out",
    )
    inbox = write_inbox_file(
        tmp_path / "inbox", "metric_updates", [make_call(STORED_ROW_COUNT, 1_000_000)]
    )
    with measured(spark, tmp_path / "out") as cost:
        stream_call_statistics(spark, inbox, f"{tmp_path}/out")
    assert cost.written == 2 and 0 < cost.read < STORED_ROW_COUNT / 10


def test_single_heartbeat_changes_state_only_for_sender_and_expired_members(
    spark, tmp_path
):
    def make_heartbeat(seq, ts_ms, number, op):
        return {"seq": seq, "ts_ms": ts_ms, "member_id": f"m{number:05d}", "op": op}

    registrations = [
        make_heartbeat(n, 0 if n == 0 else 1000, n, "register")
        for n in range(STORED_ROW_COUNT)
    ]
    stream_expiries(
        spark,
        write_inbox_file(tmp_path / "inbox", "heartbeats", registrations),
        f"{tmp_path}/out",
    )
    inbox = write_inbox_file(
        tmp_path / "inbox",
        "heartbeats",
        [make_heartbeat(STORED_ROW_COUNT, 300_001, 777, "ping")],
    )
    with measured(spark, tmp_path / "out") as cost:
        assert collect_sorted(
            stream_expiries(spark, inbox, f"{tmp_path}/out").read(), "member_id"
        ) == [("m00000",)]
    assert cost.written == 1 and 0 < cost.read < STORED_ROW_COUNT / 10
    changes = state_changes(spark, tmp_path / "out/checkpoints/expiries", 1)
    assert collect_sorted(changes, "key.member_id", "change_type") == [
        ("m00000", "delete"),
        ("m00777", "update"),
    ]


def test_single_new_point_is_written_incrementally(spark, tmp_path):
    points = MetricStore(spark, f"{tmp_path}/out").points
    hour_df = spark.range(STORED_ROW_COUNT, numPartitions=1).select(
        (F.col("id") * 7919 % 3_600_000).alias("ts_ms")
    )
    points.append(
        points.read().unionByName(
            hour_df.withColumn("metric_name", F.lit("m")), allowMissingColumns=True
        )
    )
    body = json.dumps(
        {"metrics": [{"metricname": "m", "metrics": {"7919": 1, "7920": 1}}]}
    )
    post = {"post_id": 1, "received_ms": 0, "endpoint": "metrics", "body": body}
    with measured(spark, tmp_path / "out") as cost:
        stream_points(
            spark,
            write_inbox_file(tmp_path / "inbox", "collector_posts", [post]),
            f"{tmp_path}/out",
        )
    assert cost.written == 1 and 0 < cost.read < STORED_ROW_COUNT / 10


def test_single_entity_put_and_lookup_touch_few_rows(spark, tmp_path):
    def make_status_put(seq, number, value):
        return put(seq, f"job/{number:05d}", start_ms=1, other_info=[("status", value)])

    store = EntityStore(spark, f"{tmp_path}/out")
    store.rebuild(
        make_df(
            spark,
            "entity_puts",
            [make_status_put(n, n, "1") for n in range(STORED_ROW_COUNT)],
        )
    )
    inbox = write_inbox_file(
        tmp_path / "inbox", "entity_puts", [make_status_put(STORED_ROW_COUNT, 777, "2")]
    )
    with measured(spark, tmp_path / "out") as cost:
        stream_entities(spark, inbox, f"{tmp_path}/out")
        assert collect_sorted(store.get("job", "00777"), "other_info.value_json") == [
            (["2"],)
        ]
    # Three rows are written: the attribute, its index posting, and a tombstone for the old value's posting.
    assert cost.written == 3 and 0 < cost.read < STORED_ROW_COUNT / 10


def test_merge_shuffles_only_smaller_dataset(spark, tmp_path):
    def make_keys_df(count):
        return spark.range(count).selectExpr(
            "nullif(string(id * 7919 % 5000), '0') AS name", "id % 2 AS part"
        )

    large = SortedDataset.write(
        make_keys_df(STORED_ROW_COUNT), ["name", "part"], f"{tmp_path}/large"
    )
    small = SortedDataset.write(
        make_keys_df(1000), ["name", "part"], f"{tmp_path}/small"
    )
    with measured(spark, tmp_path) as cost:
        SortedDataset.open(spark, large.folder).merge(
            small.scan(), f"{tmp_path}/merged"
        )
    assert 1000 <= cost.shuffled < 1500
    assert read_rows_in_file_order(tmp_path / "merged") == collect_sorted(
        make_keys_df(STORED_ROW_COUNT).union(make_keys_df(1000))
    )


N_JOBS, N_DAYS = 100_000, 20


def job_id(number):
    return hashlib.md5(str(number).encode()).hexdigest()


@pytest.fixture(scope="module")
def job_folder(spark, tmp_path_factory):
    """Build a large job store whose IDs are uncorrelated with the day partition. Five jobs belong to a rare user."""
    folder = tmp_path_factory.mktemp("jobs")
    jobs = spark.range(N_JOBS).selectExpr(
        "id AS seq",
        "id AS inserted_ms",
        "'job' AS entity_type",
        "md5(string(id)) AS entity_id",
        f"id * {N_DAYS * DAY_MS // N_JOBS} AS start_ms",
        "array(named_struct('ts_ms', id, 'event_type', 'E', 'info_json', '{}')) AS events",
        "array(named_struct('name', 'user', 'value_json', if(id % 20000 = 7, '1', '2'))) AS primary_filters",
        "array(named_struct('name', 'status', 'value_json', '1')) AS other_info",
    )
    with session_settings(spark, {"parquet.page.row.count.limit": "8"}):
        EntityStore(spark, str(folder), n_buckets=4).rebuild(
            make_df(spark, "entity_puts", []).unionByName(jobs, True)
        )
    return folder


@pytest.mark.parametrize("secondary", [{}, {"status": 1}])
def test_search_for_rare_value_reads_few_postings(spark, job_folder, secondary):
    with measured(spark, job_folder) as cost:
        page = EntityStore(spark, str(job_folder)).search(
            EntitySearch("job", primary=("user", 1), secondary=secondary)
        )
        assert collect_sorted(page, "position", "entity_id") == list(
            enumerate(map(job_id, range(80_007, 0, -20_000)), 1)
        )
    assert 0 < cost.read < N_JOBS / (20 if secondary else 200)


def test_search_for_common_value_reads_only_partitions_needed_for_page(
    spark, job_folder
):
    search = EntitySearch("job", primary=("user", 2), from_id=job_id(50_001), limit=3)
    page = EntityStore(spark, str(job_folder)).search(search)
    assert collect_sorted(page, "position", "entity_id") == list(
        enumerate(map(job_id, (50_001, 50_000, 49_999)), 1)
    )
    assert {path.split("/")[-2] for path in page.inputFiles()} == {
        "day=1970-01-10",
        "day=1970-01-11",
    }


def test_bulk_merge_and_lookup_read_small_fraction_of_rows_and_files(spark, job_folder):
    store = EntityStore(spark, str(job_folder))
    ids = [job_id(number) for number in range(95_000, 100_000, 5)]
    puts = make_df(
        spark,
        "entity_puts",
        [
            put(N_JOBS, f"job/{entity_id}", events=[(-1, "late", None)])
            for entity_id in ids
        ],
    )
    with session_settings(spark, {"parquet.page.row.count.limit": "8"}):
        with measured(spark, job_folder) as merge_cost:
            store.merge(puts)
        with measured(spark, job_folder) as lookup_cost:
            timelines = store.timelines("job", ids)
            assert (
                timelines.where("position = 2 AND event_type = 'late'").count() == 1000
            )
    # Both read counts include the 1,000 input rows themselves, once for each time they were staged.
    assert (
        merge_cost.written == 1000
        and 0 < merge_cost.read < N_JOBS / 4
        and 0 < lookup_cost.read < N_JOBS / 4
    )
    scanned_files = [path for path in timelines.inputFiles() if "entity_events" in path]
    assert 0 < len(scanned_files) <= len(store.events.read().inputFiles()) / 5


def test_bloom_filters_skip_new_ids_and_single_id_reads_one_bucket(spark, job_folder):
    entities = EntityStore(spark, str(job_folder)).entities
    new_keys = spark.range(-1000, 0).selectExpr(
        "'job' AS entity_type", "md5(string(id)) AS entity_id"
    )
    with session_settings(spark, {"parquet.page.row.count.limit": "8"}):
        matches = read_key_locations(entities, locate_keys(entities, new_keys))
    with measured(spark, job_folder) as cost:
        assert matches.count() == 0
    # Every file has a candidate page for each of these IDs, so most rows would be read without the Bloom filters.
    assert cost.read < N_JOBS / 10
    assert (
        len(
            {
                path.split("/")[-2]
                for path in read_key_locations(
                    entities, locate_keys(entities, new_keys.limit(1))
                ).inputFiles()
            }
        )
        == 1
    )
