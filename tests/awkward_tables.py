"""Small random tables with many nulls, ties, duplicates, cycles and edge-case strings.

All data is synthetic, including the deliberately malformed JSON and log lines.
"""

import json
import random
from datetime import datetime, timedelta

from fleetgauge.queries import NOW_MS

HOUR, DAY = 3_600_000, 86_400_000
HOSTS = ["head-01.grid.example", "w1", "W1", "w2", "10.0.0.2", "wü"]
USERS = ["svc_etl", "svc_etl", "svc_report", "ops_admin", "SVC_ETL", "", None]
QUEUES = [
    "root",
    "root.prod",
    "root.prod2",
    "root.prod.etl.nightly",
    "root.lab.adhoc",
    "root..x",
    ".odd",
    "Root",
]
EDGE_CASE_DOUBLES = [None, float("nan"), float("inf"), float("-inf"), -3.5, 0.0]
APPLICATIONS = [f"application_17_{number:04d}" for number in range(1, 41)]


def _value_or_null(rng, value, null_rate=0.15):
    return None if rng.random() < null_rate else value


def _random_list(rng, factory, max_length):
    return [factory() for _ in range(rng.randint(0, max_length))]


def _sequence_and_shuffle(rng, rows, copies=0, key="seq"):
    """Assign non-contiguous sequence numbers, add `copies` exact duplicate rows, and shuffle."""
    rows = [{key: 3 * index + 1, **row} for index, row in enumerate(rows)]
    rows += rng.choices(rows, k=copies)
    return rng.sample(rows, len(rows))


def _container_id(application, attempt, number):
    return (
        f"{application.replace('application', 'container')}_{attempt:02d}_{number:06d}"
    )


def metric_records(rng):
    names = [
        "load_one",
        "cpu_user",
        "load",
        "bytes_in",
        "jvm.JvmMetrics.MemHeapUsedM",
        "jvm.a.GcCount",
        "z.\nü",
    ]
    names.append("sched.QueueStats.AppsRunning")
    boundary_times = [
        NOW_MS - days * DAY + offset
        for days in (1, 30, 365)
        for offset in (-HOUR, -1, 0)
    ]
    batches = []
    for _ in range(900):
        received = (
            rng.choice(boundary_times)
            if rng.random() < 0.1
            else NOW_MS - 2 * HOUR + rng.randint(-40, 40) * 5000
        )

        def make_point():
            time = rng.choice(
                [received - rng.randint(-2, 26) * 5000] * 20 + [received // 1000, -7]
            )
            return time, (
                rng.choice(EDGE_CASE_DOUBLES)
                if rng.random() < 0.2
                else rng.randint(-50, 400) / 4
            )

        key = {
            "metric_name": rng.choice(names),
            "hostname": _value_or_null(rng, rng.choice(HOSTS[:1] + HOSTS)),
            "app_id": rng.choice(["host", "host", "manager", None]),
            "instance_id": rng.choice([None, None, None, "1", ""]),
            "received_ms": received,
        }
        points = _value_or_null(rng, _random_list(rng, make_point, 12), 0.05)
        batches.append(
            {**key, "start_ms": received - rng.randint(0, 99), "points": points}
        )
    return _sequence_and_shuffle(rng, batches)


def _random_json_object(rng, fields):
    """Build a JSON object from pre-encoded values, randomly dropping, nulling and duplicating fields."""
    pairs = [
        (name, "null" if rng.random() < 0.05 else text)
        for name, text in fields
        if rng.random() > 0.05
    ]
    pairs = [(name, "null") for name, _ in pairs if rng.random() < 0.05] + rng.sample(
        pairs, len(pairs)
    )
    return "{" + ",\n".join(f"{json.dumps(name)}: {text}" for name, text in pairs) + "}"


def _json_array(encoded_items):
    return "[" + ", ".join(encoded_items) + "]"


def _metric_body(rng):
    values = [
        "1",
        "2.5",
        "-4e2",
        '"12.50"',
        '"-.5"',
        '""',
        '"NaN"',
        '"1d"',
        '" 1"',
        "null",
        "true",
        "[1]",
        "1e999",
    ]
    times = [str(NOW_MS - HOUR + step * 5000) for step in range(-6, 6)] + [
        "soon",
        "1.5",
        "-20",
        "9" * 20,
    ]

    def make_metric():
        samples = _random_json_object(
            rng,
            _random_list(
                rng, lambda: (rng.choice(times), rng.choice(values[:5] + values)), 8
            ),
        )
        fields = {
            "metricname": rng.choice(
                ['"load_one"'] * 20 + ['"cpu"'] * 20 + ['""', '""', "5"]
            ),
            "hostname": rng.choice(['"w1"', '"W1"', '""']),
            "appid": rng.choice(['"HOST"', '"host"']),
            "instanceid": rng.choice(['""', '""', '"1"']),
            "timestamp": "7",
            "starttime": rng.choice(["5"] * 60 + ['"5"', "5.5"]),
            "metrics": samples,
            "unit": '{"a": 1, "a": 2}',
        }
        return _random_json_object(rng, fields.items())

    return _random_json_object(
        rng, [("metrics", _json_array(_random_list(rng, make_metric, 4)))]
    )


def _entity_body(rng):
    values = [
        "1",
        "1.0",
        '"1"',
        "1e2",
        "2.50",
        "1e-7",
        "-0.0",
        "null",
        "true",
        '"a\\n\\u00e9\\/\\""',
        "[2, 1.0]",
    ]
    values += [
        '{"b": 1, "a": {"z": null}}',
        '{"a": 1, "a": 2}',
        '{"\\uff5a": 1, "\\ud83d\\ude00": 2}',
        "1" * 25,
    ]

    def make_map(factory):
        return _random_json_object(
            rng,
            _random_list(
                rng, lambda: (rng.choice(["user", "User", "n"]), factory()), 3
            ),
        )

    def make_event():
        info = make_map(lambda: rng.choice(values))
        return _random_json_object(
            rng,
            [
                ("timestamp", str(rng.randint(-2, 5))),
                ("eventtype", '"E"'),
                ("eventinfo", info),
            ],
        )

    def make_entity():
        fields = {
            "entitytype": rng.choice(['"JOB"', '"job"', '""']),
            "entity": rng.choice([f'"e{rng.randint(1, 9)}"'] * 50 + ["3"]),
            "starttime": rng.choice(["5"] * 50 + ["-1", "true"]),
            "events": _json_array(_random_list(rng, make_event, 3)),
            "relatedentities": make_map(
                lambda: _json_array(
                    _random_list(rng, lambda: f'"e{rng.randint(1, 3)}"', 3)
                )
            ),
            "primaryfilters": make_map(
                lambda: _json_array(_random_list(rng, lambda: rng.choice(values), 3))
            ),
            "otherinfo": rng.choice(
                [make_map(lambda: rng.choice(values))] * 50 + ["[]"]
            ),
        }
        return _random_json_object(rng, fields.items())

    return _random_json_object(
        rng, [("entities", _json_array(_random_list(rng, make_entity, 3)))]
    )


def collector_posts(rng):
    posts = []
    for _ in range(260):
        endpoint = rng.choice(["metrics", "entities"])
        body = _metric_body(rng) if endpoint == "metrics" else _entity_body(rng)
        edge_cases = [
            None,
            "",
            "null",
            "[]",
            f"[{body}]",
            body[:-1],
            body + "}",
            body + " x",
            f"{body},{body}",
        ]
        edge_cases += [
            body.replace('"', "'"),
            f'{{"{endpoint}": "none"}}',
            f'{{"{endpoint}": [7]}}',
            f" {body}\n",
        ]
        posts.append(
            {
                "received_ms": NOW_MS - 2 * HOUR + rng.randint(-8, 8) * 5000,
                "caller": rng.choice(USERS),
                "endpoint": rng.choice([endpoint] * 20 + ["Metrics"]),
                "body": rng.choice(edge_cases) if rng.random() < 0.25 else body,
            }
        )
    return _sequence_and_shuffle(rng, posts, key="post_id")


def source_records(rng):
    tags = [
        ("Context", "sched"),
        ("Hostname", "w1"),
        ("Queue", "root.lab.nightly"),
        ("Queue", "root.prod.a"),
    ]
    tags += [
        ("port", "7151"),
        ("port", "7141"),
        ("User", "é,=x"),
        ("User", None),
        ("ProcessName", "Agent"),
    ]
    tag_lists = [_random_list(rng, lambda: rng.choice(tags), 4) for _ in range(9)] + [
        []
    ]
    values = [
        3.0,
        -2.75,
        0.0005,
        1.5e7,
        9999999.5,
        2e23,
        2.82879384806159e17,
        -0.5,
        0.0,
        0.1 + 0.2,
    ]

    def make_metric():
        name = rng.choice(["GcCount", "GcAvgTime", "QueueDepth", "AvailableGB", "x"])
        value = rng.choice(EDGE_CASE_DOUBLES[1:4] if rng.random() < 0.02 else values)
        return (
            name,
            rng.choice(["counter", "gauge"]),
            rng.choice(["int", "long", "float", "double", "?"]),
            value,
        )

    senders = [
        {
            "hostname": rng.choice(HOSTS[:2]),
            "app_id": "agent",
            "context": context,
            "record_name": name,
            "tags": tags,
        }
        for context, name in [
            ("jvm", "JvmMetrics"),
            ("agent", "NodeStats"),
            ("sched", "QueueStats"),
            ("rpc", "rpc"),
        ]
        for tags in rng.sample(tag_lists, 4)
    ]
    records = [
        {
            **rng.choice(senders),
            "ts_ms": NOW_MS - HOUR + (step + rng.randint(-70, 5)) * 1000,
            "source": rng.choice(["Jvm", "Jvm", "RpcPort7151", "RpcPort71510"]),
            "metrics": _random_list(rng, make_metric, 3),
        }
        for step in range(500)
    ]
    return _sequence_and_shuffle(rng, records)


def metric_updates(rng):
    tags = [("pool", "a"), ("pool", "b"), ("disk", "d0"), ("disk-", "é")]
    updates = [
        {
            "ts_ms": NOW_MS
            - 2 * HOUR
            + rng.choice([-30, 0, 0, 900]) * 1000
            + rng.randint(0, 12) * 5000,
            "hostname": rng.choice(HOSTS[:2]),
            "record_name": rng.choice(["calls", "calls", "Calls"]),
            "tags": _random_list(rng, lambda: rng.choice(tags), 3),
            "metric": rng.choice(["a", "a", "a", "b", None]),
            "op": rng.choice(
                ["incr"] * 5 + ["sample"] * 5 + ["decr", "decr", "set", "remove", "SET"]
            ),
            "value": _value_or_null(rng, rng.randint(-9, 40), 0.05),
            "op_count": rng.choice([None, 0, 1, 1, 3, -1]),
        }
        for _ in range(900)
    ]
    return _sequence_and_shuffle(rng, updates, copies=80)


def entity_puts(rng):
    times = [
        -5,
        0,
        NOW_MS - 7 * DAY,
        NOW_MS - 7 * DAY + 1,
        NOW_MS - 2 * DAY,
        NOW_MS - HOUR,
        NOW_MS,
        1726876800000,
    ]
    pairs = [("user", '"svc_etl"'), ("status", '"SUCCEEDED"'), ("priority", "1")] * 3
    pairs += [("priority", '"1"'), ("status", "null"), ("user-", '"é|"')]

    def make_entity_key():
        return rng.choice(["JOB", "JOB", "JOB", "job"]), f"e{rng.randint(1, 90)}"

    def make_event():
        return (
            rng.choice(times),
            rng.choice(["PROGRESS", "FINISHED", "x"]),
            _value_or_null(rng, str(rng.randint(1, 9))),
        )

    def make_put(entity_key, related, has_time):
        return {
            "inserted_ms": NOW_MS - rng.randint(0, 6) * HOUR,
            "caller": rng.choice(USERS),
            "entity_type": entity_key[0],
            "entity_id": entity_key[1],
            "start_ms": (
                _value_or_null(rng, rng.choice(times), 0.5) if has_time else None
            ),
            "events": (
                [make_event(), *_random_list(rng, make_event, 3)]
                if has_time
                else rng.choice([None, []])
            ),
            "related": related,
            "primary_filters": _value_or_null(
                rng, _random_list(rng, lambda: rng.choice(pairs), 3)
            ),
            "other_info": _value_or_null(
                rng, _random_list(rng, lambda: rng.choice(pairs), 3)
            ),
        }

    puts = [
        make_put(
            make_entity_key(),
            _value_or_null(rng, _random_list(rng, make_entity_key, 2)),
            rng.random() < 0.2,
        )
        for _ in range(500)
    ]
    for entity_type, has_time in (("CHAIN", True), ("ADRIFT", False)):
        puts += [
            make_put(
                (entity_type, str(i)),
                [(entity_type, str((i + 1) % 70))],
                has_time and not i,
            )
            for i in range(70)
        ]
    large_put = make_put(("JOB", "busy"), [("JOB", "busy")], True)
    large_put["events"] = [
        (NOW_MS - DAY + step // 2, ["PROGRESS", "FINISHED"][step % 2], None)
        for step in range(131)
    ]
    return _sequence_and_shuffle(rng, [*puts, large_put])


def history_events(rng):
    times = [
        0,
        -5,
        NOW_MS + 9,
        NOW_MS - HOUR,
        NOW_MS - HOUR + 1,
        NOW_MS - 5 * HOUR,
        NOW_MS - DAY - 61_999,
    ]
    acls = [
        None,
        "*",
        " * ",
        " ",
        "svc_report",
        "a, svc_report",
        "a,svc_etl x, finance",
        " analysts",
        "* x",
    ]
    records = []

    def add_records(level, phase, record_id, application, **choices):
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            values = {
                name: _value_or_null(rng, rng.choice(options), 0.08)
                for name, options in choices.items()
            }
            parent_id = APPLICATIONS[0] if rng.random() < 0.1 else application
            records.append(
                {
                    "level": level,
                    "phase": phase,
                    "record_id": record_id,
                    "application_id": parent_id,
                    **values,
                }
            )

    for application in APPLICATIONS:
        outcome_fields = {
            "state": ["FINISHED", "finished", "KILLED", "odd"],
            "final_status": ["SUCCEEDED", "FAILED"],
            "diagnostics": ["", "two\nlines"],
        }
        app_fields = {
            "app_name": ["a"],
            "app_type": ["BATCH", "sql", "Sql", "sql ", "É"],
            "user_name": USERS[:1] * 4 + USERS,
            "queue": QUEUES + QUEUES[3:5] * 4,
            "tags": [[], ["daily"], ["x", "urgent"], ["Daily"]],
            "view_acl": acls,
        }
        add_records(
            "application",
            "start",
            application,
            application,
            **app_fields,
            submit_ms=times,
            start_ms=times,
        )
        add_records(
            "application",
            "finish",
            application,
            application,
            **outcome_fields,
            finish_ms=times,
        )
        add_records(
            rng.choice(["Application", "application"]),
            "pause",
            application + "x",
            application,
        )
        for attempt_no in range(1, rng.randint(1, 4)):
            attempt = (
                f"{application.replace('application', 'appattempt')}_{attempt_no:06d}"
            )
            attempt_fields = {
                "attempt_id": [attempt],
                "attempt_no": [attempt_no, attempt_no, 1],
            }
            master_ids = [_container_id(application, attempt_no, 1)]
            start_fields = {
                "host": HOSTS,
                "rpc_port": [1, 2],
                "master_container_id": master_ids,
            }
            add_records(
                "attempt",
                "start",
                attempt,
                application,
                **attempt_fields,
                **start_fields,
            )
            add_records(
                "attempt",
                "finish",
                attempt,
                application,
                **attempt_fields,
                **outcome_fields,
                tracking_url=["u", "v"],
            )
            for container in [
                _container_id(application, attempt_no, n)
                for n in range(1, rng.randint(1, 6))
            ]:
                resources = {
                    "memory_mb": [0, 1, 2, 3],
                    "vcores": [1, 2],
                    "priority": [0, 1],
                }
                nodes = ["w1:1", "w1:2", "w2:1", "gone:1", ""]
                add_records(
                    "container",
                    "start",
                    container,
                    application,
                    **attempt_fields,
                    **resources,
                    node_id=nodes,
                    start_ms=times,
                )
                finish_fields = {
                    "finish_ms": times,
                    "exit_status": [0, 0, 1, 137, 143, -100],
                    "state": ["COMPLETE"],
                }
                add_records(
                    "container",
                    "finish",
                    container,
                    application,
                    **attempt_fields,
                    **finish_fields,
                )
    return _sequence_and_shuffle(rng, rng.sample(records, len(records)))


def queue_events(rng):
    ops = [
        "submit_app",
        "submit_attempt",
        "run_attempt",
        "finish_attempt",
        "finish_app",
        "move_from",
        "move_to",
    ]
    ops += [
        "request",
        "cancel",
        "allocate",
        "allocate",
        "release",
        "reserve",
        "unreserve",
        "configure",
        "Allocate",
    ]
    events = [
        {
            "ts_ms": NOW_MS - rng.randint(0, 6) * HOUR + rng.choice([-1, 0, 60_000]),
            "queue": rng.choice([*QUEUES, "root.lab"]),
            "user_name": rng.choice(USERS + [f"u{rng.randint(1, 40)}"] * 5),
            "application_id": _value_or_null(
                rng, rng.choice([*APPLICATIONS, "APPLICATION_17_0001"])
            ),
            "op": rng.choice(ops),
            "was_pending": rng.choice([True, False, None]),
            "final_state": rng.choice(["KILLED", "FAILED", "failed", "FINISHED", None]),
            "containers": rng.choice([None, -1, 0, 1, 1, 20]),
            "memory_mb": rng.choice([None, -5, 1024, 1024, 1025, 9000]),
            "vcores": rng.choice([None, 0, 1, 3, 9]),
            "capacity_pct": rng.choice([None, 0.0, 12.5, 50.0, 100.0, 100.0]),
        }
        for _ in range(700)
    ]
    return _sequence_and_shuffle(rng, events, copies=60)


def cluster_nodes(rng):
    nodes = [
        ("w1:1", "w1", "10.0.0.1", None, "RUNNING"),
        ("w1:2", "w1", None, "/r1", "lost"),
        ("w2:1", "w2", "10.0.0.2", "/r2", "RUNNING"),
        ("w3:1", "w3", "10.0.0.2", "/r3", "DECOMMISSIONED"),
        ("wü:1", "wü", "wü", "/r2", "UNHEALTHY"),
        ("w5:1", "w5", "10.0.0.5", "/r1", "NEW"),
        ("w6:1", "w6", "10.0.0.6", "/r1", "REBOOTED"),
    ]
    return [
        dict(zip(("node_id", "hostname", "ip", "rack", "state"), node))
        | {"http_address": _value_or_null(rng, "h:80"), "memory_mb": 4096, "vcores": 4}
        for node in nodes
    ]


def heartbeats(rng):
    events = []
    for member in range(25):
        time = NOW_MS - 3 * HOUR
        for _ in range(rng.randint(1, 40)):
            time += rng.choice([0, 60_000, 60_000, 60_000, 300_000, 300_001])
            op = rng.choice(
                ["ping"] * 6 + ["register", "register", "unregister", "PING"]
            )
            events.append({"ts_ms": time, "member_id": f"m{member}", "op": op})
    end_ms = max(event["ts_ms"] for event in events) + 1
    events += [
        {"ts_ms": end_ms - gap, "member_id": f"edge{gap}", "op": "register"}
        for gap in (300_000, 300_001)
    ]
    return _sequence_and_shuffle(
        rng,
        rng.sample(events, len(events))
        + [{"ts_ms": end_ms, "member_id": "x", "op": "?"}],
        copies=50,
    )


def host_samples(rng):
    def make_disk():
        total = rng.choice([0, 100, 200, 2**40])
        return (
            rng.choice(["/", "/a", "/b"]),
            total,
            total // rng.choice([2, 2, 4]),
            total // 8,
        )

    samples = []
    for _ in range(300):
        step = rng.choice([rng.randint(0, 40), rng.randint(300, 320)])
        counters = {
            name: (
                rng.choice(EDGE_CASE_DOUBLES)
                if rng.random() < 0.03
                else step // 2 * weight
            )
            for name, weight in [
                ("cpu_user", 0.1),
                ("cpu_system", 0.7),
                ("cpu_nice", 0.0),
                ("cpu_wio", 0.2),
            ]
        }
        samples.append(
            {
                "ts_ms": NOW_MS - 2 * HOUR + step * 15_000,
                "hostname": rng.choice(HOSTS[:3]),
                "app_instance": rng.choice(["HOST_", "host", "Host_1_x", "_2", ""]),
                "cpu_idle": step // rng.choice([1, 2]) * 15.0,
                **counters,
                "mem_total": rng.choice([None, 0, 1000, 1000, 2**40]),
                **{
                    name: _value_or_null(rng, rng.choice([0, 199, 200]))
                    for name in ("mem_free", "mem_buffered", "mem_cached")
                },
                "load_one": rng.choice(
                    [None, "", "n/a", "1,25", "NaN", "0.5", "2", "1d"]
                ),
                "disks": _value_or_null(rng, _random_list(rng, make_disk, 3)),
                "nics": _value_or_null(
                    rng,
                    _random_list(
                        rng, lambda: (rng.choice("ab"), step // 3, rng.randint(0, 3)), 3
                    ),
                ),
            }
        )
    return _sequence_and_shuffle(rng, samples, copies=30)


def process_samples(rng):
    containers = [_container_id(application, 1, 1) for application in APPLICATIONS]
    states = [
        "NEW",
        "RUNNABLE",
        "BLOCKED",
        "WAITING",
        "TIMED_WAITING",
        "TERMINATED",
        "new",
        None,
    ]

    def make_memory_mapping():
        return rng.choice(["rw-p", "r--s", " R-XS ", "r-xp"]), *[
            rng.randint(0, 9) for _ in range(4)
        ]

    def make_process(host, snapshot, pid, ppid, container):
        return {
            "hostname": host,
            "snapshot": snapshot,
            "pid": pid,
            "ppid": ppid,
            "ts_ms": NOW_MS + snapshot // 2 * 4000,
            "command": rng.choice(["java", "sh"]),
            "status": rng.choice(["running", "sleeping"]),
            "container_id": container,
            "vmem": rng.randint(0, 2) * 2**20,
            "rss": rng.randint(0, 2) * 2**19,
            "cpu_ms": rng.randint(0, 50),
            "read_bytes": _value_or_null(rng, rng.randint(0, 5)),
            "write_bytes": _value_or_null(rng, rng.randint(0, 5)),
            "mappings": _value_or_null(
                rng, _random_list(rng, make_memory_mapping, 3), 0.5
            ),
            "thread_states": _value_or_null(
                rng, _random_list(rng, lambda: rng.choice(states), 5), 0.6
            ),
            "collectors": _value_or_null(
                rng, _random_list(rng, lambda: ("young", rng.randint(0, 9), 5), 2), 0.6
            ),
        }

    rows = []
    for host in HOSTS:
        host_containers = rng.sample(containers, 4)
        for snapshot in (-1, 0, 1, 3, 4095, 4096, 20_000):
            for pid in rng.sample(range(1, 13), 10):
                rows.append(
                    make_process(
                        host,
                        snapshot,
                        pid,
                        rng.randint(0, 12),
                        _value_or_null(rng, rng.choice(host_containers), 0.7),
                    )
                )
    rows += [
        make_process("deep", 1, pid, (pid - 1) % 130, None if pid else containers[0])
        for pid in range(130)
    ]
    return rows + rng.choices(rows, k=40)


def _log_content(rng, log_type):
    def make_header():
        time = datetime(2024, 2, 29, 23) + timedelta(minutes=rng.randint(0, 3) * 30)
        timestamps = [f"{time:%Y-%m-%d %H:%M:%S},007"] * 12 + [
            "2023-02-29 01:00:00,000",
            "2024-01-01 24:00:00,000",
        ]
        level = rng.choice(["INFO", "WARN", "ERROR", "ERROR", "FATAL", "DEBUG", "info"])
        return f"{rng.choice(timestamps)} {level} {rng.choice(['a.B', 'a.B', 'a:b', 'a b'])}: "

    def make_text_line():
        message = rng.choice(["", " padded ", "saw: ERROR", "é\u2028x\x85"])
        return rng.choice([make_header() + message] * 3 + ["\tat a.B(line 1)", " "])

    def make_json_line():
        fields = {
            "time": rng.choice(
                [str(NOW_MS - rng.randint(0, 3) * HOUR)] * 9 + ['"5"', "5.5", "-5"]
            ),
            "level": rng.choice(['"INFO"', '"ERROR"', '"warn"', "3"]),
            "name": '"a.B"',
            "message": '"two\\nlines"',
            "thread": '"main"',
            "exceptionclass": '"E"',
            "stack": rng.choice(["[]", '["a", "b"]', '"a"']),
        }
        line = _random_json_object(rng, fields.items()).replace("\n", " ")
        return rng.choice([line] * 9 + [line[:-1], line + "x", f"[{line}]"])

    def make_audit_line():
        pairs = [
            "USER=é",
            "OPERATION=a=b",
            "TARGET=",
            rng.choice(["RESULT=SUCCESS", "RESULT=FAILURE"]),
        ]
        pairs += rng.sample(
            [
                "IP=1",
                "USER= x",
                "user=y",
                "XUSER=z",
                "junk",
                "APPID=a",
                "RESULT=ok",
                "APPID",
            ],
            2,
        )
        pairs += rng.sample(
            ["DESCRIPTION=d", "PERMISSIONS=p", "APPATTEMPTID=t", "CONTAINERID=c"], 2
        )
        return make_header() + "\t".join(
            rng.sample(pairs, len(pairs) - rng.choice([0, 0, 1]))
        )

    def make_summary_line():
        values = ["N/A", "", r"a\,user\=b", "x\\\\", r"\\n\n\r\t", "a=b", " é "]
        keys = [
            "appId",
            "name",
            "user",
            "queue",
            "state",
            "trackingUrl",
            "appMasterHost",
            r"final\Status",
            "x",
            "name",
        ]
        pairs = [f"{key}={rng.choice(values)}" for key in keys] + [
            "startTime=-5",
            "loose",
        ]
        pairs.append(f"finishTime={rng.choice(['7', '7', '7', 'N/A', '7.0'])}")
        return make_header() + ",".join(
            rng.sample(pairs, len(pairs) - rng.choice([0, 0, 1]))
        )

    make_line = {
        "daemon_json": make_json_line,
        "audit": make_audit_line,
        "summary": make_summary_line,
    }.get(log_type, make_text_line)
    lines = _random_list(
        rng, lambda: make_line() + rng.choice(["\n", "\n", "\r\n", "\r", "\n\n"]), 10
    )
    content = "".join(lines).encode() + rng.choice(
        [b"", make_line().encode(), b"\t\t", b"y" * 4200]
    )
    return content.replace("é".encode(), b"\xff\xe2\x82", rng.randint(0, 1))


def log_files(rng):
    cutoff = NOW_MS - 7 * DAY
    listing = {}

    def add_entry(path, is_dir, **extra_fields):
        modified_ms = rng.choice([cutoff - 1] * 4 + [cutoff])
        row = {
            "path": path,
            "is_dir": is_dir,
            "length": rng.randint(0, 9),
            "modified_ms": modified_ms,
        }
        listing[path] = {**row, "owner": rng.choice(USERS[:4]), **extra_fields}

    def add_log(path, log_type, **extra_fields):
        content = _value_or_null(rng, _log_content(rng, log_type), 0.08)
        node = _value_or_null(rng, rng.choice(["w1:1", "w1_1", "w2:1"]), 0.08)
        add_entry(
            path,
            False,
            log_type=_value_or_null(rng, log_type, 0.05),
            content=content,
            node_id=node,
            **extra_fields,
        )

    for directory in [
        "/",
        "/nodes",
        "/nodes/w",
        "/nodes/w1",
        "/nodes/w1/daemon",
        "/archive",
        "/archive/svc_etl",
    ]:
        add_entry(directory, True)
    daemon_logs = {
        "agent.log": "daemon",
        "agent.json": "daemon_json",
        "audit.log": "audit",
        "summary.log": "summary",
    }
    for host in ["w1", "w2", "w 3%41+é", "w1/below"]:
        for name, log_type in daemon_logs.items():
            for rotation in range(3):
                add_log(f"/nodes/{host}/daemon/{name}.{rotation}", log_type)
    for special_path in [
        "/nodes/w1/_work/out",
        "/nodes/w1/.out",
        "/nodes/w1/_k=v/out",
        "/nodes/w1/k=v/out",
    ]:
        add_log(special_path, "stdout")
    for application in APPLICATIONS:
        for number in (1, 2, 3):
            container = _container_id(application, 1, number)
            id_variants = [
                container.replace("_0", "_"),
                container.title(),
                container + ".tmp",
                container + "1" * 13,
            ]
            container = rng.choice([container] * 12 + id_variants)
            for log_type in rng.sample(["syslog", "stdout", "stderr"], 2):
                add_log(
                    f"/nodes/w1/userlogs/{application}/{container}/{log_type}",
                    log_type,
                    container_id=container,
                )
        directory = f"/archive/{rng.choice(USERS[:5])}/{rng.choice(['logs'] * 9 + ['Logs'])}/{application}"
        for suffix, is_dir in rng.sample(
            [("", True), ("/n1", False), ("/sub", True), ("/sub/deep", False)], 3
        ):
            add_entry(directory + suffix, is_dir)
    add_entry("/archive/svc_etl/logs/empty", True)
    add_entry("/archive/svc_etl/logs/file", False)
    add_log("/short", "stdout", container_id="c_001")
    return list(listing.values())


BUILDERS = {
    builder.__name__: builder
    for builder in (
        metric_records,
        collector_posts,
        source_records,
        metric_updates,
        entity_puts,
        history_events,
        queue_events,
        cluster_nodes,
        heartbeats,
        host_samples,
        process_samples,
        log_files,
    )
}


def build(seed):
    return {name: builder(random.Random(seed)) for name, builder in BUILDERS.items()}
