"""Row-by-row reference implementations of the reports that SQL cannot express. Each takes a table reader function."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from decimal import Decimal
from statistics import fmean
from types import SimpleNamespace

from fleetgauge.queries import NOW_MS
from fleetgauge.schemas import SERIES_KEYS

HOUR = 3_600_000
ANY = object()
METRIC_SHAPE = {
    "metrics": [
        dict.fromkeys(["metricname", "hostname", "appid", "instanceid"], str)
        | {"timestamp": int, "starttime": int, "metrics": {ANY: ANY}}
    ]
}
ENTITY_SHAPE = {
    "entities": [
        {
            "entitytype": str,
            "entity": str,
            "starttime": int,
            "events": [{"timestamp": int, "eventtype": str, "eventinfo": {ANY: ANY}}],
            "relatedentities": {ANY: [str]},
            "primaryfilters": {ANY: [ANY]},
            "otherinfo": {ANY: ANY},
        }
    ]
}


def _sort_by(rows, *columns):
    return sorted(rows, key=lambda row: [row[name] for name in columns])


def _matches_shape(value, schema):
    if value is None or schema is ANY:
        return True
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            _matches_shape(item, schema[0]) for item in value
        )
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            _matches_shape(v, schema.get(k, schema.get(ANY, ANY)))
            for k, v in value.items()
        )
    return type(value) is schema


def _parse_posts(read, endpoint, schema):
    """Yield (post, elements) for each post to the endpoint; elements is None if the body is malformed."""
    for post in _sort_by(read("collector_posts"), "post_id"):
        if post["endpoint"] == endpoint:
            try:
                body = json.loads(post["body"] or "")
            except ValueError:
                body = None
            yield post, (
                (body.get(endpoint) or [])
                if body is not None and _matches_shape(body, schema)
                else None
            )


def _parse_sample_value(value):
    if type(value) in (int, float) or (
        isinstance(value, str) and re.fullmatch(r"-?\d*\.?\d+", value)
    ):
        return float(value) if math.isfinite(float(value)) else None
    return None


def _parse_metric_batches(read):
    for post, elements in _parse_posts(read, "metrics", METRIC_SHAPE):
        for element in elements or []:
            if element.get("metricname"):
                app = element.get("appid")
                series = (
                    element["metricname"],
                    element.get("hostname"),
                    app and app.lower(),
                )
                samples = {
                    int(time): _parse_sample_value(value)
                    for time, value in (element.get("metrics") or {}).items()
                    if re.fullmatch(r"-?\d{1,18}", time)
                    and _parse_sample_value(value) is not None
                }
                instance = element.get("instanceid") or None
                yield (*series, instance), post["received_ms"], element.get(
                    "starttime"
                ) or 0, samples


def metric_ingest(read):
    store = {}
    for row in _sort_by(read("metric_records"), "seq"):
        values = [
            p["value"]
            for p in row["points"] or []
            if p["value"] is not None and math.isfinite(p["value"])
        ]
        store[*[row[name] for name in SERIES_KEYS], row["received_ms"]] = (
            row["start_ms"],
            values,
        )
    for series, received, start, samples in _parse_metric_batches(read):
        store[*series, received] = start, list(samples.values())
    return [
        (*key, start, len(values), sum(values) if values else None)
        for key, (start, values) in store.items()
    ]


def metric_point_stream(read):
    points = {}
    for series, received, _, samples in _parse_metric_batches(read):
        for time, value in samples.items():
            points.setdefault((*series, time), (value, received))
    return [(*key, *first_seen) for key, first_seen in points.items()]


def collector_end_to_end(read):
    batches = {
        (received, series): samples
        for series, received, _, samples in _parse_metric_batches(read)
    }
    merged = defaultdict(dict)
    slices = defaultdict(dict)
    hourly_values = defaultdict(list)
    for received, series in sorted(batches, key=lambda key: key[0]):
        merged[series].update(batches[received, series])
    for (name, host, app, instance), samples in merged.items():
        for time, value in sorted(samples.items()):
            host_values = slices[name, app, instance, time - time % 15_000]
            host_values[host] = (host_values.get(host, value) + value) / 2
    for (*key, start), host_values in slices.items():
        hourly_values[*key, start // HOUR].append(fmean(host_values.values()))
    return [
        (
            *key,
            start,
            len(host_values),
            fmean(host_values.values()),
            fmean(hourly_values[*key, start // HOUR]),
        )
        for (*key, start), host_values in slices.items()
    ]


def _format_metric_value(metric):
    value = metric["value"]
    if not math.isfinite(value):
        return json.dumps(value)
    if metric["value_type"] in ("int", "long"):
        return str(int(value))
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():e}".split("e")
    return f"{mantissa}{'' if '.' in mantissa else '.0'}E{int(exponent)}"


def record_line_export(read):
    for record in read("source_records"):
        pairs = [
            f"{tag['name']}={'null' if tag['value'] is None else tag['value']}"
            for tag in record["tags"]
        ]
        pairs += [
            f"{metric['name']}={_format_metric_value(metric)}"
            for metric in record["metrics"]
        ]
        header = f"{record['ts_ms']} {record['context']}.{record['record_name']}"
        yield record["seq"], f"{header}: {', '.join(pairs)}" if pairs else header


def record_batching_stream(read):
    batches_by_series = defaultdict(lambda: [{}])
    for record in _sort_by(read("source_records"), "seq"):
        tags = [
            tag for tag in record["tags"] if tag["name"] not in ("Context", "Hostname")
        ]
        prefix = [record["context"], record["record_name"]]
        prefix += [
            f"{tag['name']}={tag['value']}" for tag in tags if tag["value"] is not None
        ]
        for metric in record["metrics"]:
            batches = batches_by_series[
                ".".join([*prefix, metric["name"]]),
                record["hostname"],
                record["app_id"],
            ]
            batches[-1][record["ts_ms"]] = metric["value"]
            if record["ts_ms"] - min(batches[-1]) >= 59_000:
                batches.append({})
    for series, batches in batches_by_series.items():
        for batch_no, batch in enumerate(batches, 1):
            if batch:
                total = sum(batch[time] for time in sorted(batch))
                yield *series, batch_no, min(batch), max(batch), len(
                    batch
                ), total, batch_no < len(batches)


record_batching_history = record_batching_stream


def heartbeat_expiry_stream(read):
    live_members = {}
    for heartbeat in _sort_by(
        {row["seq"]: row for row in read("heartbeats")}.values(), "ts_ms", "seq"
    ):
        for member, (last_seen_ms, ping_count) in list(live_members.items()):
            if heartbeat["ts_ms"] > last_seen_ms + 300_000:
                yield member, last_seen_ms, last_seen_ms + 300_000, ping_count
                del live_members[member]
        member = heartbeat["member_id"]
        if heartbeat["op"] == "register":
            live_members[member] = heartbeat["ts_ms"], 0
        elif heartbeat["op"] == "ping" and member in live_members:
            live_members[member] = heartbeat["ts_ms"], live_members[member][1] + 1
        elif heartbeat["op"] == "unregister":
            live_members.pop(member, None)


heartbeat_expiry_history = heartbeat_expiry_stream


def _has_entity_key(entity):
    return entity.get("entitytype") is not None and entity.get("entity") is not None


def entity_ingest(read):
    for post, entities in _parse_posts(read, "entities", ENTITY_SHAPE):
        metadata = post["received_ms"], post["caller"]
        if entities is None:
            yield post["post_id"], 0, "bad_body", *metadata, *[None] * 8
        for position, entity in enumerate(entities or [], 1):
            if not _has_entity_key(entity):
                yield post["post_id"], position, "no_id", *metadata, *[None] * 8
                continue
            events = entity.get("events") or []
            first_event_ms = min(
                (
                    event["timestamp"]
                    for event in events
                    if event.get("timestamp") is not None
                ),
                default=None,
            )
            n_related = sum(
                len(set(ids or []))
                for ids in (entity.get("relatedentities") or {}).values()
            )
            key_counts = [
                len(entity.get(field) or {})
                for field in ("primaryfilters", "otherinfo")
            ]
            entity_fields = (
                entity["entitytype"],
                entity["entity"],
                entity.get("starttime"),
            )
            yield post["post_id"], position, "ok", *metadata, *entity_fields, len(
                events
            ), first_event_ms, n_related, *key_counts


def _canonical_json(value):
    text = json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))

    def normalize_number(match):
        if match[0].startswith('"') or match[0].lstrip("-").isdigit():
            return match[0]
        return f"{Decimal(match[0]).normalize() + 0:f}"

    return re.sub(r'"(?:[^"\\]|\\.)*"|-?\d[-+.e\d]*', normalize_number, text)


def entity_attribute_index(read):
    primary_filters, other_info = set(), {}
    for _, entities in _parse_posts(read, "entities", ENTITY_SHAPE):
        for entity in filter(_has_entity_key, entities or []):
            key = entity["entitytype"], entity["entity"]
            for name, values in (entity.get("primaryfilters") or {}).items():
                primary_filters |= {
                    (*key, "primary", name, _canonical_json(value))
                    for value in values or []
                }
            for name, value in (entity.get("otherinfo") or {}).items():
                other_info[*key, "other", name] = _canonical_json(value)
    return [*primary_filters, *[(*key, value) for key, value in other_info.items()]]


def entity_store(puts):
    """Replay the puts in sequence order and return the entities and rejected put counts, both keyed by (type, id)."""
    store, rejected = {}, Counter()

    def get_or_create(key, start, put, is_stub):
        metadata = {
            "start": start,
            "seq": put["seq"],
            "inserted": put["inserted_ms"],
            "is_stub": is_stub,
        }
        empty_fields = {"events": {}, "primary": set(), "other": {}, "namers": set()}
        return store.setdefault(
            key, SimpleNamespace(**metadata, **empty_fields, accepted=0)
        )

    for put in _sort_by(puts, "seq"):
        key, events = (put["entity_type"], put["entity_id"]), put["events"] or []
        start = (
            min((event["ts_ms"] for event in events), default=None)
            if put["start_ms"] is None
            else put["start_ms"]
        )
        if key not in store and start is None:
            rejected[key] += 1
            continue
        entity = get_or_create(key, start, put, False)
        entity.accepted += 1
        entity.events.update(
            {
                (event["ts_ms"], event["event_type"]): event["info_json"]
                for event in events
            }
        )
        entity.primary.update(
            tuple(pair.values()) for pair in put["primary_filters"] or []
        )
        entity.other.update(pair.values() for pair in put["other_info"] or [])
        for related in put["related"] or []:
            get_or_create(tuple(related.values()), entity.start, put, True).namers.add(
                key
            )
    return store, rejected


def _load_entities(read):
    return entity_store(read("entity_puts"))[0]


def _events_newest_first(entity):
    return sorted(
        ((*key, info) for key, info in entity.events.items()),
        key=lambda event: (-event[0], event[1]),
    )


def _sorted_jobs(read):
    jobs = [
        (entity_id, entity)
        for (entity_type, entity_id), entity in _load_entities(read).items()
        if entity_type == "JOB"
    ]
    return sorted(jobs, key=lambda job: (-job[1].start, job[0]))


def entity_store_build(read):
    store, rejected = entity_store(read("entity_puts"))
    rows = [
        (*key, e.start, e.seq, e.inserted, e.is_stub, e.accepted, rejected[key])
        for key, e in store.items()
    ]
    return rows + [
        (*key, None, None, None, None, 0, count)
        for key, count in rejected.items()
        if key not in store
    ]


def entity_store_stream(read):
    for key, e in _load_entities(read).items():
        yield *key, e.start, len(e.events), len(e.primary), len(e.other), e.other.get(
            "status"
        ), len(e.namers)


def entity_lookup(read):
    store = _load_entities(read)
    applications = {row["application_id"] for row in read("history_events")}
    jobs = [
        ("jobs", "JOB", "job_" + app_id[12:])
        for app_id in applications
        if app_id and app_id.startswith("application_")
    ]
    for request, entity_type, entity_id in [
        ("flow", "FLOW", "flow_nightly"),
        ("flow", "FLOW", "Flow_Nightly"),
        *jobs,
    ]:
        rows = [("missing", None, None, None)]
        if entity := store.get((entity_type, entity_id)):
            rows = [("entity", entity.start, None, None)]
            rows += [
                ("event", *event)
                for event in _events_newest_first(entity)[
                    : 1 if request == "jobs" else None
                ]
            ]
            rows += [("primary", None, *pair) for pair in entity.primary]
            rows += [("other", None, *pair) for pair in entity.other.items()]
            rows += [
                ("related", None, *referrer)
                for referrer in entity.namers
                if request == "flow"
            ]
        yield from ((request, entity_id, *row) for row in rows)


def _parse_entity_puts(read):
    def explode_map(entity, field):
        return [
            (name, value)
            for name, values in (entity.get(field) or {}).items()
            for value in values or []
        ]

    for _, entities in _parse_posts(read, "entities", ENTITY_SHAPE):
        for entity in filter(_has_entity_key, entities or []):
            valid_events = [
                event
                for event in entity.get("events") or []
                if event.get("timestamp") is not None
            ]
            yield {
                "inserted_ms": None,
                "entity_type": entity["entitytype"],
                "entity_id": entity["entity"],
                "start_ms": entity.get("starttime"),
                "events": [
                    dict(
                        ts_ms=e["timestamp"],
                        event_type=e.get("eventtype"),
                        info_json=None,
                    )
                    for e in valid_events
                ],
                "related": [
                    dict(enumerate(pair))
                    for pair in explode_map(entity, "relatedentities")
                    if None not in pair
                ],
                "primary_filters": [
                    {0: name, 1: _canonical_json(value)}
                    for name, value in explode_map(entity, "primaryfilters")
                ],
                "other_info": [
                    {0: name, 1: _canonical_json(v)}
                    for name, v in (entity.get("otherinfo") or {}).items()
                ],
            }


def timeline_end_to_end(read):
    puts = [*_sort_by(read("entity_puts"), "seq"), *_parse_entity_puts(read)]
    store, _ = entity_store([put | {"seq": seq} for seq, put in enumerate(puts)])
    retained = {
        key: entity
        for key, entity in store.items()
        if entity.start > NOW_MS - 7 * 24 * HOUR
    }
    for key, e in retained.items():
        n_events = sum(None not in event for event in e.events)
        other_info = "|".join(map("=".join, sorted(e.other.items())))
        yield *key, e.start, n_events, len(e.primary), other_info, len(
            e.namers & retained.keys()
        )


def entity_documents(read):
    for key, entity in _load_entities(read).items():
        events = "|".join(
            f"{time}:{event_type}:{info or ''}"
            for time, event_type, info in _events_newest_first(entity)
        )
        attributes = [
            "|".join(map("=".join, sorted(pairs)))
            for pairs in (entity.primary, entity.other.items())
        ]
        yield *key, entity.start, events, *attributes, "|".join(
            map("/".join, sorted(entity.namers))
        )


def entity_search(read):
    matches = [
        (job_id, job.start, job.inserted)
        for job_id, job in _sorted_jobs(read)
        if 1726876800000 < job.start <= 1728003600000
        and job.inserted <= 1728003000000
        and ("user", '"svc_etl"') in job.primary
        and {("status", '"SUCCEEDED"'), ("priority", "1")}
        <= job.primary | job.other.items()
    ]
    return [(position, *job) for position, job in enumerate(matches[:100], 1)]


def entity_page_from_cursor(read):
    jobs = _sorted_jobs(read)
    cursor_candidates = [
        (job.seq, job_id, index)
        for index, (job_id, job) in enumerate(jobs)
        if job.inserted <= 1728000000000
    ]
    jobs_from_cursor = jobs[max(cursor_candidates)[2] :] if cursor_candidates else []
    page = [
        (job_id, job)
        for job_id, job in jobs_from_cursor
        if ("user", '"svc_etl"') in job.primary
    ][:100]
    for position, (job_id, job) in enumerate(page, 1):
        yield position, job_id, job.start, *(
            _events_newest_first(job) or [(None, None)]
        )[0][:2]


def entity_event_timelines(read):
    for key, entity in _load_entities(read).items():
        events = [
            event
            for event in _events_newest_first(entity)
            if event[1] in ("PROGRESS", "FINISHED")
        ]
        events = [
            event for event in events if 1726876800000 < event[0] <= 1728003600000
        ][:100]
        yield from [
            (*key, position, *event) for position, event in enumerate(events, 1)
        ] or [(*key, 0, None, None, None)]


def entity_store_browse(read):
    entities_by_filter = defaultdict(list)
    for (entity_type, entity_id), entity in _load_entities(read).items():
        for pair in entity.primary:
            entities_by_filter[entity_type, *pair].append((entity_id, entity))
    for filter_key, matches in entities_by_filter.items():
        for rank, (entity_id, entity) in enumerate(
            sorted(matches, key=lambda item: (-item[1].start, item[0]))[:100], 1
        ):
            events = [
                (position, *event)
                for position, event in enumerate(_events_newest_first(entity)[:100], 1)
            ]
            yield from (
                (*filter_key, rank, entity_id, entity.start, *event)
                for event in events or [(0, None, None, None)]
            )


def entity_type_summary(read):
    by_type = defaultdict(list)
    for (entity_type, _), entity in _load_entities(read).items():
        by_type[entity_type].append(entity)
    for entity_type, entities in by_type.items():
        start_times = [entity.start for entity in entities]
        yield entity_type, len(entities), sum(
            entity.is_stub for entity in entities
        ), min(start_times), max(start_times)


def entity_retention(read):
    store = _load_entities(read)
    retained_keys = {
        key for key, entity in store.items() if entity.start > NOW_MS - 7 * 24 * HOUR
    }
    for entity_type, count in Counter(entity_type for entity_type, _ in store).items():
        retained = [store[key] for key in retained_keys if key[0] == entity_type]
        n_events = sum(len(e.events) for e in retained)
        n_attributes = sum(len(e.primary) + len(e.other) for e in retained)
        yield entity_type, count - len(retained), len(
            retained
        ), n_events, n_attributes, sum(len(e.namers & retained_keys) for e in retained)


def _log_lines(read, *log_types):
    for file in read("log_files"):
        if file["log_type"] in log_types and file["content"]:
            for line_no, line in enumerate(file["content"].splitlines(), 1):
                if line:
                    yield file, line_no, line.decode(errors="replace")


def log_dumps(files):
    """Return the concatenated container logs as bytes, keyed by (owner, application)."""
    sort_columns = ("node_id", "container_id", "log_type", "path")
    dumps = defaultdict(bytearray)
    seen_containers = set()
    logs = [
        file
        for file in files
        if not file["is_dir"] and None not in map(file.get, (*sort_columns, "content"))
    ]
    for log in _sort_by(logs, *sort_columns):
        dump_key = log["owner"], ["", "", *log["path"].split("/")][-3]
        if (
            container_key := (*dump_key, log["node_id"], log["container_id"])
        ) not in seen_containers:
            seen_containers.add(container_key)
            header = f"\n\nContainer: {log['container_id']} on {log['node_id'].replace(':', '_')}"
            dumps[
                dump_key
            ] += f"{header}\n{'=' * (len(header.encode('utf-16-le')) // 2)}\n".encode()
        dumps[
            dump_key
        ] += f"LogType: {log['log_type']}\nLogLength: {len(log['content'])}\nLog Contents:\n".encode()
        dumps[dump_key] += log["content"] + b"\n"
    return {dump_key: bytes(content) for dump_key, content in dumps.items()}


def _parse_log_header(line):
    """Return (epoch milliseconds, level, logger, message), or None if the line has no valid header."""
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d),(\d{3}) ([A-Z]+) ([^ ]+): (.*)",
        line,
        re.DOTALL,
    )
    try:
        logged_at = datetime.strptime(
            match[1] if match else "", "%Y-%m-%d %H:%M:%S"
        ).replace(tzinfo=UTC)
    except ValueError:
        return None
    return int(logged_at.timestamp()) * 1000 + int(match[2]), *match.groups()[2:]


def _log_events(read):
    events = []
    for file, line_no, line in _log_lines(read, "daemon", "syslog"):
        if header := _parse_log_header(line):
            events.append([file, line_no, *header, None, None, 0])
        elif events and events[-1][0] is file:
            events[-1][-1] += 1
    for file, line_no, line in _log_lines(read, "daemon_json"):
        try:
            event = json.loads(line)
        except ValueError:
            continue
        if (
            isinstance(event, dict)
            and type(event.get("time")) is int
            and isinstance(event.get("level"), str)
        ):
            fields = [
                event.get(name)
                for name in (
                    "time",
                    "level",
                    "name",
                    "message",
                    "thread",
                    "exceptionclass",
                )
            ]
            events.append(
                [
                    file,
                    line_no,
                    *fields,
                    len(event["stack"]) if isinstance(event.get("stack"), list) else 0,
                ]
            )
    return events


def log_event_load(read):
    return [(file["path"], *rest) for file, *rest in _log_events(read)]


def log_level_counts(read):
    counts = defaultdict(Counter)
    levels = ("FATAL", "ERROR", "WARN", "INFO")
    for file, _, time, level, *_ in _log_events(read):
        if level in levels:
            counts[file["node_id"], time - time % HOUR][level] += 1
    return [
        (*key, *[count[level] for level in levels]) for key, count in counts.items()
    ]


def audit_log_load(read):
    keys = "USER IP OPERATION TARGET RESULT DESCRIPTION PERMISSIONS APPID APPATTEMPTID CONTAINERID".split()
    for file, line_no, line in _log_lines(read, "audit"):
        if header := _parse_log_header(line):
            pairs = dict(
                field.split("=", 1) for field in header[3].split("\t") if "=" in field
            )
            if {"USER", "OPERATION", "TARGET"} <= pairs.keys() and pairs.get(
                "RESULT"
            ) in ("SUCCESS", "FAILURE"):
                yield file["path"], line_no, header[0], *map(pairs.get, keys)


def _parse_escaped_pairs(text):
    fields, characters = [[""]], iter(text)
    for character in characters:
        if character == "\\":
            escaped = next(characters, "\\")
            fields[-1][-1] += {"n": "\n", "r": "\r"}.get(escaped, escaped)
        elif character == ",":
            fields.append([""])
        elif character == "=" and len(fields[-1]) == 1:
            fields[-1].append("")
        else:
            fields[-1][-1] += character
    return dict(field for field in fields if len(field) == 2)


def application_summary_load(read):
    keys = "appId name user queue state trackingUrl appMasterHost startTime finishTime finalStatus".split()
    for file, line_no, line in _log_lines(read, "summary"):
        if header := _parse_log_header(line):
            values = list(map(_parse_escaped_pairs(header[3]).get, keys))
            if None not in values and all(
                re.fullmatch(r"-?\d+", time) for time in values[7:9]
            ):
                yield file["path"], line_no, header[0], *values[:7], *map(
                    int, values[7:9]
                ), values[9]


def failed_application_triage(read):
    latest_records = {
        (row["level"], row["record_id"], row["phase"]): row
        for row in _sort_by(read("history_events"), "seq")
    }
    errors_by_container = defaultdict(list)
    by_application = defaultdict(list)
    for file, line_no, time, level, _, message, *_ in _log_events(read):
        if file["log_type"] == "syslog" and level in ("ERROR", "FATAL"):
            errors_by_container[file["container_id"]].append(
                (time, file["path"], line_no, message)
            )
    for row in latest_records.values():
        by_application[row["application_id"], row["level"]].append(row)
    for (level, application, phase), row in latest_records.items():
        if (level, phase, row["final_status"]) == ("application", "finish", "FAILED"):
            attempts = {
                attempt["record_id"]
                for attempt in by_application[application, "attempt"]
            }
            containers = by_application[application, "container"]
            failed = sorted(
                (c["finish_ms"] is None, c["finish_ms"], c["record_id"])
                for c in containers
                if c["phase"] == "finish" and c["exit_status"]
            )
            errors = sorted(
                error
                for container_id in {c["record_id"] for c in containers}
                for error in errors_by_container[container_id]
            )
            first_error = (errors[0][0], errors[0][3]) if errors else (None, None)
            yield application, len(attempts), len(failed), (
                failed[0][2] if failed else None
            ), len(errors), *first_error
