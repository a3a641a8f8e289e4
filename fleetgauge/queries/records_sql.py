"""DuckDB SQL equivalents of the tagged record reports."""

_EXPLODED_METRICS_SQL = "(SELECT *, unnest(metrics) AS m, generate_subscripts(metrics, 1) AS pos FROM source_records)"


def _has_tag_sql(tag_name: str, value_regex: str) -> str:
    return f"(len(list_filter(tags, lambda t: t.name = '{tag_name}' AND regexp_full_match(t.value, '(?s){value_regex}'))) > 0)"


RECORD_FLATTEN = f"""
    SELECT seq, pos::INTEGER AS position,
           array_to_string([context, record_name] || list_transform(
               list_filter(tags, lambda t: t.name NOT IN ('Context', 'Hostname') AND t.value IS NOT NULL AND (
                   context IN ('jvm', 'rpc') OR (context = 'sched' AND t.name IN ('User', 'Queue')))),
               lambda t: t.name || '=' || t.value) || [m.name], '.') AS metric_name,
           hostname, app_id, ts_ms, m.value
    FROM {_EXPLODED_METRICS_SQL}"""

RECORD_TAG_FILTER = f"""
    SELECT 'only' AS filter_name, seq, hostname, record_name FROM source_records
        WHERE {_has_tag_sql("Queue", "root[.]prod[.].*")} OR {_has_tag_sql("port", "715.")}
    UNION ALL SELECT 'except', seq, hostname, record_name FROM source_records
        WHERE NOT {_has_tag_sql("ProcessName", "Agent|Gate")}
    UNION ALL SELECT 'both', seq, hostname, record_name FROM source_records
        WHERE {_has_tag_sql("Queue", ".*[.]nightly")}
           OR NOT ({_has_tag_sql("Context", "sched")} OR {_has_tag_sql("port", "7141")})"""

RECORD_TYPED_FEED = f"""
    WITH entries AS (SELECT (hostname, app_id, record_name, tags)::JSON AS history, ts_ms, seq, pos, m FROM {_EXPLODED_METRICS_SQL}),
    latest AS (
        SELECT r.seq, r.context || '.' || r.record_name AS group_name, e.m, e.seq <> r.seq AS carried
        FROM source_records r JOIN entries e
          ON e.history = (r.hostname, r.app_id, r.record_name, r.tags)::JSON AND [e.ts_ms, e.seq] <= [r.ts_ms, r.seq]
        QUALIFY row_number() OVER (PARTITION BY r.seq, e.m.name ORDER BY e.ts_ms DESC, e.seq DESC, e.pos DESC) = 1)
    SELECT seq, group_name || '.' || m.name AS name, group_name,
           CASE m.value_type WHEN 'int' THEN 'int32' WHEN 'long' THEN 'float' WHEN 'float' THEN 'float'
                ELSE 'double' END AS feed_type,
           m.value,
           CASE WHEN name = 'jvm.JvmMetrics.GcCount' THEN 'both' WHEN name = 'agent.NodeStats.AvailableGB' THEN 'zero'
                WHEN m.kind = 'counter' THEN 'positive' ELSE 'both' END AS slope,
           carried
    FROM latest"""

DERIVED_RECORDS = """
    SELECT * FROM (
        SELECT seq, unnest(['FreeRatio', 'CachedMB', 'BytesIn']) AS metric, ts_ms, 'LowMemory' AS record_name,
               'Hostname=' || hostname || ',App=' || app_instance AS tags_text,
               unnest(['gauge', 'gauge', 'counter']) AS kind,
               unnest([mem_free / mem_total, mem_cached / 1048576,
                       list_sum(list_transform(nics, lambda n: n.bytes_in))::DOUBLE]) AS value
        FROM (SELECT DISTINCT ON (seq) * FROM host_samples WHERE mem_total > 0 AND 5 * mem_free < mem_total))
    WHERE value IS NOT NULL"""

RECORD_ROUTING_STREAM = f"""
    WITH records AS (SELECT *, list_transform(metrics, lambda m: m.name) AS names FROM source_records),
    routed(route, seq, names) AS (
        SELECT 'archive', seq, names FROM records
        UNION ALL SELECT 'gc', seq, list_filter(names, lambda n: n LIKE 'Gc%') FROM records WHERE context = 'jvm'
        UNION ALL
        SELECT 'ops', seq, list_filter(names, lambda n: n LIKE '%AvgTime' OR NOT (n LIKE 'Queue%' OR n LIKE 'Gc%'))
        FROM records
        WHERE source NOT LIKE 'RpcPort715_' AND (record_name LIKE 'Queue%' OR record_name NOT LIKE '%Stats')
          AND NOT {_has_tag_sql("Queue", "root[.]lab[.].*")})
    SELECT route, seq, len(names)::INTEGER AS n_metrics, coalesce(array_to_string(names, ','), '') AS metric_names
    FROM routed"""

LATEST_VALUES_STREAM = f"""
    SELECT hostname, app_id, record_name,
           coalesce(array_to_string(list_transform(tags, lambda t: t.name || coalesce('=' || t.value, '')), ','), '')
               AS tags_text,
           m.name AS metric, m.value, m.kind, ts_ms
    FROM {_EXPLODED_METRICS_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY hostname, app_id, record_name, tags_text, metric ORDER BY ts_ms DESC, seq DESC, pos DESC) = 1"""
