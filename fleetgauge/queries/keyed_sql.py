"""DuckDB SQL equivalents of the keyed dataset reports."""

from fleetgauge.queries.history_sql import records
from fleetgauge.queries.metrics_sql import points

SEQUENCE_FILE_ROUND_TRIP = """
    WITH pairs(dataset, key_text, value) AS (
        SELECT 'logs', path, content FROM log_files WHERE content IS NOT NULL
        UNION ALL SELECT 'beats', ts_ms::VARCHAR, encode(member_id) FROM heartbeats)
    SELECT dataset, key_text, md5(value) AS value_md5, octet_length(value) AS value_bytes, count(*) AS n_pairs
    FROM pairs GROUP BY ALL"""

SORTED_MERGE = """
    SELECT row_number() OVER (ORDER BY application_id, source, seq) - 1 AS position, *
    FROM (SELECT application_id, 'history' AS source, seq FROM history_events
          UNION ALL SELECT application_id, 'queue', seq FROM queue_events WHERE application_id IS NOT NULL)"""

SORTED_LISTING_UPDATE = """
    SELECT row_number() OVER (ORDER BY path) - 1 AS position, path, length, modified_ms FROM log_files"""

KEY_RANGE_SCAN = """
    WITH files AS (SELECT path, is_dir, length, modified_ms FROM log_files)
    SELECT 'head' AS range_name, * FROM files WHERE path < '/archive/svc_etl'
    UNION ALL SELECT 'middle', * FROM files WHERE path >= '/archive/svc_etl' AND path < '/archive/svc_report'
    UNION ALL SELECT 'tail', * FROM files WHERE path >= '/nodes/w'"""

KEY_POSITIONS = """
    WITH numbered AS (
        SELECT row_number() OVER (ORDER BY record_id, seq) - 1 AS position, record_id, seq, count(*) OVER () AS n_rows
        FROM history_events)
    SELECT 'first' AS role, * FROM numbered WHERE position = 0
    UNION ALL SELECT 'middle', * FROM numbered WHERE position = (n_rows - 1) // 2
    UNION ALL SELECT 'last', * FROM numbered WHERE position = n_rows - 1
    UNION ALL SELECT 'range', * FROM numbered WHERE position >= n_rows // 3 AND position < n_rows // 2"""

CLOSEST_SAMPLE_JOIN = f"""
    WITH readings AS (
        SELECT hostname, ts_ms, value FROM {points()} WHERE metric_name = 'jvm.JvmMetrics.MemHeapUsedM'
        QUALIFY row_number() OVER (PARTITION BY hostname, ts_ms ORDER BY seq DESC, pos DESC) = 1)
    SELECT p.*, b.ts_ms AS before_ms, b.value AS before_value, a.ts_ms AS after_ms, a.value AS after_value
    FROM (SELECT DISTINCT seq, hostname, ts_ms FROM metric_updates WHERE op = 'sample') p
    ASOF LEFT JOIN readings b ON b.hostname = p.hostname AND p.ts_ms >= b.ts_ms
    ASOF LEFT JOIN readings a ON a.hostname = p.hostname AND p.ts_ms <= a.ts_ms"""

BULK_KEY_LOOKUP = f"""
    SELECT DISTINCT p.seq, p.application_id, a.seq IS NOT NULL AS found, a.app_type, a.submit_ms
    FROM queue_events p LEFT JOIN {records("application", "start")} a ON a.record_id = p.application_id"""

BLOOM_GUARDED_JOIN = """
    SELECT seq, path, container_id, phase, exit_status, length
    FROM history_events JOIN log_files ON record_id = container_id WHERE level = 'container' AND log_type = 'stderr'"""

SEQUENCE_FILE_COLLECTIONS = """
    WITH last_points AS (
        SELECT seq, p.ts_ms, p.value
        FROM (SELECT seq, unnest(points) AS p, generate_subscripts(points, 1) AS pos FROM metric_records)
        QUALIFY row_number() OVER (PARTITION BY seq, p.ts_ms ORDER BY pos DESC) = 1)
    SELECT 'tags' AS dataset, seq, generate_subscripts(tags, 1) AS entry_key, len(tags) AS n_entries,
           unnest(tags) AS text_value, NULL::DOUBLE AS number_value
    FROM history_events
    UNION ALL SELECT 'tags', seq, NULL, 0, NULL, NULL FROM history_events WHERE len(tags) = 0
    UNION ALL SELECT 'points', seq, NULL, 0, NULL, NULL FROM metric_records WHERE len(points) = 0
    UNION ALL
    SELECT 'points', seq, ts_ms, count(*) OVER (PARTITION BY seq),
           CASE WHEN isnan(value) THEN 'NaN' WHEN isinf(value) THEN if(value > 0, 'Infinity', '-Infinity') END,
           if(isfinite(value), value, NULL)
    FROM last_points"""
