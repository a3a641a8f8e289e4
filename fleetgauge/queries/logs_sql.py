"""DuckDB SQL equivalents of the log listing reports."""

from fleetgauge.queries.history_sql import records

LOG_AGGREGATION = f"""
    SELECT path, owner || '/logs/' || coalesce(string_split(path, '/')[-3], '') || '/' || replace(node_id, ':', '_')
               AS bundle,
           container_id, log_type,
           row_number() OVER (PARTITION BY bundle ORDER BY container_id, log_type NULLS FIRST, path) AS position,
           octet_length(content) AS n_bytes, md5(content) AS content_md5
    FROM log_files
    WHERE node_id IS NOT NULL AND content IS NOT NULL AND (
        regexp_matches(container_id, '_0*1$')
        OR container_id IN (SELECT record_id FROM {records("container", "finish")} WHERE exit_status <> 0))"""

LOG_TAIL_FETCH = """
    WITH logs AS (
        SELECT *, octet_length(content) AS n FROM log_files WHERE container_id IS NOT NULL AND content IS NOT NULL),
    ranges(request, path, n_bytes, from_byte, to_byte, content) AS (
        SELECT 'tail', path, n, greatest(n - 4096, 0), n, content FROM logs
        UNION ALL SELECT 'middle', path, n, least(n, 100), greatest(n - 200, least(n, 100)), content FROM logs
        WHERE owner = 'svc_etl' AND log_type = 'syslog')
    SELECT * EXCLUDE (content), lower(substr(hex(content), 2 * from_byte + 1, 2 * (to_byte - from_byte))) AS excerpt_hex
    FROM ranges"""

CONTAINER_LOG_LINEAGE = f"""
    WITH ids AS (
        SELECT path, regexp_full_match(container_id, 'container(_[0-9]{{1,18}}){{4}}') AS valid,
               if(valid, string_split(container_id, '_')[2:], NULL)::BIGINT[] AS n
        FROM log_files WHERE container_id IS NOT NULL),
    lineage AS (
        SELECT path, valid, printf('application_%d_%04d', n[1], n[2]) AS application_id,
               printf('appattempt_%d_%04d_%06d', n[1], n[2], n[3]) AS attempt_id,
               printf('container_%d_%04d_%02d_%06d', n[1], n[2], n[3], n[4]) AS canonical_id, n[4] AS container_no
        FROM ids)
    SELECT l.*, if(valid, canonical_id IN (SELECT record_id FROM history_events WHERE level = 'container'), NULL)
               AS in_history, a.queue
    FROM lineage l LEFT JOIN {records("application", "start")} a ON a.record_id = l.application_id"""

LOG_RETENTION = """
    SELECT f.path, count(e.path) AS n_entries, coalesce(sum(e.length) FILTER (NOT e.is_dir), 0)::BIGINT AS n_bytes,
           greatest(f.modified_ms, max(e.modified_ms)) AS newest_ms, newest_ms < 1727402400000 AS expired
    FROM log_files f LEFT JOIN log_files e ON regexp_extract(e.path, '(?s)^(.*)/[^/]+$', 1) = f.path
    WHERE f.is_dir AND regexp_full_match(f.path, '/archive/[^/]+/logs/[^/]+')
    GROUP BY f.path, f.modified_ms"""

DIRECTORY_SUMMARY = """
    SELECT f.path, coalesce(sum(e.length) FILTER (NOT e.is_dir), 0)::BIGINT AS n_bytes,
           count(*) FILTER (NOT e.is_dir) AS n_files, count(*) FILTER (e.is_dir) AS n_dirs
    FROM (SELECT path FROM log_files WHERE is_dir) f
    JOIN log_files e ON e.path = f.path OR f.path = '/' OR starts_with(e.path, f.path || '/')
    GROUP BY f.path"""
