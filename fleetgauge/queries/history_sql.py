"""DuckDB SQL for the history reports."""

from fleetgauge.queries import NOW_MS
from fleetgauge.queries.metrics_sql import samples


def records(level: str, phase: str) -> str:
    """Return SQL that selects the latest record per ID for the given level and phase."""
    return f"""(
        FROM history_events WHERE level = '{level}' AND phase = '{phase}'
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC) = 1)"""


def _lifecycle_join_sql(level: str) -> str:
    """Return SQL that full outer joins the start record ``s`` and finish record ``f`` of each ``id``."""
    return f"""(
        SELECT coalesce(s.record_id, f.record_id) AS id, s, f, s.seq IS NOT NULL AS started, f.seq IS NOT NULL AS ended,
               if(ended, f.state, 'RUNNING') AS state, coalesce(s.application_id, f.application_id) AS application
        FROM {records(level, "start")} s FULL JOIN {records(level, "finish")} f ON s.record_id = f.record_id)"""


def ancestors(queue_expr: str) -> str:
    """Return SQL that explodes a queue path into one row for the queue and one for each ancestor."""
    segments_expr = f"string_split({queue_expr}, '.')"
    return f"unnest(list_transform(range(1, len({segments_expr}) + 1), lambda n: array_to_string({segments_expr}[1:n], '.')))"


_APPLICATIONS, _ATTEMPTS, _CONTAINERS = map(
    _lifecycle_join_sql, ("application", "attempt", "container")
)

HISTORY_STORE_LOAD = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, id AS record_id, application AS application_id, started AS has_start,
               ended AS has_finish, s.start_ms, f.finish_ms, f.state,
               if('{level}' = 'container', NULL, coalesce(f.final_status, 'UNDEFINED')) AS final_status,
               f.exit_status, f.diagnostics,
               (SELECT count(*) FROM history_events h
                WHERE h.level = '{level}' AND h.record_id = id AND h.phase IN ('start', 'finish')) AS n_records
        FROM {_lifecycle_join_sql(level)}"""
    for level in ("application", "attempt", "container")
)

APPLICATION_REPORT = f"""
    WITH latest AS (
        SELECT parent AS id, t.id AS attempt_id, s.host, s.rpc_port, f.tracking_url
        FROM (SELECT *, unnest([s.application_id, f.application_id]) AS parent FROM {_ATTEMPTS}) t
        QUALIFY row_number() OVER (
            PARTITION BY parent ORDER BY greatest(s.attempt_no, f.attempt_no) DESC NULLS LAST, t.id DESC) = 1)
    SELECT id AS application_id, s.app_name, s.app_type, s.user_name, s.queue, s.start_ms, f.finish_ms, f.state,
           coalesce(f.final_status, 'UNDEFINED') AS final_status, attempt_id,
           if(attempt_id IS NULL, 'N/A', host) AS host, if(attempt_id IS NULL, -1, rpc_port) AS rpc_port,
           if(attempt_id IS NULL, 'N/A', tracking_url) AS tracking_url
    FROM {_APPLICATIONS} LEFT JOIN latest USING (id)"""

ATTEMPT_MASTER_CONTAINERS = f"""
    SELECT t.id AS attempt_id, t.s.application_id, t.s.host, t.f.state AS attempt_state, t.s.master_container_id,
           c.s.node_id, c.s.memory_mb, c.s.start_ms, c.f.finish_ms, c.f.exit_status
    FROM {_ATTEMPTS} t JOIN {_CONTAINERS} c ON c.id = t.s.master_container_id"""

CONTAINER_REPORT = f"""
    SELECT id AS container_id, application AS application_id, if(started, s.attempt_id, f.attempt_id) AS attempt_id,
           s.node_id, s.memory_mb, s.vcores, s.priority, s.start_ms, f.finish_ms, f.exit_status, f.state, a.user_name,
           'http://history.grid.example:7188/applicationhistory/logs/' || nullif(s.node_id, '') || '/'
               || nullif(id, '') || '/' || id || '/' || nullif(a.user_name, '') AS log_url
    FROM {_CONTAINERS} LEFT JOIN {records("application", "start")} a ON a.record_id = application"""

_SEARCH_RESULTS_SQL = f"""
    row_number() OVER (ORDER BY id) AS position, id AS application_id, state, s.app_type, s.user_name, s.queue,
    s.start_ms, f.finish_ms FROM {_APPLICATIONS}"""

APPLICATION_SEARCH = f"""
    SELECT 'tagged' AS request, {_SEARCH_RESULTS_SQL}
    WHERE lower(state) IN ('finished', 'running') AND lower(s.app_type) IN ('batch', 'sql')
      AND list_has_any(s.tags, ['daily', 'urgent']) AND s.start_ms BETWEEN 1726876800000 AND 1728003600000
    UNION ALL SELECT 'etl', {_SEARCH_RESULTS_SQL}
    WHERE s.user_name = 'svc_etl' AND s.queue IN ('root.prod.etl.nightly', 'root.prod.etl.hourly', 'root.lab.adhoc')
      AND f.final_status = 'SUCCEEDED' AND f.finish_ms BETWEEN 1726876800000 AND {NOW_MS}
    QUALIFY position <= 100"""

APPLICATION_VISIBILITY = f"""
    WITH readers(reader, teams) AS (VALUES ('svc_report', ['analysts', 'finance']), ('svc_etl', []), ('ops_admin', [])),
    lists AS (
        SELECT id, s.user_name, trim(s.view_acl, ' ') = '*' AS everyone,
               string_split(split_part(s.view_acl, ' ', 1), ',') AS users,
               list_transform(string_split(regexp_extract(s.view_acl, '(?s) (.*)', 1), ','), lambda g: trim(g, ' '))
                   AS allowed
        FROM {_APPLICATIONS})
    SELECT reader, id AS application_id,
           CASE WHEN user_name = reader THEN 'owner' WHEN reader = 'ops_admin' THEN 'admin'
                WHEN everyone OR list_contains(users, reader) OR list_has_any(allowed, teams) THEN 'list' END AS reason
    FROM readers, lists WHERE reason IS NOT NULL"""

APPLICATION_STATISTICS = f"""
    WITH apps AS (SELECT upper(state) AS state, lower(s.app_type) AS app_type FROM {_APPLICATIONS}),
    grid AS (
        SELECT unnest(['NEW', 'NEW_SAVING', 'SUBMITTED', 'ACCEPTED', 'RUNNING', 'FINISHED', 'FAILED', 'KILLED'])
                   AS state, app_type
        FROM (SELECT app_type FROM apps WHERE app_type IS NOT NULL UNION SELECT '*'))
    SELECT *, (SELECT count(*) FROM apps a WHERE a.state = grid.state AND grid.app_type IN ('*', a.app_type))
              AS n_applications
    FROM grid"""


def _format_date_sql(epoch_ms_expr: str) -> str:
    return f"if({epoch_ms_expr} > 0, strftime(epoch_ms({epoch_ms_expr}), '%-d-%b-%Y %H:%M:%S'), 'N/A')"


APPLICATION_DURATIONS = f"""
    SELECT id AS application_id,
           CASE WHEN s.start_ms IS NULL THEN NULL WHEN f.finish_ms > 0 THEN f.finish_ms - s.start_ms
                WHEN s.start_ms > 0 THEN {NOW_MS} - s.start_ms ELSE 0 END AS elapsed_ms,
           if(elapsed_ms >= 0,
              concat(nullif(elapsed_ms // 3600000, 0) || 'hrs, ', nullif(elapsed_ms // 60000 % 60, 0) || 'mins, ',
                     elapsed_ms // 1000 % 60, 'sec'), 'N/A') AS elapsed_text,
           {_format_date_sql("s.start_ms")} AS start_text, {_format_date_sql("f.finish_ms")} AS finish_text
    FROM {_APPLICATIONS}"""

APPLICATION_RETENTION = f"""
    SELECT id AS application_id, f.finish_ms,
           if(ended, row_number() OVER (PARTITION BY ended ORDER BY f.finish_ms DESC NULLS LAST, id DESC), NULL)
               AS recency,
           coalesce(recency <= 10000, true) AS kept,
           (SELECT count(*) FROM history_events h WHERE h.application_id = id) AS n_records
    FROM {_APPLICATIONS}"""

RUNNING_AGE_HISTOGRAM = f"""
    WITH ages AS (
        SELECT {ancestors("s.queue")} AS queue, if(ended, NULL, ({NOW_MS} - s.start_ms) / 60000) AS minutes
        FROM {_APPLICATIONS}),
    buckets(from_minutes, low, high) AS (VALUES (0, -1e99, 60), (60, 60, 300), (300, 300, 1440), (1440, 1440, 1e99))
    SELECT queue, from_minutes, count(*) FILTER (minutes >= low AND minutes < high) AS n_running
    FROM ages, buckets GROUP BY ALL"""

NODE_REPORT = f"""
    SELECT n.node_id, n.state, coalesce(rack, '/default-rack') AS rack,
           if(upper(n.state) IN ('RUNNING', 'UNHEALTHY'), http_address, '') AS http_address,
           count(id) AS n_launched, count(*) FILTER (NOT ended) AS n_running,
           count(*) FILTER (f.exit_status = 0) AS n_completed,
           count(*) FILTER (f.exit_status IN (137, 143)) AS n_killed,
           count(*) FILTER (ended AND coalesce(f.exit_status, 1) NOT IN (0, 137, 143)) AS n_failed,
           coalesce(sum(s.memory_mb) FILTER (NOT ended), 0)::BIGINT AS used_mb, n.memory_mb - used_mb AS free_mb
    FROM cluster_nodes n LEFT JOIN {_CONTAINERS} ON s.node_id = n.node_id
    WHERE upper(n.state) IN ('RUNNING', 'UNHEALTHY', 'LOST', 'DECOMMISSIONED', 'REBOOTED')
    GROUP BY n.node_id, n.state, n.rack, n.http_address, n.memory_mb"""

NODE_APPLICATIONS = f"""
    SELECT c.node_id, c.application_id, upper(a.state) AS state, count(*) AS n_containers,
           string_agg(c.record_id, ',' ORDER BY c.record_id) AS container_ids
    FROM {records("container", "start")} c JOIN {_APPLICATIONS} a ON a.id = c.application_id
    WHERE c.node_id IS NOT NULL AND a.s.user_name = 'svc_etl' AND upper(a.state) IN ('RUNNING', 'FINISHED')
    GROUP BY ALL"""

ATTEMPT_REPORT = f"""
    SELECT id AS attempt_id, application AS application_id, s.host, if(started, s.rpc_port, -1) AS rpc_port,
           s.master_container_id, f.tracking_url, f.diagnostics, f.state
    FROM {_ATTEMPTS}"""

HISTORY_LOOKUP = f"""
    WITH asked(asked_level, asked_id) AS (
        SELECT 'application', application_id FROM queue_events WHERE application_id IS NOT NULL
        UNION SELECT 'attempt', member_id FROM heartbeats WHERE starts_with(member_id, 'appattempt_')
        UNION SELECT 'container', container_id FROM log_files WHERE container_id IS NOT NULL),
    items(own_level, parent_level, parent, place, id, s, f) AS (
        SELECT 'application', NULL, NULL, s.queue, id, s, f FROM {_APPLICATIONS}
        UNION ALL SELECT 'attempt', 'application', application, s.host, id, s, f FROM {_ATTEMPTS}
        UNION ALL
        SELECT 'container', 'attempt', coalesce(s.attempt_id, f.attempt_id), s.node_id, id, s, f FROM {_CONTAINERS}),
    answers AS (
        SELECT asked.*, if(id IS NULL, 'missing', 'self') AS relation, asked_id AS record_id, place, s, f
        FROM asked LEFT JOIN items ON own_level = asked_level AND id = asked_id
        UNION ALL
        SELECT asked.*, 'child', id, place, s, f
        FROM asked JOIN items ON parent_level = asked_level AND parent = asked_id)
    SELECT * EXCLUDE (place, s, f), place AS location, s.start_ms, f.finish_ms, f.state, f.diagnostics FROM answers"""

_CONTAINER_RUNS_SQL = f"""(
    SELECT c.s.application_id, a.s.queue, a.s.user_name, string_split(c.s.node_id, ':')[1] AS hostname,
           coalesce(c.s.memory_mb, 0) AS mb, coalesce(c.s.vcores, 0) AS cores, c.s.start_ms AS since,
           coalesce(c.f.finish_ms, a.f.finish_ms, {NOW_MS}) AS until
    FROM {_CONTAINERS} c LEFT JOIN {_APPLICATIONS} a ON a.id = c.s.application_id WHERE c.s.start_ms > 0)"""

DAILY_RESOURCE_USAGE = f"""
    WITH runs AS (FROM (SELECT * REPLACE (least(until, {NOW_MS}) AS until) FROM {_CONTAINER_RUNS_SQL}) WHERE until > since),
    stays AS (
        SELECT day_ms, queue, user_name, mb, cores, greatest(since, day_ms) AS since,
               least(until, day_ms + 86400000) AS until
        FROM (SELECT *, unnest(range(since - since % 86400000, until, 86400000)) AS day_ms FROM runs)),
    levels AS (
        SELECT *, (SELECT sum(o.mb) FROM stays o
                   WHERE o.day_ms = t.day_ms AND o.queue IS NOT DISTINCT FROM t.queue
                     AND o.user_name IS NOT DISTINCT FROM t.user_name
                     AND o.since <= t.since AND t.since < o.until) AS held
        FROM stays t)
    SELECT day_ms, queue, user_name, count(*) AS n_containers, sum(mb * ((until - since) / 1000)) AS mb_seconds,
           sum(cores * ((until - since) / 1000)) AS vcore_seconds, max(held)::BIGINT AS peak_mb
    FROM levels GROUP BY ALL"""

APPLICATION_HOST_LOAD = f"""
    WITH seen AS (
        SELECT DISTINCT application_id, metric_name, hostname, instance_id, ts_ms, value
        FROM {_CONTAINER_RUNS_SQL} JOIN {samples(condition="app_id = 'host'")} USING (hostname)
        WHERE since <= ts_ms AND ts_ms < until)
    SELECT application_id, metric_name, count(*) AS n_samples, count(DISTINCT hostname) AS n_hosts,
           avg(value) AS value_avg, max(value) AS value_max, first(ts_ms ORDER BY value DESC, ts_ms) AS peak_ms,
           first(hostname ORDER BY value DESC, ts_ms, hostname) AS peak_host
    FROM seen GROUP BY ALL"""
