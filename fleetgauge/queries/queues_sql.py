"""DuckDB SQL equivalents of the queue reports."""

from fleetgauge.queries.history_sql import ancestors
from fleetgauge.queries.metrics_sql import period_start_sql

_EVENTS_CTE = f"""
    WITH events AS (
        SELECT DISTINCT *, coalesce(containers, 0) AS n, n * coalesce(memory_mb, 0) AS mb,
               n * coalesce(vcores, 0) AS cores,
               CASE WHEN op = 'request' THEN 1 WHEN op = 'cancel' OR (op = 'allocate' AND was_pending) THEN -1
                    ELSE 0 END AS to_pending,
               CASE op WHEN 'allocate' THEN 1 WHEN 'release' THEN -1 ELSE 0 END AS to_allocated,
               CASE op WHEN 'reserve' THEN 1 WHEN 'unreserve' THEN -1 ELSE 0 END AS to_reserved,
               CASE WHEN op = 'move_to' THEN 1 WHEN op IN ('move_from', 'finish_attempt') THEN -1 ELSE 0 END AS moved
        FROM queue_events),
    reached AS (SELECT * EXCLUDE (queue), {ancestors("queue")} AS queue FROM events),
    shared AS (
        SELECT * FROM reached WHERE user_name IS NOT NULL UNION ALL SELECT * REPLACE (NULL AS user_name) FROM reached),
    capacity AS (
        SELECT coalesce(sum(memory_mb), 0)::BIGINT AS cluster_mb, coalesce(sum(vcores), 0)::BIGINT AS cluster_cores
        FROM cluster_nodes WHERE state = 'RUNNING')"""


def _total(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::BIGINT"


def _application_counts_sql(prefix: str) -> str:
    return f"""
        count(*) FILTER (op = 'submit_app') AS {prefix}submitted,
        count(*) FILTER (op = 'submit_attempt') - count(*) FILTER (op = 'run_attempt')
            + {_total("if(was_pending, moved, 0)")} AS {prefix}pending,
        count(*) FILTER (op = 'run_attempt') + {_total("if(was_pending, 0, moved)")} AS {prefix}running,
        count(*) FILTER (op = 'finish_app' AND coalesce(final_state, '') NOT IN ('FAILED', 'KILLED'))
            AS {prefix}completed,
        count(*) FILTER (op = 'finish_app' AND final_state = 'FAILED') AS {prefix}failed,
        count(*) FILTER (op = 'finish_app' AND final_state = 'KILLED') AS {prefix}killed"""


QUEUE_APPLICATION_COUNTS = f"""{_EVENTS_CTE}
    SELECT queue, user_name, {_application_counts_sql("")} FROM shared
    WHERE moved <> 0 OR op IN ('submit_app', 'submit_attempt', 'run_attempt', 'finish_app')
    GROUP BY queue, user_name"""

_RESOURCE_TOTALS_SQL = ", ".join(
    f"(sum(sum(to_{state} * {amount_col})) OVER w)::BIGINT AS {state}_{unit}"
    for state in ("pending", "allocated", "reserved")
    for unit, amount_col in (("containers", "n"), ("mb", "mb"), ("vcores", "cores"))
)

QUEUE_RESOURCE_TIMELINE = f"""{_EVENTS_CTE}
    SELECT queue, user_name, minute_ms, {_RESOURCE_TOTALS_SQL}
    FROM (SELECT *, {period_start_sql("ts_ms", 60000)} AS minute_ms FROM shared)
    WHERE op IN ('request', 'cancel', 'allocate', 'release', 'reserve', 'unreserve')
    GROUP BY queue, user_name, minute_ms WINDOW w AS (PARTITION BY queue, user_name ORDER BY minute_ms)"""

QUEUE_CAPACITY_REPORT = f"""{_EVENTS_CTE},
    hours AS (
        SELECT queue, hour_ms,
               (sum(sum(to_allocated * mb)) OVER (PARTITION BY queue ORDER BY hour_ms))::BIGINT AS used_mb
        FROM (SELECT *, {period_start_sql("ts_ms", 3600000)} AS hour_ms FROM reached WHERE to_allocated <> 0)
        GROUP BY queue, hour_ms),
    fractions AS (
        SELECT *, coalesce((
            SELECT capacity_pct / 100 FROM events e
            WHERE op = 'configure' AND e.queue = ancestor AND ts_ms < hour_ms + 3600000
            ORDER BY ts_ms DESC, seq DESC LIMIT 1), 0) AS fraction
        FROM (SELECT *, {ancestors("queue")} AS ancestor FROM hours)),
    limits AS (SELECT queue, hour_ms, used_mb, product(fraction) AS absolute_capacity FROM fractions GROUP BY ALL)
    SELECT limits.*, coalesce(100 * used_mb / nullif(cluster_mb * absolute_capacity, 0), 0) AS used_pct,
           coalesce(100 * used_mb / nullif(cluster_mb, 0), 0) AS cluster_pct,
           greatest(cluster_mb * absolute_capacity - used_mb, 0) AS headroom_mb
    FROM limits, capacity"""

CLUSTER_SUMMARY = f"""{_EVENTS_CTE},
    sums AS (
        SELECT {_application_counts_sql("apps_")}, {_total("to_allocated * n")} AS containers_allocated,
               {_total("to_reserved * n")} AS containers_reserved, {_total("to_pending * n")} AS containers_pending,
               {_total("to_allocated * mb")} AS allocated_mb, {_total("to_reserved * mb")} AS reserved_mb
        FROM events),
    nodes AS (
        SELECT count(*) FILTER (state = 'RUNNING') AS active_nodes, count(*) FILTER (state = 'LOST') AS lost_nodes,
               count(*) FILTER (state = 'UNHEALTHY') AS unhealthy_nodes,
               count(*) FILTER (state = 'DECOMMISSIONED') AS decommissioned_nodes,
               count(*) FILTER (state = 'REBOOTED') AS rebooted_nodes
        FROM cluster_nodes)
    SELECT sums.*, greatest(cluster_mb - allocated_mb, 0) AS available_mb, available_mb + allocated_mb AS total_mb,
           nodes.*, active_nodes + lost_nodes + unhealthy_nodes + decommissioned_nodes + rebooted_nodes AS total_nodes
    FROM sums, capacity, nodes"""


def _dominant_shares_sql(consumer_col: str, events_table: str) -> str:
    return f"""{_EVENTS_CTE},
        used AS (
            SELECT {consumer_col}, {_total("to_allocated * mb")} AS used_mb, {_total("to_allocated * cores")} AS used_vcores
            FROM {events_table} WHERE to_allocated <> 0 AND {consumer_col} IS NOT NULL GROUP BY {consumer_col}),
        shares AS (
            SELECT used.*, coalesce(used_mb / nullif(cluster_mb, 0), 0) AS memory_share,
                   coalesce(used_vcores / nullif(cluster_cores, 0), 0) AS vcore_share,
                   greatest(memory_share, vcore_share) AS dominant_share
            FROM used, capacity)
        SELECT *, rank() OVER (ORDER BY dominant_share DESC, least(memory_share, vcore_share) DESC) AS share_rank,
               rank() OVER (ORDER BY used_mb DESC) AS memory_rank
        FROM shares"""


USER_DOMINANT_SHARE = _dominant_shares_sql("user_name", "events")
QUEUE_DOMINANT_SHARE = _dominant_shares_sql("queue", "reached")

REQUEST_SIZING = f"""{_EVENTS_CTE},
    requests AS (
        SELECT *, least(ceil(greatest(coalesce(memory_mb, 0), 1024) / 1024) * 1024, 8192)::BIGINT AS size_mb,
               least(greatest(coalesce(vcores, 0), 1), 4) AS size_cores
        FROM events WHERE op = 'request' AND n > 0)
    SELECT queue, count(*) AS n_requests, {_total("n")} AS n_containers, {_total("mb")} AS asked_mb,
           {_total("cores")} AS asked_vcores, {_total("n * size_mb")} AS granted_mb,
           {_total("n * size_cores")} AS granted_vcores, {_total("least(n, 8192 // size_mb, 8 // size_cores)")} AS n_fit
    FROM requests GROUP BY queue"""

USER_SUMMARY = f"""{_EVENTS_CTE}
    SELECT user_name, {_application_counts_sql("apps_")}, {_total("to_allocated * n")} AS running_containers,
           {_total("to_reserved * n")} AS reserved_containers, {_total("to_pending * n")} AS pending_containers,
           {_total("to_allocated * mb")} AS allocated_mb, {_total("to_reserved * mb")} AS reserved_mb,
           {_total("to_pending * mb")} AS pending_mb
    FROM events
    WHERE user_name IS NOT NULL AND (moved <> 0 OR to_pending <> 0 OR to_allocated <> 0 OR to_reserved <> 0
                                     OR op IN ('submit_app', 'submit_attempt', 'run_attempt', 'finish_app'))
    GROUP BY user_name"""
