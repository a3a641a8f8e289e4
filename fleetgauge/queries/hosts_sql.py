"""DuckDB SQL for the host and process reports."""

from fleetgauge.queries.history_sql import records
from fleetgauge.queries.metrics_sql import HOST_POINTS_SQL

_CPU_MODES = ("user", "system", "idle", "nice", "wio")


def _round_to_tenth_sql(expr: str) -> str:
    return f"floor(({expr}) * 10 + 0.500001) / 10"


def _list_sum_sql(list_expr: str, field: str) -> str:
    return f"list_sum(list_transform({list_expr}, lambda x: x.{field}))::BIGINT"


_DEDUPED_READINGS_SQL = "(FROM host_samples QUALIFY row_number() OVER (PARTITION BY hostname, ts_ms ORDER BY seq DESC) = 1)"

HOST_MONITOR_EMIT = f"""
    SELECT metric_name, hostname, app_id, instance_id, min(ts_ms) AS start_ms, count(*) AS n_samples,
           sum(value) AS value_sum, arg_max(value, ts_ms) AS last_value
    FROM {HOST_POINTS_SQL} GROUP BY ALL"""

HOST_UTILIZATION = f"""
    SELECT hostname, ts_ms,
           {_list_sum_sql("disks", "total")} / 1073741824 AS disk_total_gib,
           {_list_sum_sql("disks", "used")} / 1073741824 AS disk_used_gib,
           {_list_sum_sql("disks", "free")} / 1073741824 AS disk_free_gib,
           100 * disk_used_gib / nullif(disk_total_gib, 0) AS disk_pct,
           (SELECT d.mount FROM (SELECT unnest(disks) AS d, generate_subscripts(disks, 1) AS pos)
            WHERE d.total > 0 ORDER BY d.used / d.total DESC, pos LIMIT 1) AS fullest_mount,
           {_list_sum_sql("nics", "bytes_in")} AS bytes_in, {_list_sum_sql("nics", "bytes_out")} AS bytes_out,
           100 * (mem_total - mem_free - mem_buffered - mem_cached) / nullif(mem_total, 0) AS mem_pct
    FROM {_DEDUPED_READINGS_SQL}"""

_CPU_DELTAS_SQL = ", ".join(
    f"cpu_{mode} - lag(cpu_{mode}) OVER w" for mode in _CPU_MODES
)
_CPU_MODE_PERCENTS_SQL = ", ".join(
    f"CASE WHEN fell THEN NULL WHEN total = 0 THEN 0 ELSE {_round_to_tenth_sql(f'100 * d[{index}] / total')} END AS {mode}_pct"
    for index, mode in enumerate(_CPU_MODES, 1)
)

HOST_CPU_UTILIZATION = f"""
    WITH changes AS (
        SELECT hostname, ts_ms, [{_CPU_DELTAS_SQL}] AS d FROM {_DEDUPED_READINGS_SQL}
        WHERE {" AND ".join(f"isfinite(cpu_{mode})" for mode in _CPU_MODES)}
        WINDOW w AS (PARTITION BY hostname ORDER BY ts_ms)),
    sums AS (
        SELECT *, list_sum(d) AS total, d[1] + d[2] + d[4] + d[5] AS busy, list_min(d) < 0 AS fell
        FROM changes WHERE d[1] IS NOT NULL)
    SELECT hostname, ts_ms, if(fell OR busy <= 0, 0, {_round_to_tenth_sql("100 * busy / total")}) AS busy_pct, {_CPU_MODE_PERCENTS_SQL}
    FROM sums"""

NETWORK_COUNTER_RATES = f"""
    WITH devices AS (
        SELECT hostname, ts_ms, n.device, n.bytes_in, n.bytes_out
        FROM (SELECT *, unnest(nics) AS n, generate_subscripts(nics, 1) AS pos FROM {_DEDUPED_READINGS_SQL})
        QUALIFY row_number() OVER (PARTITION BY hostname, ts_ms, n.device ORDER BY pos DESC) = 1),
    changes AS (
        SELECT hostname, device, ts_ms, ts_ms - lag(ts_ms) OVER w AS elapsed_ms,
               bytes_in - lag(bytes_in) OVER w AS rise_in, bytes_out - lag(bytes_out) OVER w AS rise_out
        FROM devices WINDOW w AS (PARTITION BY hostname, device ORDER BY ts_ms))
    SELECT hostname, device, ts_ms, elapsed_ms, if(rise_in >= 0, rise_in, NULL) AS delta_in,
           if(rise_out >= 0, rise_out, NULL) AS delta_out,
           delta_in / elapsed_ms * 1000 AS rate_in, delta_out / elapsed_ms * 1000 AS rate_out
    FROM changes"""

_PROCESSES_CTE = """processes AS (
    SELECT *, dense_rank() OVER (PARTITION BY hostname ORDER BY snapshot) AS turn
    FROM (SELECT DISTINCT * FROM process_samples))"""

_PROCESS_TREES_CTE = f"""
    WITH RECURSIVE {_PROCESSES_CTE},
    walks(hostname, snapshot, tree, pid, trail) AS (
        SELECT hostname, snapshot, container_id, pid, [pid] FROM processes WHERE container_id IS NOT NULL
        UNION ALL
        SELECT w.hostname, w.snapshot, tree, p.pid, list_append(trail, p.pid)
        FROM walks w JOIN processes p ON p.hostname = w.hostname AND p.snapshot = w.snapshot AND p.ppid = w.pid
        WHERE NOT list_contains(trail, p.pid)),
    found AS (SELECT hostname, snapshot, tree, pid, (min(len(trail)) - 1)::INTEGER AS depth FROM walks GROUP BY ALL),
    trees AS (
        SELECT * EXCLUDE (container_id, tree), tree AS container_id
        FROM found JOIN processes USING (hostname, snapshot, pid)),
    members AS (
        SELECT t.*, b.pid IS NOT NULL AS aged, coalesce(b.cpu_ms, 0) AS earlier_cpu_ms
        FROM trees t LEFT JOIN trees b
          ON b.hostname = t.hostname AND b.container_id = t.container_id AND b.pid = t.pid AND b.turn = t.turn - 1),
    memory AS (
        SELECT hostname, snapshot, container_id, count(*) AS n_processes, sum(vmem)::BIGINT AS vmem,
               sum(rss)::BIGINT AS rss, sum(if(aged, vmem, 0))::BIGINT AS aged_vmem,
               sum(if(aged, rss, 0))::BIGINT AS aged_rss,
               1024 * coalesce(sum(list_sum(list_transform(
                   list_filter(mappings, lambda m: lower(trim(m.perms)) NOT IN ('r--s', 'r-xs')),
                   lambda m: least(m.shared_dirty_kb, m.pss_kb) + m.private_dirty_kb + m.private_clean_kb))), 0)::BIGINT
                   AS mapped_rss
        FROM members GROUP BY hostname, snapshot, container_id)"""

PROCESS_TREES = f"{_PROCESS_TREES_CTE} SELECT hostname, snapshot, container_id, pid, ppid, command, depth FROM trees"

CONTAINER_TREE_MEMORY = f"{_PROCESS_TREES_CTE} SELECT * FROM memory"

CONTAINER_CPU_TIME = f"""{_PROCESS_TREES_CTE},
    sums AS (
        SELECT hostname, snapshot, container_id, sum(cpu_ms - earlier_cpu_ms)::BIGINT AS added_cpu_ms,
               sum(cpu_ms)::BIGINT AS live_cpu_ms
        FROM members GROUP BY ALL)
    SELECT * EXCLUDE (live_cpu_ms),
           (sum(added_cpu_ms) OVER (PARTITION BY hostname, container_id ORDER BY snapshot))::BIGINT AS total_cpu_ms,
           live_cpu_ms
    FROM sums"""

CONTAINER_MEMORY_BREACHES = f"""{_PROCESS_TREES_CTE},
    checks AS (
        SELECT hostname, container_id, snapshot, unnest(['virtual', 'physical']) AS kind,
               unnest([vmem, rss]) AS used_bytes, unnest([aged_vmem, aged_rss]) AS aged_bytes,
               unnest([memory_mb * 1048576 * 21 // 10, memory_mb * 1048576]) AS limit_bytes
        FROM memory JOIN {records("container", "start")} ON record_id = container_id)
    SELECT * FROM checks WHERE used_bytes > 2 * limit_bytes OR aged_bytes > limit_bytes
    QUALIFY row_number() OVER (PARTITION BY hostname, container_id ORDER BY snapshot, kind DESC) = 1"""

CONTAINER_MEMORY_FIT = f"""{_PROCESS_TREES_CTE},
    peaks AS (SELECT container_id, max(rss) AS peak FROM memory GROUP BY ALL)
    SELECT a.queue, a.user_name, count(*) AS n_containers, sum(c.memory_mb * 1048576)::BIGINT AS limit_bytes,
           sum(peak)::BIGINT AS peak_bytes, peak_bytes / limit_bytes AS used_ratio,
           count(*) FILTER (peak > c.memory_mb * 1048576) AS n_over
    FROM peaks JOIN {records("container", "start")} c ON c.record_id = container_id AND c.memory_mb > 0
    LEFT JOIN {records("application", "start")} a ON a.record_id = c.application_id
    GROUP BY a.queue, a.user_name"""

_PROCESS_ACTIVITY_CTE = f"""
    WITH {_PROCESSES_CTE},
    activity AS (
        SELECT p.hostname, p.snapshot, p.pid, p.status,
               if(p.cpu_ms > b.cpu_ms AND p.ts_ms > b.ts_ms,
                  {_round_to_tenth_sql("100 * (p.cpu_ms - b.cpu_ms) / (p.ts_ms - b.ts_ms)")}, 0) AS cpu_pct,
               greatest(coalesce(p.read_bytes + p.write_bytes - b.read_bytes - b.write_bytes, 0), 0) AS io_bytes,
               count(*) OVER (PARTITION BY p.hostname, p.snapshot) AS n_processes,
               count(*) OVER (PARTITION BY p.hostname, p.snapshot, p.status) AS n_same_status
        FROM processes p LEFT JOIN processes b
          ON b.hostname = p.hostname AND b.pid = p.pid AND b.turn = p.turn - 1)"""

PROCESS_ACTIVITY_REPORT = f"{_PROCESS_ACTIVITY_CTE} SELECT * EXCLUDE (n_processes, n_same_status) FROM activity"

TOP_PROCESSES = f"""{_PROCESS_ACTIVITY_CTE},
    ranked AS (
        SELECT *, 'cpu' AS ranking, row_number() OVER (PARTITION BY hostname, snapshot ORDER BY cpu_pct DESC, pid) AS r
        FROM activity
        UNION ALL
        SELECT *, 'io', row_number() OVER (PARTITION BY hostname, snapshot ORDER BY io_bytes DESC, pid) FROM activity)
    SELECT hostname, snapshot, ranking, r::INTEGER AS position, pid, status, cpu_pct, io_bytes, n_processes,
           n_same_status
    FROM ranked WHERE r <= 5"""

_THREAD_COUNTS_SQL = ", ".join(
    f"coalesce(len(list_filter(thread_states, lambda s: s = '{state.upper()}')), 0) AS threads_{state}"
    for state in (
        "new",
        "runnable",
        "blocked",
        "waiting",
        "timed_waiting",
        "terminated",
    )
)

JVM_SUMMARY = f"""
    SELECT DISTINCT hostname, snapshot, pid, ts_ms, {_THREAD_COUNTS_SQL},
           coalesce({_list_sum_sql("collectors", "collections")}, 0) AS gc_count,
           coalesce({_list_sum_sql("collectors", "time_ms")}, 0) AS gc_time_ms
    FROM process_samples WHERE thread_states IS NOT NULL OR collectors IS NOT NULL"""

LOST_CONTAINER_REPORT = f"""
    WITH beats AS (
        SELECT *, count(*) FILTER (op <> 'ping') OVER w AS life,
               coalesce(lead(ts_ms) OVER w, (SELECT max(ts_ms) FROM heartbeats)) AS next_ms
        FROM (SELECT DISTINCT * FROM heartbeats WHERE op IN ('register', 'ping', 'unregister'))
        WINDOW w AS (PARTITION BY member_id ORDER BY ts_ms, seq)),
    expiries AS (
        SELECT member_id, min(ts_ms + 600000) FILTER (next_ms > ts_ms + 600000) AS deadline_ms
        FROM beats GROUP BY member_id, life HAVING bool_or(op = 'register')),
    runs AS (
        SELECT s.record_id AS container_id, s.node_id, s.application_id, s.attempt_id, a.user_name, s.memory_mb,
               s.start_ms, coalesce(f.finish_ms, z.finish_ms) AS end_ms,
               unnest(['node', 'attempt']) AS cause, unnest([s.node_id, s.attempt_id]) AS member_id
        FROM {records("container", "start")} s
        LEFT JOIN {records("container", "finish")} f ON f.record_id = s.record_id
        LEFT JOIN {records("application", "start")} a ON a.record_id = s.application_id
        LEFT JOIN {records("application", "finish")} z ON z.record_id = s.application_id
        WHERE s.start_ms > 0)
    SELECT container_id, cause, deadline_ms, node_id, application_id, attempt_id, user_name, memory_mb, start_ms
    FROM runs JOIN expiries USING (member_id)
    WHERE deadline_ms >= start_ms AND (end_ms IS NULL OR deadline_ms < end_ms)
    QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY deadline_ms, cause DESC) = 1"""
