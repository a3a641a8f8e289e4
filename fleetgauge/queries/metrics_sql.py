"""DuckDB SQL equivalents of the metric reports."""

from fleetgauge.queries import NOW_MS

_SERIES_KEYS_SQL = "metric_name, hostname, app_id, instance_id"
_CLUSTER_KEYS_SQL = "metric_name, app_id, instance_id"


def period_start_sql(time_expr: str, period_ms: int) -> str:
    """Return SQL for the start of the epoch-aligned period containing ``time_expr``."""
    return f"({time_expr} - (({time_expr} % {period_ms}) + {period_ms}) % {period_ms})"


def points(table: str = "metric_records") -> str:
    """Return SQL that explodes batches into valid samples with their array position ``pos``, keeping duplicates."""
    return f"""(
        SELECT * EXCLUDE (points, p), p.ts_ms, p.value
        FROM (SELECT *, unnest(points) AS p, generate_subscripts(points, 1) AS pos FROM {table})
        WHERE p.ts_ms IS NOT NULL AND isfinite(p.value))"""


def samples(table: str = "metric_records", condition: str = "true") -> str:
    return f"""(
        SELECT * FROM {points(table)} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEYS_SQL}, ts_ms ORDER BY received_ms DESC, pos DESC, seq DESC) = 1)"""


def _slices_sql(condition: str = "true") -> str:
    return f"""(
        SELECT {_CLUSTER_KEYS_SQL}, slice_ms, sum(v) AS metric_sum, count(*) AS hosts_count,
               max(v) AS metric_max, min(v) AS metric_min, sum(plain) AS plain_sum
        FROM (SELECT {_SERIES_KEYS_SQL}, {period_start_sql("ts_ms", 15000)} AS slice_ms, avg(value) AS plain,
                     list_reduce(list(value ORDER BY ts_ms), lambda a, x: (a + x) / 2) AS v
              FROM {samples(condition=condition)} GROUP BY {_SERIES_KEYS_SQL}, slice_ms)
        GROUP BY ALL)"""


def _cluster_hourly_sql(condition: str) -> str:
    return f"""
        SELECT {_CLUSTER_KEYS_SQL}, {period_start_sql("slice_ms", 3600000)} AS hour_ms, count(*) AS n_slices,
               avg(metric_sum / hosts_count) AS metric_avg, max(metric_max) AS metric_max,
               min(metric_min) AS metric_min
        FROM {_slices_sql(condition)} GROUP BY ALL"""


_ON_TIME_PREDICATE = (
    f"{period_start_sql('ts_ms', 120000)} = {period_start_sql('received_ms', 120000)}"
)
_WITHIN_ALLOWED_LATENESS_PREDICATE = "received_ms - ts_ms BETWEEN 0 AND 120000"

CLUSTER_ROLLUP_BACKFILL = f"SELECT * FROM {_slices_sql()}"
CLUSTER_ROLLUP_CYCLES = (
    f"SELECT * EXCLUDE (plain_sum) FROM {_slices_sql(_ON_TIME_PREDICATE)}"
)
CLUSTER_ROLLUP_STREAM = f"SELECT * EXCLUDE (plain_sum) FROM {_slices_sql(_WITHIN_ALLOWED_LATENESS_PREDICATE)}"
CLUSTER_HOURLY_ROLLUP = _cluster_hourly_sql("true")
CLUSTER_HOURLY_STREAM = _cluster_hourly_sql(_WITHIN_ALLOWED_LATENESS_PREDICATE)


def _host_hourly_sql(avg_expr: str) -> str:
    return f"""
        WITH kept AS (FROM {points()} QUALIFY row_number() OVER (PARTITION BY seq, ts_ms ORDER BY pos DESC) = 1),
        batches AS (
            SELECT seq, {_SERIES_KEYS_SQL}, received_ms, avg(value) AS mean, max(value) AS high, min(value) AS low
            FROM kept GROUP BY ALL)
        SELECT {_SERIES_KEYS_SQL}, {period_start_sql("received_ms", 3600000)} AS hour_ms, count(*) AS n_batches,
               {avg_expr} AS metric_avg, max(high) AS metric_max, min(low) AS metric_min
        FROM batches GROUP BY {_SERIES_KEYS_SQL}, hour_ms"""


HOST_HOURLY_ROLLUP = _host_hourly_sql("avg(mean)")
HOST_HOURLY_STREAM = HOST_HOURLY_ROLLUP
HOST_HOURLY_PAIRWISE = _host_hourly_sql(
    "list_reduce(list(mean ORDER BY received_ms, mean), lambda a, x: (a + x) / 2, 0e0)"
)

METRIC_RETENTION = f"""
    WITH samples AS {points()},
    tiers(tier, days, t) AS (
        SELECT 'raw', 1, received_ms FROM metric_records
        UNION ALL SELECT 'slices', 30, t
            FROM (SELECT DISTINCT {_CLUSTER_KEYS_SQL}, {period_start_sql("ts_ms", 15000)} AS t FROM samples)
        UNION ALL SELECT 'cluster_hourly', 365, t
            FROM (SELECT DISTINCT {_CLUSTER_KEYS_SQL}, {period_start_sql("ts_ms", 3600000)} AS t FROM samples)
        UNION ALL SELECT 'host_hourly', 30, t
            FROM (SELECT DISTINCT {_SERIES_KEYS_SQL}, {period_start_sql("received_ms", 3600000)} AS t FROM samples))
    SELECT tier, {period_start_sql("t", 86400000)} AS day_ms,
           count(*) FILTER (t >= {NOW_MS} - days::BIGINT * 86400000) AS n_kept,
           count(*) FILTER (t < {NOW_MS} - days::BIGINT * 86400000) AS n_expired
    FROM tiers GROUP BY ALL"""

_SERIES_METADATA_CTE = f"""labelled AS (
    SELECT *, min(received_ms) OVER series AS first_received, min(start_ms) OVER series AS first_start
    FROM kept WINDOW series AS (PARTITION BY {_SERIES_KEYS_SQL}))"""

METRIC_QUERY_HOST = f"""
    WITH kept AS (
        SELECT * FROM metric_records
        WHERE metric_name IN ('sched.QueueStats.AllocatedMB', 'sched.QueueStats.AppsRunning',
                              'sched.QueueStats.AppsSubmitted', 'sched.QueueStats.PendingMB')
          AND hostname = 'head-01.grid.example' AND app_id = 'manager'
          AND received_ms >= 1727997000000 AND received_ms < 1728006000000
        ORDER BY metric_name, received_ms, instance_id NULLS FIRST LIMIT 5760),
    {_SERIES_METADATA_CTE}
    SELECT {_SERIES_KEYS_SQL}, ts_ms, value, first_received AS received_ms, first_start AS start_ms
    FROM {samples("labelled")}"""

METRIC_QUERY_CLUSTER = f"""
    SELECT {_CLUSTER_KEYS_SQL}, slice_ms AS ts_ms, metric_sum / hosts_count AS value
    FROM {_slices_sql()}
    WHERE app_id = 'host' AND slice_ms >= 1727996400000 AND slice_ms < {NOW_MS}
    ORDER BY metric_name, slice_ms, instance_id NULLS FIRST LIMIT 5760"""

METRIC_QUERY_SINGLE = f"""
    WITH kept AS (
        SELECT * FROM metric_records
        WHERE metric_name = 'load_one' AND app_id = 'host'
          AND received_ms >= 1727996400000 AND received_ms < {NOW_MS}
        ORDER BY received_ms, hostname NULLS FIRST, instance_id NULLS FIRST LIMIT 5760),
    {_SERIES_METADATA_CTE},
    merged AS (
        SELECT ts_ms, value, (
            SELECT l FROM labelled l ORDER BY received_ms, hostname NULLS FIRST, instance_id NULLS FIRST LIMIT 1
        ) AS head
        FROM {samples("labelled")}
        QUALIFY row_number() OVER (
            PARTITION BY ts_ms ORDER BY first_received DESC, hostname DESC NULLS LAST, instance_id DESC NULLS LAST) = 1)
    SELECT head.metric_name, head.hostname, head.app_id, head.instance_id, head.first_start AS start_ms, ts_ms, value
    FROM merged"""

SERIES_MERGE = f"""
    WITH heads AS (
        SELECT {_SERIES_KEYS_SQL}, count(*) AS n_batches, min(received_ms) AS received_ms, min(start_ms) AS start_ms
        FROM metric_records GROUP BY ALL),
    merged AS (
        SELECT [{_SERIES_KEYS_SQL}] AS series, count(*) AS n, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
               arg_max(value, ts_ms) AS last_value, sum(value) AS value_sum
        FROM {samples()} GROUP BY ALL)
    SELECT heads.*, coalesce(n, 0) AS n_samples, first_ms, last_ms, last_value, value_sum
    FROM heads LEFT JOIN merged ON series IS NOT DISTINCT FROM [{_SERIES_KEYS_SQL}]"""

LATE_SAMPLE_SPLIT = f"""
    SELECT {_SERIES_KEYS_SQL}, cycle_ms,
           count(*) FILTER (ts_ms >= cycle_ms AND ts_ms < cycle_ms + 120000) AS n_on_time,
           count(*) FILTER (ts_ms < cycle_ms) AS n_late,
           count(*) FILTER (ts_ms >= cycle_ms + 120000) AS n_early,
           max(received_ms - ts_ms) FILTER (ts_ms < cycle_ms) AS max_delay_ms
    FROM (SELECT *, {period_start_sql("received_ms", 120000)} AS cycle_ms FROM {points()}) GROUP BY ALL"""

METRIC_NAME_FILTER = r"""
    WITH names AS (
        SELECT metric_name, count(*) AS n_batches, sum(coalesce(len(points), 0))::BIGINT AS n_points
        FROM metric_records GROUP BY ALL)
    SELECT 'only' AS filter_name, * FROM names WHERE regexp_full_match(metric_name, '(?s)(cpu|mem)_.*')
    UNION ALL SELECT 'except', * FROM names WHERE NOT regexp_full_match(metric_name, '(?s)[^a-k].*\..*')
    UNION ALL SELECT 'both', * FROM names
        WHERE regexp_full_match(metric_name, '(?s)jvm\..*\.Gc.ount') OR NOT starts_with(metric_name, 'jvm.')
    UNION ALL SELECT 'regex', * FROM names WHERE regexp_full_match(metric_name, '(bytes|pkts)_(in|out)|load')"""

CUSTOM_PERIOD_ROLLUP = f"""
    WITH placed AS (SELECT metric_name, app_id, {period_start_sql("ts_ms", 300000)} AS period_ms, value FROM {samples()}),
    centred AS (SELECT *, median(value) OVER (PARTITION BY metric_name, app_id, period_ms) AS middle FROM placed)
    SELECT metric_name, app_id, period_ms, count(*) AS n_samples, max(value) - min(value) AS value_range,
           median(abs(value - middle)) AS median_deviation
    FROM centred GROUP BY ALL"""

_MATCHING_NODES_SQL = (
    "FROM cluster_nodes n WHERE (n.hostname = s.hostname OR n.ip = s.hostname)"
)
_RACK_LOOKUP_SQL = f"coalesce((SELECT n.rack {_MATCHING_NODES_SQL} ORDER BY n.node_id LIMIT 1), '/default-rack')"

HOST_ADMISSION = f"""
    WITH s AS (SELECT hostname, count(*) AS n_batches FROM metric_records WHERE hostname IS NOT NULL GROUP BY ALL),
    aliases(sender, alias) AS (
        SELECT hostname, hostname FROM s
        UNION SELECT hostname, ip FROM cluster_nodes
        UNION SELECT ip, hostname FROM cluster_nodes)
    SELECT hostname, n_batches,
           (NOT EXISTS (FROM cluster_nodes)
            OR EXISTS (FROM aliases JOIN cluster_nodes n ON alias = n.hostname WHERE sender = s.hostname))
           AND NOT EXISTS (FROM aliases JOIN cluster_nodes n ON alias = n.ip
                           WHERE sender = s.hostname AND n.state = 'DECOMMISSIONED') AS admitted,
           {_RACK_LOOKUP_SQL} AS rack
    FROM s"""

RACK_HOURLY_LOAD = f"""
    WITH s AS (
        SELECT hostname, metric_name, {period_start_sql("ts_ms", 3600000)} AS hour_ms, avg(value) AS value
        FROM {samples()} WHERE app_id = 'host' AND hostname IS NOT NULL GROUP BY ALL),
    placed AS (SELECT *, {_RACK_LOOKUP_SQL} AS rack FROM s WHERE NOT EXISTS ({_MATCHING_NODES_SQL} AND n.state = 'DECOMMISSIONED'))
    SELECT rack, metric_name, hour_ms, count(*) AS n_hosts, avg(value) AS metric_avg,
           max(value) AS metric_max, min(value) AS metric_min
    FROM placed GROUP BY ALL"""

_READ_HOUR_RANGE_SQL = "BETWEEN 1727998200000 AND 1728001799999"
METRIC_STORE_READ = f"""
    SELECT 'hosts' AS request, {_SERIES_KEYS_SQL}, ts_ms, value FROM {samples(condition=f"received_ms {_READ_HOUR_RANGE_SQL}")}
    UNION ALL
    SELECT 'cluster', metric_name, NULL, app_id, instance_id, slice_ms, metric_sum / hosts_count
    FROM {_slices_sql()} WHERE slice_ms {_READ_HOUR_RANGE_SQL}"""

# Unpivot the host samples and keep the latest finite value per series and timestamp.
HOST_POINTS_SQL = """(
    WITH wide AS (
        SELECT seq, ts_ms, hostname, lower(split_part(app_instance, '_', 1)) AS app_id,
               nullif(split_part(app_instance, '_', 2), '') AS instance_id, COLUMNS('^(cpu|mem)_')::DOUBLE,
               if(regexp_full_match(load_one, '[-+0-9.eE]+'), try_cast(load_one AS DOUBLE), NULL) AS load_one
        FROM host_samples)
    SELECT metric_name, hostname, app_id, instance_id, ts_ms, arg_max(reading, seq) AS value
    FROM (UNPIVOT wide ON COLUMNS('^(cpu|mem|load)_') INTO NAME metric_name VALUE reading)
    WHERE isfinite(reading) GROUP BY ALL)"""

TELEMETRY_END_TO_END_STREAM = f"""
    WITH recorded AS (
        SELECT array_to_string([context, record_name] || list_transform(
                   list_filter(tags, lambda t: t.name NOT IN ('Context', 'Hostname') AND t.value IS NOT NULL),
                   lambda t: t.name || '=' || t.value) || [m.name], '.') AS metric_name,
               hostname, lower(app_id) AS app_id, NULL::VARCHAR AS instance_id, ts_ms, m.value, seq, pos
        FROM (SELECT *, unnest(metrics) AS m, generate_subscripts(metrics, 1) AS pos FROM source_records)
        WHERE isfinite(m.value)),
    sent AS (
        FROM {HOST_POINTS_SQL}
        UNION ALL SELECT {_SERIES_KEYS_SQL}, ts_ms, last(value ORDER BY seq, pos) FROM recorded GROUP BY ALL)
    SELECT {_CLUSTER_KEYS_SQL}, slice_ms, count(*) AS hosts_count, avg(v) AS value
    FROM (SELECT {_SERIES_KEYS_SQL}, {period_start_sql("ts_ms", 15000)} AS slice_ms,
                 list_reduce(list(value ORDER BY ts_ms), lambda a, x: (a + x) / 2) AS v
          FROM sent GROUP BY {_SERIES_KEYS_SQL}, slice_ms)
    GROUP BY ALL"""
