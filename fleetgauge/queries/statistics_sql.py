"""DuckDB SQL equivalents of the call latency, counter and gauge reports."""

from fleetgauge.queries.metrics_sql import period_start_sql

_CALL_SAMPLES_SQL = "(SELECT DISTINCT * FROM metric_updates WHERE op = 'sample' AND metric IS NOT NULL AND value IS NOT NULL)"

SAMPLE_STATISTICS = f"""
    SELECT hostname, record_name, metric, count(*) AS n_samples, avg(value) AS mean_value,
           coalesce(var_samp(value), 0) AS variance_value, coalesce(stddev_samp(value), 0) AS stddev_value,
           min(value) AS min_value, max(value) AS max_value
    FROM {_CALL_SAMPLES_SQL} GROUP BY ALL"""

_PERCENTILES_SQL = ", ".join(
    f"min(value) FILTER (100 * r >= {pct} * size) AS p{pct}"
    for pct in (50, 75, 90, 95, 99)
)

LATENCY_QUANTILES_EXACT = f"""
    SELECT record_name, metric, hour_ms, count(*) AS n_samples, {_PERCENTILES_SQL}
    FROM (SELECT *, row_number() OVER (PARTITION BY record_name, metric, hour_ms ORDER BY value) AS r,
                 count(*) OVER (PARTITION BY record_name, metric, hour_ms) AS size
          FROM (SELECT *, {period_start_sql("ts_ms", 3600000)} AS hour_ms FROM {_CALL_SAMPLES_SQL}))
    GROUP BY ALL"""

OPERATION_RATES = f"""
    WITH minutes AS (
        SELECT record_name, metric, {period_start_sql("ts_ms", 60000)} AS period_ms, sum(op_count)::BIGINT AS n_ops,
               sum(value)::BIGINT AS total_time, min(value // op_count) AS low, max(value // op_count) AS high
        FROM {_CALL_SAMPLES_SQL} WHERE op_count > 0 GROUP BY ALL)
    SELECT * EXCLUDE (low, high), total_time // n_ops AS avg_time, (sum(n_ops) OVER w)::BIGINT AS total_ops,
           min(low) OVER w AS min_time, max(high) OVER w AS max_time
    FROM minutes WINDOW w AS (PARTITION BY record_name, metric ORDER BY period_ms)"""

STAT_SNAPSHOTS = f"""
    WITH periods AS (
        SELECT hostname, record_name, metric, {period_start_sql("ts_ms", 10000)} AS period_ms, count(*) AS n,
               avg(value) AS period_mean, coalesce(stddev_samp(value), 0) AS period_stddev,
               min(value) AS period_min, max(value) AS period_max
        FROM {_CALL_SAMPLES_SQL} GROUP BY ALL),
    lifetime AS (
        SELECT hostname, record_name, metric, period_ms, (sum(n) OVER w)::BIGINT AS total_samples,
               period_mean, period_stddev, period_min, period_max,
               min(period_min) OVER w AS life_min, max(period_max) OVER w AS life_max
        FROM periods WINDOW w AS (PARTITION BY hostname, record_name, metric ORDER BY period_ms)),
    grid AS (
        SELECT hostname, record_name, metric,
               unnest(generate_series(min(period_ms), max(period_ms), 10000)) AS period_ms
        FROM periods GROUP BY hostname, record_name, metric)
    SELECT * FROM grid ASOF JOIN lifetime USING (hostname, record_name, metric, period_ms)"""

_REPLAYED_UPDATES_CTE = """
    WITH updates AS (
        SELECT DISTINCT seq, ts_ms, [ts_ms, seq] AS moment, hostname, record_name, metric, op, value,
               list_sort(list_distinct(list_transform(tags, lambda t: t.name || '=' || t.value))) AS tags
        FROM metric_updates),
    changes AS (
        SELECT c.*, count(r.seq) FILTER (r.moment < c.moment) AS life,
               min(r.ts_ms) FILTER (r.moment > c.moment) AS removed_ms
        FROM updates c LEFT JOIN (FROM updates WHERE op = 'remove') r
          ON r.hostname = c.hostname AND r.record_name = c.record_name AND list_has_all(c.tags, r.tags)
        WHERE c.op IN ('incr', 'decr', 'set') AND c.metric IS NOT NULL AND c.value IS NOT NULL
        GROUP BY ALL),
    stretches AS (
        SELECT *, count(*) FILTER (op = 'set') OVER (PARTITION BY hostname, record_name, tags, metric ORDER BY moment)
                  AS sets
        FROM changes),
    replayed AS (
        SELECT *, coalesce(array_to_string(tags, ','), '') AS tags_text,
               (sum(if(op = 'decr', -value, value)) OVER (
                   PARTITION BY hostname, record_name, tags, metric, life, sets ORDER BY moment))::BIGINT AS value_after
        FROM stretches)"""

RUNNING_VALUES = f"{_REPLAYED_UPDATES_CTE} SELECT seq, ts_ms, hostname, record_name, tags_text, metric, value_after FROM replayed"

VALUE_SNAPSHOTS = f"""{_REPLAYED_UPDATES_CTE},
    placed AS (SELECT *, {period_start_sql("ts_ms", 10000)} AS changed_ms FROM replayed),
    grid AS (
        SELECT hostname, record_name, tags_text, metric,
               unnest(generate_series(min(changed_ms), max(changed_ms), 10000)) AS period_ms
        FROM placed GROUP BY hostname, record_name, tags_text, metric),
    latest AS (
        SELECT * FROM grid JOIN placed USING (hostname, record_name, tags_text, metric) WHERE changed_ms <= period_ms
        QUALIFY row_number() OVER (
            PARTITION BY hostname, record_name, tags_text, metric, period_ms ORDER BY moment DESC) = 1)
    SELECT hostname, record_name, tags_text, metric, period_ms, value_after AS value, changed_ms = period_ms AS touched
    FROM latest WHERE removed_ms IS NULL OR removed_ms >= period_ms + 10000"""
