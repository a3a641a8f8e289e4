"""Input table schemas. Timestamp columns named ``*_ms`` are epoch milliseconds in UTC."""

# A series is one metric from one sender. Host, app and instance are nullable, so key comparisons must be null-safe.
SERIES_KEYS = ("metric_name", "hostname", "app_id", "instance_id")
# Grouping keys for rolling up series across hosts.
CLUSTER_SERIES_KEYS = ("metric_name", "app_id", "instance_id")
ENTITY_KEYS = ("entity_type", "entity_id")

METRIC_RECORDS_SCHEMA = """
    seq bigint, metric_name string, hostname string, app_id string, instance_id string,
    received_ms bigint, start_ms bigint, points array<struct<ts_ms: bigint, value: double>>"""

COLLECTOR_POSTS_SCHEMA = (
    "post_id bigint, received_ms bigint, caller string, endpoint string, body string"
)

SOURCE_RECORDS_SCHEMA = """
    seq bigint, ts_ms bigint, hostname string, app_id string, source string, context string,
    record_name string, tags array<struct<name: string, value: string>>,
    metrics array<struct<name: string, kind: string, value_type: string, value: double>>"""

METRIC_UPDATES_SCHEMA = """
    seq bigint, ts_ms bigint, hostname string, record_name string,
    tags array<struct<name: string, value: string>>, metric string, op string, value bigint, op_count int"""

ENTITY_PUTS_SCHEMA = """
    seq bigint, inserted_ms bigint, caller string, entity_type string, entity_id string, start_ms bigint,
    events array<struct<ts_ms: bigint, event_type: string, info_json: string>>,
    related array<struct<entity_type: string, entity_id: string>>,
    primary_filters array<struct<name: string, value_json: string>>,
    other_info array<struct<name: string, value_json: string>>"""

HISTORY_EVENTS_SCHEMA = """
    seq bigint, level string, phase string, record_id string, application_id string, attempt_id string,
    attempt_no int, app_name string, app_type string, user_name string, queue string, tags array<string>,
    view_acl string, submit_ms bigint, start_ms bigint, finish_ms bigint, host string, rpc_port int,
    master_container_id string, tracking_url string, node_id string, memory_mb bigint, vcores bigint,
    priority int, exit_status int, state string, final_status string, diagnostics string"""

QUEUE_EVENTS_SCHEMA = """
    seq bigint, ts_ms bigint, queue string, user_name string, application_id string, op string,
    was_pending boolean, final_state string, containers int, memory_mb bigint, vcores bigint,
    capacity_pct double"""

CLUSTER_NODES_SCHEMA = """
    node_id string, hostname string, ip string, rack string, state string, http_address string,
    memory_mb bigint, vcores bigint"""

HEARTBEATS_SCHEMA = "seq bigint, ts_ms bigint, member_id string, op string"

HOST_SAMPLES_SCHEMA = """
    seq bigint, ts_ms bigint, hostname string, app_instance string,
    cpu_user double, cpu_system double, cpu_idle double, cpu_nice double, cpu_wio double,
    mem_total bigint, mem_free bigint, mem_buffered bigint, mem_cached bigint, load_one string,
    disks array<struct<mount: string, total: bigint, used: bigint, free: bigint>>,
    nics array<struct<device: string, bytes_in: bigint, bytes_out: bigint>>"""

PROCESS_SAMPLES_SCHEMA = """
    hostname string, snapshot bigint, pid bigint, ppid bigint, ts_ms bigint, command string, status string,
    container_id string, vmem bigint, rss bigint, cpu_ms bigint, read_bytes bigint, write_bytes bigint,
    mappings array<struct<perms: string, shared_dirty_kb: bigint, pss_kb: bigint,
                          private_dirty_kb: bigint, private_clean_kb: bigint>>,
    thread_states array<string>,
    collectors array<struct<name: string, collections: bigint, time_ms: bigint>>"""

LOG_FILES_SCHEMA = """
    path string, is_dir boolean, length bigint, modified_ms bigint, owner string, node_id string,
    container_id string, log_type string, content binary"""

INPUT_TABLE_SCHEMAS = {
    "metric_records": METRIC_RECORDS_SCHEMA,
    "collector_posts": COLLECTOR_POSTS_SCHEMA,
    "source_records": SOURCE_RECORDS_SCHEMA,
    "metric_updates": METRIC_UPDATES_SCHEMA,
    "entity_puts": ENTITY_PUTS_SCHEMA,
    "history_events": HISTORY_EVENTS_SCHEMA,
    "queue_events": QUEUE_EVENTS_SCHEMA,
    "cluster_nodes": CLUSTER_NODES_SCHEMA,
    "heartbeats": HEARTBEATS_SCHEMA,
    "host_samples": HOST_SAMPLES_SCHEMA,
    "process_samples": PROCESS_SAMPLES_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
}
