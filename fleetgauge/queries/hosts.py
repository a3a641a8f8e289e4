"""Reports on hosts, their processes and their heartbeats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import array_sum
from fleetgauge.functions.times import MINUTE_MS
from fleetgauge.jobs.exports import emit_host_envelopes
from fleetgauge.operators.history import merge_lifecycle
from fleetgauge.operators.hosts import cpu_utilization, network_rates, utilization
from fleetgauge.operators.liveness import expiries, find_lost_containers, track_members
from fleetgauge.operators.process_trees import build_container_trees
from fleetgauge.operators.processes import (
    heaviest_processes,
    jvm_totals,
    find_memory_breaches,
    memory_utilization,
    process_activity,
    tree_cpu_time,
    tree_memory,
)
from fleetgauge.schemas import SERIES_KEYS
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.metric_json import parse_envelopes
from fleetgauge.streaming.liveness import stream_expiries
from fleetgauge.streaming.replay import replay


def host_monitor_emit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the host monitor's envelopes, parse them as the collector does and summarize each series."""
    fragments = parse_envelopes(
        emit_host_envelopes(spark, data_dir, new_scratch_path(spark, "monitor"))
    )
    return fragments.groupBy(*SERIES_KEYS, "start_ms").agg(
        F.sum(F.array_size("points")).alias("n_samples"),
        F.sum(array_sum("points.value", "double")).alias("value_sum"),
        F.max(F.array_max("points"))["value"].alias("last_value"),
    )


def host_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disk, network and memory totals for each host sample."""
    return utilization(load_table(spark, data_dir, "host_samples"))


def host_cpu_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU utilization percentages between consecutive samples of each host."""
    return cpu_utilization(load_table(spark, data_dir, "host_samples"))


def network_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte deltas and rates between consecutive samples of each network device."""
    return network_rates(load_table(spark, data_dir, "host_samples"))


def process_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processes in each container's process tree with their parent PID, command and depth."""
    return build_container_trees(
        load_table(spark, data_dir, "process_samples"), ["ppid", "command"]
    )


def container_tree_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return virtual, resident and mapped memory per container and snapshot."""
    return tree_memory(load_table(spark, data_dir, "process_samples"))


def container_cpu_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative CPU time per container and snapshot."""
    return tree_cpu_time(load_table(spark, data_dir, "process_samples"))


def container_memory_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first snapshot in which each container exceeded its memory limit."""
    memory_usage = tree_memory(
        load_table(spark, data_dir, "process_samples"), with_mappings=False
    )
    return find_memory_breaches(
        memory_usage,
        merge_lifecycle(load_table(spark, data_dir, "history_events"), "container"),
    )


def container_memory_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare allocated memory with peak usage per queue and user."""
    start_events = load_table(spark, data_dir, "history_events").where(
        F.col("phase") == "start"
    )
    samples = load_table(spark, data_dir, "process_samples")
    return memory_utilization(
        samples,
        merge_lifecycle(start_events, "container"),
        merge_lifecycle(start_events, "application"),
    )


def process_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each process's CPU percentage and I/O bytes since its host's previous snapshot."""
    return process_activity(load_table(spark, data_dir, "process_samples"))


def top_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five processes by CPU and by I/O in each snapshot."""
    return heaviest_processes(load_table(spark, data_dir, "process_samples"), 5)


def jvm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return thread counts by state and garbage collection totals for each sampled JVM."""
    return jvm_totals(load_table(spark, data_dir, "process_samples"))


def heartbeat_expiry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of over five minutes in the stored heartbeats with a single batch job."""
    return expiries(track_members(load_table(spark, data_dir, "heartbeats")))


def heartbeat_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heartbeat gaps of over five minutes with the streaming monitor, restarting halfway."""
    output_path = new_scratch_path(spark, "liveness")
    for batch in replay(load_table(spark, data_dir, "heartbeats"), ["ts_ms", "seq"]):
        expiry_table = stream_expiries(spark, batch.inbox, output_path)
    return expiry_table.read()


def lost_container_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return containers that were running when their node or application master hit a ten-minute heartbeat timeout."""
    timeouts = expiries(
        track_members(
            load_table(spark, data_dir, "heartbeats"), timeout_ms=10 * MINUTE_MS
        )
    )
    history = load_table(spark, data_dir, "history_events")
    return find_lost_containers(
        merge_lifecycle(history, "container"),
        merge_lifecycle(history, "application"),
        timeouts,
    )
