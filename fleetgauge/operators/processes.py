"""Resource usage metrics for processes and their containers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import size_or_zero, array_sum
from fleetgauge.functions.numbers import round_to_tenth, sum_or_zero, integer_divide
from fleetgauge.operators.process_trees import SNAPSHOT_KEY, build_container_trees
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.picking import first_per_key, top_n_per_key
from fleetgauge.plans.running import Balance, NearestNonNull, RunningSum, running
from fleetgauge.plans.staging import materialize

MIB = 1024**2
# A container's virtual memory limit is 2.1 times its physical memory limit.
VIRTUAL_MEMORY_RATIO_TENTHS = 21
# Shared read-only and shared read-execute mappings do not count toward a process's memory usage.
SHARED_PERMISSIONS = ("r--s", "r-xs")
THREAD_STATES = ("NEW", "RUNNABLE", "BLOCKED", "WAITING", "TIMED_WAITING", "TERMINATED")

_TREE_KEY = [*SNAPSHOT_KEY, "container_id"]


def _snapshot_block(snapshot_col: str = "snapshot") -> Column:
    """Return a block ID that partitions a host's history into blocks of at most 4,096 snapshots."""
    return F.shiftright(snapshot_col, 12)


def _with_previous(
    df: DataFrame, samples: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` for the same ``keys`` in the host's previous snapshot, or null.

    The lag is partitioned by snapshot block. The last snapshot of each block is replicated into the next block so
    that the lag works across block boundaries.
    """
    next_snapshots = running(
        samples.select(*SNAPSHOT_KEY).distinct(),
        ["hostname"],
        ["snapshot"],
        piece=_snapshot_block(),
        following=NearestNonNull("snapshot", inclusive=False, backward=True),
    )
    blocks = F.array_distinct(
        F.array_compact(F.array(_snapshot_block(), _snapshot_block("following")))
    )
    replicated = null_safe_join(df, next_snapshots, SNAPSHOT_KEY).withColumn(
        "block", F.explode(blocks)
    )
    window = Window.partitionBy(*keys, "hostname", "block").orderBy("snapshot")
    is_consecutive = F.lag("following").over(window) == F.col("snapshot")
    lagged = replicated.withColumn(
        "previous", F.when(is_consecutive, F.lag(F.struct(*columns)).over(window))
    )
    return lagged.where(F.col("block") == _snapshot_block()).drop("block", "following")


def _members_with_previous(
    samples: DataFrame, details: Sequence[str], lag_col: str
) -> DataFrame:
    members = materialize(build_container_trees(samples, details))
    return _with_previous(members, samples, ["container_id", "pid"], [lag_col])


def _mapped_bytes() -> Column:
    def mapping_usage_kb(mapping: Column) -> Column:
        private_kb = mapping["private_dirty_kb"] + mapping["private_clean_kb"]
        is_shared = F.lower(F.trim(mapping["perms"])).isin(*SHARED_PERMISSIONS)
        return F.when(is_shared, 0).otherwise(
            F.least(mapping["shared_dirty_kb"], mapping["pss_kb"]) + private_kb
        )

    return array_sum(F.transform("mappings", mapping_usage_kb)) * 1024


def _with_age(members: DataFrame) -> DataFrame:
    """Add ``age``: the number of consecutive snapshots, up to this one, in which the process was in its tree."""
    age_counter = Balance.entry(
        amount=F.lit(1).cast("bigint"), resets=F.col("previous").isNull()
    )
    with_counter = running(
        members,
        ["hostname", "container_id", "pid"],
        ["snapshot"],
        _snapshot_block(),
        age=age_counter,
    )
    return with_counter.withColumn("age", F.col("age.amount"))


def tree_memory(
    samples: DataFrame, older_than: int = 1, with_mappings: bool = True
) -> DataFrame:
    """Compute the memory usage of each container's process tree per snapshot.

    The ``aged_*`` columns only include processes that have been in the tree for more than ``older_than``
    consecutive snapshots of their host.
    """
    mapped_cols = ["mapped_rss"] if with_mappings else []
    enriched = (
        samples.withColumn("mapped_rss", _mapped_bytes()) if with_mappings else samples
    )
    members, is_aged = (
        _members_with_previous(enriched, ["vmem", "rss", *mapped_cols], "pid"),
        F.col("previous").isNotNull(),
    )
    if older_than != 1:
        members, is_aged = _with_age(members), F.col("age") > older_than
    return members.groupBy(*_TREE_KEY).agg(
        F.count("*").alias("n_processes"),
        *[F.sum(name).alias(name) for name in ("vmem", "rss")],
        *[
            sum_or_zero(F.when(is_aged, F.col(name))).alias(f"aged_{name}")
            for name in ("vmem", "rss")
        ],
        *[sum_or_zero(name).alias(name) for name in mapped_cols],
    )


def find_memory_breaches(memory_usage: DataFrame, containers: DataFrame) -> DataFrame:
    """Return the first snapshot in which each process tree exceeds its virtual or physical memory limit.

    Virtual memory is checked first. A new fork briefly doubles its parent's memory, so a tree may reach twice its
    limit as long as its aged processes stay within the limit.
    """

    def check_limit(kind: str, usage_col: str, limit: Column) -> Column:
        total_bytes = F.col(usage_col)
        aged_bytes = F.col(f"aged_{usage_col}")
        fields = [
            total_bytes.alias("used_bytes"),
            aged_bytes.alias("aged_bytes"),
            limit.alias("limit_bytes"),
        ]
        return F.when(
            (total_bytes > 2 * limit) | (aged_bytes > limit),
            F.struct(F.lit(kind).alias("kind"), *fields),
        )

    rss_limit = F.col("memory_mb") * MIB
    vmem_limit = integer_divide(
        rss_limit * VIRTUAL_MEMORY_RATIO_TENTHS
        - F.pmod(rss_limit * VIRTUAL_MEMORY_RATIO_TENTHS, F.lit(10)),
        10,
    )
    with_limits = null_safe_join(
        memory_usage, containers.select("container_id", "memory_mb"), ["container_id"]
    )
    breach = F.coalesce(
        check_limit("virtual", "vmem", vmem_limit),
        check_limit("physical", "rss", rss_limit),
    )
    breaches = with_limits.select(*_TREE_KEY, breach.alias("breach")).where(
        F.col("breach").isNotNull()
    )
    first_breaches = first_per_key(breaches, ["hostname", "container_id"], ["snapshot"])
    return first_breaches.select("hostname", "container_id", "snapshot", "breach.*")


def tree_cpu_time(samples: DataFrame) -> DataFrame:
    """Compute the CPU time of each process tree per snapshot. The running total includes exited processes."""
    cpu_delta = F.col("cpu_ms") - F.coalesce("previous.cpu_ms", F.lit(0))
    trees = (
        _members_with_previous(samples, ["cpu_ms"], "cpu_ms")
        .groupBy(*_TREE_KEY)
        .agg(
            F.sum(cpu_delta).alias("added_cpu_ms"), F.sum("cpu_ms").alias("live_cpu_ms")
        )
    )
    totals = running(
        trees,
        ["hostname", "container_id"],
        ["snapshot"],
        piece=_snapshot_block(),
        total_cpu_ms=RunningSum("added_cpu_ms"),
    )
    return totals.select(*_TREE_KEY, "added_cpu_ms", "total_cpu_ms", "live_cpu_ms")


def memory_utilization(
    samples: DataFrame, containers: DataFrame, applications: DataFrame
) -> DataFrame:
    """Compare the allocated memory of sampled containers with their peak usage, per queue and user."""
    trees = (
        build_container_trees(samples, ["rss"])
        .groupBy(*_TREE_KEY)
        .agg(F.sum("rss").alias("rss"))
    )
    peaks = trees.groupBy("container_id").agg(F.max("rss").alias("peak"))
    limits = containers.where(F.col("memory_mb") > 0).select(
        "container_id", "application_id", (F.col("memory_mb") * MIB).alias("limit")
    )
    owners = applications.select("application_id", "queue", "user_name")
    return (
        null_safe_join(
            peaks.join(limits, "container_id"), owners, ["application_id"], "left"
        )
        .groupBy("queue", "user_name")
        .agg(
            F.count("*").alias("n_containers"),
            F.sum("limit").alias("limit_bytes"),
            F.sum("peak").alias("peak_bytes"),
            (F.sum("peak") / F.sum("limit")).alias("used_ratio"),
            F.count_if(F.col("peak") > F.col("limit")).alias("n_over"),
        )
    )


def process_activity(samples: DataFrame) -> DataFrame:
    """Compute each process's CPU percentage and I/O bytes since the previous snapshot, or 0 if unknown."""

    def delta(name: str) -> Column:
        return F.col(name) - F.col("previous")[name]

    total_io_bytes = (F.col("read_bytes") + F.col("write_bytes")).alias("moved")
    processes = samples.select(
        *SNAPSHOT_KEY, "pid", "status", "ts_ms", "cpu_ms", total_io_bytes
    ).distinct()
    cpu_pct = F.when(
        (delta("cpu_ms") > 0) & (delta("ts_ms") > 0),
        round_to_tenth(delta("cpu_ms") / delta("ts_ms") * 100),
    )
    return _with_previous(
        processes, samples, ["pid"], ["ts_ms", "cpu_ms", "moved"]
    ).select(
        *SNAPSHOT_KEY,
        "pid",
        "status",
        cpu_pct.otherwise(0.0).alias("cpu_pct"),
        F.greatest(delta("moved"), F.lit(0)).alias("io_bytes"),
    )


def heaviest_processes(samples: DataFrame, top_n: int) -> DataFrame:
    """Return each snapshot's top processes by CPU and by I/O, with its total and same-status process counts."""
    activity = materialize(process_activity(samples))
    candidates = activity.withColumn("ranking", F.explode(F.lit(["cpu", "io"])))
    order_by = [
        F.when(F.col("ranking") == "cpu", F.col("cpu_pct")).desc(),
        F.when(F.col("ranking") == "io", F.col("io_bytes")).desc(),
        "pid",
    ]
    top_processes = top_n_per_key(
        candidates, [*SNAPSHOT_KEY, "ranking"], order_by, top_n
    )
    status_counts = activity.groupBy(*SNAPSHOT_KEY, "status").agg(
        F.count("*").alias("n_same_status")
    )
    process_counts = status_counts.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("n_same_status").alias("n_processes")
    )
    return null_safe_join(
        null_safe_join(top_processes, process_counts, SNAPSHOT_KEY),
        status_counts,
        [*SNAPSHOT_KEY, "status"],
    ).select(
        *SNAPSHOT_KEY,
        "ranking",
        "position",
        "pid",
        "status",
        "cpu_pct",
        "io_bytes",
        "n_processes",
        "n_same_status",
    )


def jvm_totals(samples: DataFrame) -> DataFrame:
    """Compute thread counts by state and garbage collection totals for each JVM sample."""

    def count_threads(state: str) -> Column:
        return size_or_zero(
            F.filter("thread_states", lambda thread_state: thread_state == state)
        ).cast("bigint")

    jvm_samples = samples.where(
        F.col("thread_states").isNotNull() | F.col("collectors").isNotNull()
    )
    return jvm_samples.select(
        *SNAPSHOT_KEY,
        "pid",
        "ts_ms",
        *[
            count_threads(state).alias(f"threads_{state.lower()}")
            for state in THREAD_STATES
        ],
        F.coalesce(array_sum("collectors.collections"), F.lit(0)).alias("gc_count"),
        F.coalesce(array_sum("collectors.time_ms"), F.lit(0)).alias("gc_time_ms"),
    ).distinct()
