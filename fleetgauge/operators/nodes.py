"""Node resource usage, rack placement and sender admission."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import sum_or_zero
from fleetgauge.functions.times import HOUR_MS, period_start
from fleetgauge.plans.joins import null_safe_join

DEFAULT_RACK = "/default-rack"
NODE_STATES = ("NEW", "RUNNING", "UNHEALTHY", "DECOMMISSIONED", "LOST", "REBOOTED")
# Nodes in these states are no longer reachable at their HTTP address.
INACTIVE_STATES = ("DECOMMISSIONED", "LOST", "REBOOTED")
# Exit statuses of a process terminated by SIGKILL and by SIGTERM.
KILLED_STATUSES = (137, 143)


def select_nodes(
    nodes: DataFrame, states: Sequence[str] = NODE_STATES, node_id: str | None = None
) -> DataFrame:
    """Return the nodes in any of ``states`` (case-insensitive). Inactive nodes get an empty HTTP address."""
    state = F.upper("state")
    matching_nodes = nodes.where(state.isin(*[name.upper() for name in states]))
    if node_id is not None:
        matching_nodes = matching_nodes.where(F.col("node_id") == node_id)
    address = F.when(state.isin(*INACTIVE_STATES), "").otherwise(F.col("http_address"))
    return matching_nodes.withColumn("http_address", address).fillna(
        {"rack": DEFAULT_RACK}
    )


def running_capacity(nodes: DataFrame, resource: str) -> Column:
    """Return the total ``memory_mb`` or ``vcores`` of the running nodes, as a scalar subquery."""
    return nodes.where(F.col("state") == "RUNNING").agg(sum_or_zero(resource)).scalar()


def with_node_usage(nodes: DataFrame, containers: DataFrame) -> DataFrame:
    """Add each node's container counts by outcome and its used and free memory. Idle nodes get zero usage."""
    status = F.col("exit_status")
    outcome = (
        F.when(~F.col("has_finish"), "running")
        .when(status == 0, "completed")
        .when(status.isin(*KILLED_STATUSES), "killed")
        .otherwise("failed")
    )
    aggregates = {
        "n_launched": F.count("*"),
        **{
            f"n_{name}": F.count_if(outcome == name)
            for name in ("running", "completed", "killed", "failed")
        },
        "used_mb": F.sum(F.when(~F.col("has_finish"), F.col("memory_mb"))),
    }
    usage = containers.groupBy("node_id").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    joined = nodes.join(usage, "node_id", "left").fillna(dict.fromkeys(aggregates, 0))
    return joined.withColumn("free_mb", F.col("memory_mb") - F.col("used_mb"))


def applications_by_node(containers: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the application state, container count and sorted container ids per node and given application."""
    assigned_containers = containers.where(F.col("node_id").isNotNull()).select(
        "node_id", "application_id", "container_id"
    )
    return (
        null_safe_join(
            assigned_containers,
            applications.select("application_id", F.upper("state").alias("state")),
            ["application_id"],
        )
        .groupBy("node_id", "application_id", "state")
        .agg(
            F.count("*").alias("n_containers"),
            F.sort_array(F.collect_list("container_id")).alias("container_ids"),
        )
    )


def _explode_host_aliases(nodes: DataFrame) -> DataFrame:
    """Return one row per node and alias (hostname or IP), with the alias in ``hostname`` and all in ``aliases``."""
    aliases = F.array_distinct(F.array_compact(F.array("hostname", "ip")))
    return nodes.select(
        "node_id",
        "rack",
        "state",
        aliases.alias("aliases"),
        F.explode(aliases).alias("hostname"),
    )


def host_placement(nodes: DataFrame) -> DataFrame:
    """Map each hostname or IP to the rack of its first node, flagged ``retired`` if any node is decommissioned."""
    return (
        _explode_host_aliases(nodes)
        .groupBy("hostname")
        .agg(
            F.min_by("rack", "node_id").alias("rack"),
            F.bool_or(F.col("state") == "DECOMMISSIONED").alias("retired"),
        )
    )


def with_rack(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``rack`` and ``retired`` by joining on ``hostname``. Unknown hosts get the default rack."""
    return null_safe_join(df, host_placement(nodes), ["hostname"], "left").fillna(
        {"rack": DEFAULT_RACK, "retired": False}
    )


def with_sender_admission(
    senders: DataFrame, nodes: DataFrame, include: DataFrame, exclude: DataFrame
) -> DataFrame:
    """Add ``admitted`` and ``rack`` to rows with a ``hostname``.

    ``include`` and ``exclude`` each have one column of hostnames or IPs. A host is admitted if its own name or any
    alias of its nodes is included and none is excluded. An empty include list includes every host.
    """

    def tag_entries(host_list: DataFrame, included: bool) -> DataFrame:
        return (
            host_list.toDF("alias")
            .dropna()
            .distinct()
            .withColumn("included", F.lit(included))
        )

    rules = tag_entries(include, True).unionByName(tag_entries(exclude, False))
    aliases = (
        _explode_host_aliases(nodes)
        .select("hostname", F.explode("aliases").alias("alias"))
        .distinct()
    )
    host_rules = (
        null_safe_join(aliases, rules, ["alias"])
        .drop("alias")
        .unionByName(rules.toDF("hostname", "included"))
    )
    admissions = host_rules.groupBy("hostname").agg(
        F.bool_and("included").alias("admitted")
    )
    admit_by_default = include.dropna().agg(F.count("*") == 0).scalar()
    joined = null_safe_join(senders, admissions, ["hostname"], "left")
    return with_rack(
        joined.withColumn("admitted", F.coalesce("admitted", admit_by_default)), nodes
    ).drop("retired")


def rack_hourly(samples: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the mean, max and min of hourly host means per rack, metric and hour, excluding retired hosts."""
    hourly_host_means = samples.groupBy(
        "hostname", "metric_name", period_start("ts_ms", HOUR_MS).alias("hour_ms")
    ).agg(F.avg("value").alias("value"))
    return (
        with_rack(hourly_host_means, nodes)
        .where(~F.col("retired"))
        .groupBy("rack", "metric_name", "hour_ms")
        .agg(
            F.count("*").alias("n_hosts"),
            F.avg("value").alias("metric_avg"),
            F.max("value").alias("metric_max"),
            F.min("value").alias("metric_min"),
        )
    )
