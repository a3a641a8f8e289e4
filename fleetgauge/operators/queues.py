"""Aggregations of scheduler events at the queue, user and cluster level.

Every metric is a signed sum of events. Events are pre-aggregated per queue and only the partial sums are rolled
up to ancestor queues, which keeps the root queue from becoming a hot key.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import path_prefixes
from fleetgauge.functions.numbers import ratio_or_zero, sum_or_zero, integer_divide
from fleetgauge.functions.times import HOUR_MS, MINUTE_MS, period_start
from fleetgauge.operators.nodes import running_capacity
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.ranking import with_descending_rank
from fleetgauge.plans.staging import materialize

APPLICATION_OPS = (
    "submit_app",
    "submit_attempt",
    "run_attempt",
    "finish_attempt",
    "finish_app",
    "move_from",
    "move_to",
)
RESOURCE_OPS = ("request", "cancel", "allocate", "release", "reserve", "unreserve")

_SIZE_COLUMNS = ("containers", "memory_mb", "vcores")


class Resources(NamedTuple):
    memory_mb: int
    vcores: int


def _distinct_events(events: DataFrame, ops: Sequence[str], *columns: str) -> DataFrame:
    """Return deduplicated events for the given operations, with null size columns filled with 0."""
    return (
        events.fillna(0, list(_SIZE_COLUMNS))
        .where(F.col("op").isin(*ops))
        .select("seq", "op", *columns)
        .distinct()
    )


def _sign(
    increment_ops: Sequence[str] = (), decrement_ops: Sequence[str] = ()
) -> Column:
    return (
        F.when(F.col("op").isin(*increment_ops), 1)
        .when(F.col("op").isin(*decrement_ops), -1)
        .otherwise(0)
        .cast("bigint")
    )


def _application_deltas() -> dict[str, Column]:
    attempt_delta = _sign(["move_to"], ["finish_attempt", "move_from"])
    was_pending = F.col("was_pending")
    final_state = F.col("final_state")
    finished_delta = _sign(["finish_app"])
    return {
        "submitted": _sign(["submit_app"]),
        "pending": _sign(["submit_attempt"], ["run_attempt"])
        + F.when(was_pending, attempt_delta).otherwise(0),
        "running": _sign(["run_attempt"])
        + F.when(was_pending, 0).otherwise(attempt_delta),
        "completed": F.when(final_state.isin("FAILED", "KILLED"), 0).otherwise(
            finished_delta
        ),
        "failed": F.when(final_state == "FAILED", finished_delta).otherwise(0),
        "killed": F.when(final_state == "KILLED", finished_delta).otherwise(0),
    }


def _resource_deltas() -> dict[str, Column]:
    allocated_from_pending = F.when(
        F.col("was_pending"), _sign(["allocate"])
    ).otherwise(0)
    signs = {
        "pending": _sign(["request"], ["cancel"]) - allocated_from_pending,
        "allocated": _sign(["allocate"], ["release"]),
        "reserved": _sign(["reserve"], ["unreserve"]),
    }
    per_container = {
        "containers": F.lit(1),
        "mb": F.col("memory_mb"),
        "vcores": F.col("vcores"),
    }
    return {
        f"{state}_{unit}": sign * F.col("containers") * size
        for state, sign in signs.items()
        for unit, size in per_container.items()
    }


def _sum_aggregates(columns: Mapping[str, Column | str]) -> list[Column]:
    return [sum_or_zero(column).alias(name) for name, column in columns.items()]


def _rollup_queue_hierarchy(
    events: DataFrame,
    deltas: Mapping[str, Column],
    extra_keys: Sequence[str] = (),
    per_user: bool = True,
) -> DataFrame:
    """Sum the deltas for each queue and all its ancestors. Rows with a null ``user_name`` hold the queue totals."""
    keys = ["queue", "user_name", *extra_keys] if per_user else ["queue", *extra_keys]
    partial_sums = (
        events.groupBy(*keys)
        .agg(*_sum_aggregates(deltas))
        .withColumn("queue", F.explode(path_prefixes("queue", ".")))
    )
    if per_user:
        partial_sums = partial_sums.withColumn(
            "user_name", F.explode(F.array_distinct(F.array("user_name", F.lit(None))))
        )
    return partial_sums.groupBy(*keys).agg(
        *_sum_aggregates({name: name for name in deltas})
    )


def application_counts(events: DataFrame) -> DataFrame:
    """Count applications by state for every queue and its ancestors, in total and per user."""
    app_events = _distinct_events(
        events, APPLICATION_OPS, "queue", "user_name", "was_pending", "final_state"
    )
    return _rollup_queue_hierarchy(app_events, _application_deltas())


def resource_timeline(events: DataFrame, period_ms: int = MINUTE_MS) -> DataFrame:
    """Compute pending, allocated and reserved resources at the end of each period in which they changed."""
    deltas = _resource_deltas()
    resource_events = _distinct_events(
        events,
        RESOURCE_OPS,
        "ts_ms",
        "queue",
        "user_name",
        "was_pending",
        *_SIZE_COLUMNS,
    )
    resource_events = resource_events.withColumn(
        "period_ms", period_start("ts_ms", period_ms)
    )
    period_deltas = _rollup_queue_hierarchy(resource_events, deltas, ["period_ms"])
    # After aggregation each queue and user has one row per period, so the time range bounds the partition size.
    cumulative_window = Window.partitionBy("queue", "user_name").orderBy("period_ms")
    return period_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in deltas}
    )


def _hourly_use_and_fraction(events: DataFrame) -> DataFrame:
    """Compute memory usage and fraction of parent capacity for each queue and hour with allocations or releases."""
    hourly = events.withColumn("hour_ms", period_start("ts_ms", HOUR_MS))
    allocation_events = _distinct_events(
        hourly, ["allocate", "release"], "hour_ms", "queue", "containers", "memory_mb"
    )
    usage_deltas = _rollup_queue_hierarchy(
        allocation_events,
        {"change": _resource_deltas()["allocated_mb"]},
        ["hour_ms"],
        per_user=False,
    )
    capacity_settings = (
        hourly.where(F.col("op") == "configure")
        .groupBy("queue", "hour_ms")
        .agg(
            F.max_by(
                F.coalesce(F.col("capacity_pct") / 100, F.lit(0.0)),
                F.struct("ts_ms", "seq"),
            ).alias("fraction")
        )
    )
    # After aggregation each queue has at most two rows per hour, and the setting row sorts before the usage row.
    cumulative_window = Window.partitionBy("queue").orderBy(
        "hour_ms", F.asc_nulls_first("change")
    )
    return (
        usage_deltas.unionByName(capacity_settings, allowMissingColumns=True)
        .withColumn("used_mb", F.sum("change").over(cumulative_window))
        .withColumn(
            "fraction",
            F.coalesce(
                F.last("fraction", ignorenulls=True).over(cumulative_window), F.lit(0.0)
            ),
        )
        .where(F.col("change").isNotNull())
    )


def capacity_report(events: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compare each queue's hourly memory usage with its limit.

    The limit is the cluster memory multiplied by the capacity fractions of the queue and all its ancestors.
    """
    hourly_usage = _hourly_use_and_fraction(events)
    fractions = hourly_usage.select(
        F.col("queue").alias("ancestor"), "hour_ms", "fraction"
    )
    with_ancestors = hourly_usage.select(
        "queue",
        "hour_ms",
        "used_mb",
        F.explode(path_prefixes("queue", ".")).alias("ancestor"),
    )
    report = (
        null_safe_join(with_ancestors, fractions, ["ancestor", "hour_ms"])
        .groupBy("queue", "hour_ms", "used_mb")
        .agg(F.product("fraction").alias("absolute_capacity"))
        .withColumn("cluster_mb", running_capacity(nodes, "memory_mb"))
    )
    limit_mb = F.col("cluster_mb") * F.col("absolute_capacity")
    return report.withColumns(
        {
            "used_pct": ratio_or_zero("used_mb", limit_mb) * 100,
            "cluster_pct": ratio_or_zero("used_mb", "cluster_mb") * 100,
            "headroom_mb": F.greatest(limit_mb - F.col("used_mb"), F.lit(0.0)),
        }
    ).drop("cluster_mb")


def cluster_overview(events: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row with cluster-wide application, container and memory totals, and node counts by state."""
    resource_deltas = _resource_deltas()
    deltas = {
        **{f"apps_{name}": delta for name, delta in _application_deltas().items()},
        **{
            f"containers_{state}": resource_deltas[f"{state}_containers"]
            for state in ("allocated", "reserved", "pending")
        },
        **{name: resource_deltas[name] for name in ("allocated_mb", "reserved_mb")},
    }
    node_states = {
        "active_nodes": "RUNNING",
        "lost_nodes": "LOST",
        "unhealthy_nodes": "UNHEALTHY",
        "decommissioned_nodes": "DECOMMISSIONED",
        "rebooted_nodes": "REBOOTED",
    }
    node_counts = F.struct(
        *[
            F.count_if(F.col("state") == state).alias(name)
            for name, state in node_states.items()
        ],
        F.count_if(F.col("state").isin(*node_states.values())).alias("total_nodes"),
    )
    unique_events = _distinct_events(
        events,
        APPLICATION_OPS + RESOURCE_OPS,
        "was_pending",
        "final_state",
        *_SIZE_COLUMNS,
    )
    return (
        unique_events.agg(*_sum_aggregates(deltas))
        .withColumn(
            "available_mb",
            F.greatest(
                running_capacity(nodes, "memory_mb") - F.col("allocated_mb"), F.lit(0)
            ),
        )
        .withColumn("total_mb", F.col("available_mb") + F.col("allocated_mb"))
        .withColumn("nodes", nodes.agg(node_counts).scalar())
        .select(*deltas, "available_mb", "total_mb", "nodes.*")
    )


def user_overview(events: DataFrame) -> DataFrame:
    """Compute each user's application, container and memory totals by state across all queues."""
    app_deltas = _application_deltas()
    resource_deltas = _resource_deltas()
    deltas = {
        **{f"apps_{name}": delta for name, delta in app_deltas.items()},
        "running_containers": resource_deltas["allocated_containers"],
        **{
            f"{state}_containers": resource_deltas[f"{state}_containers"]
            for state in ("reserved", "pending")
        },
        **{
            f"{state}_mb": resource_deltas[f"{state}_mb"]
            for state in ("allocated", "reserved", "pending")
        },
    }
    columns = ["user_name", "was_pending", "final_state", *_SIZE_COLUMNS]
    user_events = _distinct_events(
        events.dropna(subset="user_name"), APPLICATION_OPS + RESOURCE_OPS, *columns
    )
    return user_events.groupBy("user_name").agg(*_sum_aggregates(deltas))


def dominant_shares(
    events: DataFrame, nodes: DataFrame, consumer: str = "user_name"
) -> DataFrame:
    """Compute memory and vcore shares per user or queue, ranked by dominant (larger) share and by memory alone.

    A queue's usage includes that of all its descendants.
    """
    resource_deltas = _resource_deltas()
    deltas = {
        "used_mb": resource_deltas["allocated_mb"],
        "used_vcores": resource_deltas["allocated_vcores"],
    }
    allocation_events = _distinct_events(
        events.where(F.col(consumer).isNotNull()),
        ["allocate", "release"],
        consumer,
        *_SIZE_COLUMNS,
    )
    if consumer == "queue":
        usage = _rollup_queue_hierarchy(allocation_events, deltas, per_user=False)
    else:
        usage = allocation_events.groupBy(consumer).agg(*_sum_aggregates(deltas))
    shares = materialize(
        usage.withColumn(
            "memory_share",
            ratio_or_zero("used_mb", running_capacity(nodes, "memory_mb")),
        )
        .withColumn(
            "vcore_share",
            ratio_or_zero("used_vcores", running_capacity(nodes, "vcores")),
        )
        .withColumn("dominant_share", F.greatest("memory_share", "vcore_share"))
        .withColumn("lesser_share", F.least("memory_share", "vcore_share"))
    )
    rankings = {
        "share_rank": ["dominant_share", "lesser_share"],
        "memory_rank": ["used_mb"],
    }
    return with_descending_rank(shares, rankings).drop("lesser_share")


def request_sizes(
    events: DataFrame,
    minimum: Resources,
    maximum: Resources,
    step: Resources,
    node: Resources,
) -> DataFrame:
    """Sum the requested resources per queue, and the resources granted after applying the allocation limits.

    ``n_fit`` sums, over all requests, the number of containers that would fit on an empty node.
    """

    def normalize_request(resource: str) -> Column:
        min_size, max_size, step_size = (
            getattr(limit, resource) for limit in (minimum, maximum, step)
        )
        clamped = F.least(F.greatest(F.col(resource), F.lit(min_size)), F.lit(max_size))
        return F.least(
            integer_divide(clamped + (step_size - 1), step_size) * step_size,
            F.lit(max_size),
        )

    if min(*minimum, *maximum, *step) < 1:
        raise ValueError("allocation limits and steps must be at least 1")
    containers = F.col("containers").cast("bigint")
    containers_per_node = [
        integer_divide(F.lit(capacity), normalize_request(resource))
        for resource, capacity in node._asdict().items()
    ]
    totals = {
        "n_requests": F.lit(1),
        "n_containers": containers,
        "asked_mb": containers * F.col("memory_mb"),
        "asked_vcores": containers * F.col("vcores"),
        "granted_mb": containers * normalize_request("memory_mb"),
        "granted_vcores": containers * normalize_request("vcores"),
        "n_fit": F.least(containers, *containers_per_node),
    }
    requests = _distinct_events(
        events.where(containers > 0), ["request"], "queue", *_SIZE_COLUMNS
    )
    return requests.groupBy("queue").agg(*_sum_aggregates(totals))
