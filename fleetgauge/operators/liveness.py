"""Member liveness tracking based on heartbeats.

A session starts with ``register`` and is renewed by each ``ping``. It expires at the first heartbeat gap longer than
the timeout, unless ``unregister`` or another ``register`` ends it first. The latest heartbeat across all members is
treated as the current time.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE_MS
from fleetgauge.operators.keyed import asof_join
from fleetgauge.plans.hot_keys import MAX_ROWS_IN_TASK, apply_by_group_size
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.picking import first_per_key
from fleetgauge.plans.running import (
    NearestNonNull,
    RunningSum,
    running,
    running_unsplit,
)
from fleetgauge.plans.staging import materialize

TIMEOUT_MS = 5 * MINUTE_MS
EXPIRY_COLUMNS = ("member_id", "last_contact_ms", "deadline_ms", "n_pings")


def _with_session_context(
    messages: DataFrame, run: Callable[..., DataFrame]
) -> DataFrame:
    """Deduplicate messages and add the session, the member's cumulative ping count and the next message's timestamp."""
    op = F.col("op")
    deduplicated = messages.groupBy("member_id", "ts_ms", "seq").agg(
        F.bool_or(op == "register").alias("begins"),
        F.bool_and(op == "ping").alias("renews"),
        F.max("pings").alias("pings"),
    )
    return run(
        deduplicated,
        ["member_id"],
        ["ts_ms", "seq"],
        life=NearestNonNull(F.when(~F.col("renews"), F.struct("seq", "begins"))),
        pings_so_far=RunningSum("pings"),
        next_ms=NearestNonNull("ts_ms", inclusive=False, backward=True),
    )


def track_members(
    heartbeats: DataFrame,
    timeout_ms: int = TIMEOUT_MS,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Sessionize heartbeats and return one row per session that has ``expired`` or is still active."""
    op = F.col("op")
    messages = heartbeats.where(op.isin("register", "ping", "unregister"))
    messages = messages.select(
        "member_id", "ts_ms", "seq", "op", (op == "ping").cast("bigint").alias("pings")
    )

    def sessionize_small_groups(df: DataFrame) -> DataFrame:
        return _with_session_context(df.repartition("member_id"), running_unsplit)

    timed_out = (
        F.coalesce("next_ms", heartbeats.agg(F.max("ts_ms")).scalar())
        > F.col("ts_ms") + timeout_ms
    )
    session_end = F.when(
        F.col("expired") | F.col("next_ms").isNull(),
        F.struct("ts_ms", "seq", "pings_so_far", "expired"),
    )
    sessions = (
        apply_by_group_size(
            messages,
            ["member_id"],
            max_rows_in_task,
            sessionize_small_groups,
            partial(_with_session_context, run=running),
        )
        .where(F.col("life.begins"))
        .withColumn("expired", timed_out)
        .groupBy("member_id", "life")
        .agg(
            F.min(session_end).alias("last"),
            F.min(F.col("pings_so_far") - F.col("pings")).alias("earlier_pings"),
        )
    )
    return sessions.where(F.col("last").isNotNull()).select(
        "member_id",
        F.col("last.ts_ms").alias("last_contact_ms"),
        F.col("last.seq").alias("last_seq"),
        (F.col("last.ts_ms") + timeout_ms).alias("deadline_ms"),
        (F.col("last.pings_so_far") - F.col("earlier_pings")).alias("n_pings"),
        "last.expired",
    )


def expiries(sessions: DataFrame) -> DataFrame:
    """Return an expiry record for each expired session."""
    return sessions.where("expired").select(*EXPIRY_COLUMNS)


def find_lost_containers(
    containers: DataFrame, applications: DataFrame, expired_sessions: DataFrame
) -> DataFrame:
    """Find containers that were running when their ``node`` or ``attempt`` expired, recording which as the ``cause``.

    A container with a positive start time runs until its finish time (exclusive), falling back to its application's,
    or indefinitely if both are null. Only a member's first expiry at or after that start can be the cause, so an
    as-of join looks up just that one, however often the member expired. The earlier cause wins; ties go to the node.
    """
    app_info = applications.select(
        "application_id", "user_name", F.col("finish_ms").alias("application_end_ms")
    )
    started = null_safe_join(
        containers.where(F.col("start_ms") > 0), app_info, ["application_id"], "left"
    )
    detail_cols = [
        "node_id",
        "application_id",
        "attempt_id",
        "user_name",
        "memory_mb",
        "start_ms",
    ]
    members = F.explode(
        F.create_map(F.lit("node"), "node_id", F.lit("attempt"), "attempt_id")
    )
    end = F.coalesce("finish_ms", "application_end_ms").alias("end_ms")
    container_members = started.select(
        "container_id", *detail_cols, end, members.alias("cause", "member_id")
    )

    deadlines = materialize(
        expired_sessions.select("member_id", F.col("deadline_ms").alias("start_ms"))
    )
    candidates = null_safe_join(
        container_members,
        deadlines.select("member_id").distinct(),
        ["member_id"],
        "left_semi",
    )
    joined = asof_join(candidates, deadlines, "start_ms", by=["member_id"])
    deadline = F.col("deadline_ms")
    with_deadline = joined.withColumns(
        {
            "deadline_ms": F.col("after.start_ms"),
            "by_master": F.col("cause") == "attempt",
        }
    )
    lost = with_deadline.where(
        deadline.isNotNull() & (F.col("end_ms").isNull() | (deadline < F.col("end_ms")))
    )
    earliest = first_per_key(
        lost.drop("before", "after"), ["container_id"], ["deadline_ms", "by_master"]
    )
    return earliest.select("container_id", "cause", "deadline_ms", *detail_cols)
