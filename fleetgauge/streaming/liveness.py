"""Streaming liveness monitor that tracks each live member as a state row with an event-time timeout.

A *run* is a sequence of one member's messages in which no gap exceeds the timeout. A member cannot expire within a
run, so it is fully described by its first and last message, its last ``register`` or ``unregister``, and the number of
pings after that. Only these pre-aggregated runs reach the state function, however many messages a member sends.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetgauge.operators.liveness import EXPIRY_COLUMNS, TIMEOUT_MS
from fleetgauge.sources.layouts import DatePartitioning
from fleetgauge.sources.table import Table
from fleetgauge.streaming.keyed_state import (
    iter_python_rows,
    reduce_ranges,
    set_event_time_timeout,
    with_timer_watermark,
)
from fleetgauge.streaming.runner import read_inbox_stream, run_stream

_OPS = ["ping", "register", "unregister"]
_PING, _REGISTER, _UNREGISTER = 1, 2, 3
_RUN_SCHEMA = "member_id string, first_ms long, first_seq long, last_ms long, last_seq long, op byte, n_pings long"
_SESSION_STATE_SCHEMA = "last_contact_ms bigint, last_seq bigint, n_pings bigint"
_EXPIRY_SCHEMA = (
    "member_id string, last_contact_ms bigint, deadline_ms bigint, n_pings bigint"
)


class _HeartbeatRun(NamedTuple):
    first_ms: int
    first_seq: int
    last_ms: int
    last_seq: int
    op: int
    n_pings: int


class _MemberSession(NamedTuple):
    last_contact_ms: int
    last_seq: int
    n_pings: int


def stream_expiries(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    timeout_ms: int = TIMEOUT_MS,
    every_seconds: int | None = None,
) -> Table:
    """Append a row for every registered member that sends no heartbeat for longer than the timeout.

    See :func:`detect_expired_members`. Files must reach the inbox in time order; rows within a micro-batch may be
    in any order.
    """
    expiry_table = Table(
        spark,
        f"{output_dir}/expiries",
        _EXPIRY_SCHEMA,
        layout=DatePartitioning("deadline_ms"),
    )
    expiries = detect_expired_members(
        read_inbox_stream(spark, inbox, "heartbeats"), timeout_ms
    )
    run_stream(
        expiries,
        f"{output_dir}/checkpoints/expiries",
        expiry_table.append,
        every_seconds=every_seconds,
    )
    return expiry_table


def detect_expired_members(
    heartbeats: DataFrame, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """Return a stream of member expiries from a stream of heartbeats.

    The watermark follows the latest heartbeat of any member, so an inactive member is reported without sending again.
    A micro-batch updates only members that have new messages or have timed out, and state is removed when a member
    expires or unregisters. A late run that ends before its member's last contact is ignored.
    """
    runs_by_member = with_timer_watermark(
        build_heartbeat_runs(heartbeats, timeout_ms), "last_ms"
    ).groupBy("member_id")
    update_state = partial(_update_member_state, timeout_ms)
    return runs_by_member.applyInPandasWithState(
        update_state,
        _EXPIRY_SCHEMA,
        _SESSION_STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def build_heartbeat_runs(
    heartbeats: DataFrame, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """Aggregate each member's messages into runs. Runs are also split at range partition boundaries.

    A message with an unknown op or a null member ID is treated as a ping with a null member ID, so it only advances
    the watermark.
    """
    op_code = F.array_position(F.lit(_OPS), F.col("op"))
    is_valid = (op_code > 0) & F.col("member_id").isNotNull()
    messages = heartbeats.select(
        F.when(is_valid, F.col("member_id")).alias("member_id"),
        "ts_ms",
        "seq",
        F.when(is_valid, op_code).otherwise(_PING).cast("byte").alias("op"),
    )
    return reduce_ranges(
        messages,
        ["member_id"],
        ["ts_ms", "seq"],
        partial(_collapse_into_runs, timeout_ms),
        _RUN_SCHEMA,
    )


def _collapse_into_runs(
    timeout_ms: int, messages: pa.Table, is_first: np.ndarray
) -> Iterator[dict]:
    timestamps, seqs, ops = (
        messages[name].to_numpy() for name in ("ts_ms", "seq", "op")
    )
    is_duplicate = (
        ~is_first & (timestamps == np.roll(timestamps, 1)) & (seqs == np.roll(seqs, 1))
    )
    first_indices = np.flatnonzero(
        is_first | (timestamps > np.roll(timestamps, 1) + timeout_ms)
    )
    last_indices = np.r_[first_indices[1:], len(timestamps)] - 1
    # Index of each run's last non-ping message, or of its first message if it contains only pings.
    op_indices = np.maximum(
        np.maximum.accumulate(np.arange(len(ops)) * (ops != _PING))[last_indices],
        first_indices,
    )
    ping_prefix_sums = np.r_[0, np.cumsum((ops == _PING) & ~is_duplicate)]
    yield {
        "member_id": messages["member_id"].take(first_indices),
        "first_ms": timestamps[first_indices],
        "first_seq": seqs[first_indices],
        "last_ms": timestamps[last_indices],
        "last_seq": seqs[last_indices],
        "op": ops[op_indices],
        "n_pings": ping_prefix_sums[last_indices + 1] - ping_prefix_sums[op_indices],
    }


def _update_member_state(
    timeout_ms: int, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    session, expired_sessions = _MemberSession(*state.get) if state.exists else None, []
    if state.hasTimedOut:
        session, expired_sessions = None, [session]
    else:
        for run in map(
            _HeartbeatRun._make, sorted(iter_python_rows(chunks, _HeartbeatRun._fields))
        ):
            if session and run.first_ms > session.last_contact_ms + timeout_ms:
                expired_sessions.append(session)
                session = None
            session = _advance_session(run, session)
    if session:
        state.update(tuple(session))
        set_event_time_timeout(state, session.last_contact_ms + timeout_ms)
    elif state.exists:
        state.remove()
    if expired_sessions:
        expiry_rows = [
            (*key, contact_ms, contact_ms + timeout_ms, n_pings)
            for contact_ms, _, n_pings in expired_sessions
        ]
        yield pd.DataFrame(expiry_rows, columns=EXPIRY_COLUMNS)


def _advance_session(
    run: _HeartbeatRun, session: _MemberSession | None
) -> _MemberSession | None:
    if session and (run.last_ms, run.last_seq) <= (
        session.last_contact_ms,
        session.last_seq,
    ):
        return session
    if run.op == _REGISTER:
        return _MemberSession(run.last_ms, run.last_seq, run.n_pings)
    if run.op == _UNREGISTER or not session:
        return None
    starts_with_duplicate = (run.first_ms, run.first_seq) == (
        session.last_contact_ms,
        session.last_seq,
    )
    return _MemberSession(
        run.last_ms, run.last_seq, session.n_pings + run.n_pings - starts_with_duplicate
    )
