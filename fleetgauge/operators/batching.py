"""Split each series into batches, matching the behavior of the daemons' sink.

Samples are buffered in arrival order, and a sample at least ``span_ms`` later than the buffer's oldest timestamp
closes the batch. Each batch boundary depends on the previous one, so a window function cannot express this. However,
the only state carried forward is the buffer's oldest timestamp. A hot series is therefore split into chunks (the
``piece`` column), each chunk is summarized for every possible incoming state, and a sequential scan over the
summaries resolves each chunk's actual start state.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.hot_keys import MAX_ROWS_IN_TASK, apply_by_group_size
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.ranking import with_global_position

SPAN_MS = 59_000
SERIES_KEY = ("metric_name", "hostname", "app_id")
SERIES_KEY_SCHEMA = "metric_name string, hostname string, app_id string"

# Sentinel for the oldest timestamp of an empty buffer.
_EMPTY_BUFFER_MS = 2**63 - 1
_CHUNK_KEY = (*SERIES_KEY, "piece")
_CHUNK_SUMMARY_SCHEMA = f"{SERIES_KEY_SCHEMA}, piece bigint, peaks array<bigint>, n_closed array<bigint>, oldest_left array<bigint>"
_START_STATE_SCHEMA = (
    f"{SERIES_KEY_SCHEMA}, piece bigint, oldest_ms bigint, batch_no bigint"
)
_NUMBERED_SCHEMA = f"{SERIES_KEY_SCHEMA}, seq bigint, place int, ts_ms bigint, value double, batch_no bigint, closed boolean"


def _iter_series_chunks(
    record_batch: pa.RecordBatch,
) -> Iterator[tuple[tuple, list[int]]]:
    """Return ``((*chunk_key, oldest_ms, batch_no), timestamps)`` for each contiguous run of one chunk's rows."""
    codes = [
        record_batch[name].dictionary_encode(null_encoding="encode").indices
        for name in _CHUNK_KEY
    ]
    starts = np.flatnonzero(np.diff(np.stack(codes), prepend=-1).any(axis=0))
    headers = zip(
        *record_batch.select([*_CHUNK_KEY, "oldest_ms", "batch_no"])
        .take(starts)
        .to_pydict()
        .values()
    )
    timestamps = record_batch["ts_ms"].to_numpy().tolist()
    return zip(
        headers,
        (timestamps[start:end] for start, end in pairwise([*starts, len(timestamps)])),
    )


def _assign_batch_numbers(
    span_ms: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign ``batch_no`` and ``closed`` to sorted samples, starting each chunk from its ``oldest_ms`` and ``batch_no``."""
    current_key = oldest_ms = batch_no = None
    for record_batch in chunks:
        batch_numbers, closed_flags = [], []
        for (
            *chunk_key,
            initial_oldest_ms,
            initial_batch_no,
        ), timestamps in _iter_series_chunks(record_batch):
            if chunk_key != current_key:
                current_key = chunk_key
                oldest_ms = initial_oldest_ms
                batch_no = initial_batch_no
            for ts_ms in timestamps:
                oldest_ms = min(oldest_ms, ts_ms)
                batch_numbers.append(batch_no)
                closed_flags.append(ts_ms - oldest_ms >= span_ms)
                if closed_flags[-1]:
                    oldest_ms = _EMPTY_BUFFER_MS
                    batch_no = batch_no + 1
        output = record_batch.drop_columns(["piece", "oldest_ms", "batch_no"])
        yield output.append_column("batch_no", pa.array(batch_numbers)).append_column(
            "closed", pa.array(closed_flags)
        )


def compute_chunk_outcomes(
    timestamps: list[int], span_ms: int
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Return a chunk's peaks and, per outcome, the closed batch count and the open batch's oldest timestamp and start index.

    Only a *peak*, a timestamp greater than all preceding ones, can close a buffer carried over from the previous
    chunk. There is one outcome per peak before the chunk closes a batch on its own, plus a final one for an empty buffer.
    """
    # Filled in reverse: ``outcomes[i]`` is the outcome of starting at sample i with an empty buffer.
    outcomes, peaks, first_close = (
        [(0, _EMPTY_BUFFER_MS, len(timestamps))] * (len(timestamps) + 1),
        [],
        len(timestamps),
    )

    def outcome_if_closed_at(index: int) -> tuple[int, int, int]:
        n_closed, *open_batch = outcomes[index + 1]
        return n_closed + 1, *open_batch

    for index in reversed(range(len(timestamps))):
        while peaks and timestamps[peaks[-1]] <= timestamps[index]:
            peaks.pop()
        peaks.append(index)
        if n_closing_peaks := bisect_right(
            peaks, -timestamps[index] - span_ms, key=lambda peak: -timestamps[peak]
        ):
            first_close = min(first_close, peaks[n_closing_peaks - 1])
        open_outcome = (0, min(timestamps[index], outcomes[index + 1][1]), index)
        outcomes[index] = (
            outcome_if_closed_at(first_close)
            if first_close < len(timestamps)
            else open_outcome
        )

    early_peaks = [peak for peak in reversed(peaks) if peak < first_close]
    return [timestamps[peak] for peak in early_peaks], *map(
        list, zip(*map(outcome_if_closed_at, early_peaks), outcomes[0])
    )


def _summarize_chunk(span_ms: int, key: tuple, piece: pd.DataFrame) -> pd.DataFrame:
    *summary, _ = compute_chunk_outcomes(
        piece.sort_values("position")["ts_ms"].tolist(), span_ms
    )
    return pd.DataFrame(
        [(*key, *summary)], columns=[*_CHUNK_KEY, "peaks", "n_closed", "oldest_left"]
    )


def _resolve_start_states(
    span_ms: int, chunks: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Scan the sorted chunk summaries of each series to compute every chunk's start state."""
    current_key = oldest_ms = batch_no = None
    for summaries in chunks:
        start_states = []
        for *series_key, chunk_no, peaks, n_closed, oldest_left in summaries.itertuples(
            index=False
        ):
            if series_key != current_key:
                current_key = series_key
                oldest_ms = _EMPTY_BUFFER_MS
                batch_no = 1
            start_states.append((*series_key, chunk_no, oldest_ms, batch_no))
            outcome_index = bisect_left(peaks.tolist(), oldest_ms + span_ms)
            oldest_ms = min(
                int(oldest_left[outcome_index]),
                _EMPTY_BUFFER_MS if n_closed[outcome_index] else oldest_ms,
            )
            batch_no += int(n_closed[outcome_index])
        yield pd.DataFrame(start_states, columns=[*_CHUNK_KEY, "oldest_ms", "batch_no"])


def _number_chunks(chunked_df: DataFrame, span_ms: int) -> DataFrame:
    sorted_df = chunked_df.repartition(*_CHUNK_KEY).sortWithinPartitions(
        F.xxhash64(*_CHUNK_KEY), *_CHUNK_KEY, "seq", "place"
    )
    return sorted_df.mapInArrow(
        partial(_assign_batch_numbers, span_ms), _NUMBERED_SCHEMA
    )


def _number_whole_series(samples: DataFrame, span_ms: int) -> DataFrame:
    initial_state = {
        "piece": F.lit(0),
        "oldest_ms": F.lit(_EMPTY_BUFFER_MS),
        "batch_no": F.lit(1),
    }
    return _number_chunks(samples.withColumns(initial_state), span_ms)


def _number_chunked_series(
    samples: DataFrame, span_ms: int, piece_rows: int
) -> DataFrame:
    positioned = with_global_position(samples, [*SERIES_KEY, "seq", "place"]).rows
    positioned = positioned.withColumn("piece", F.floor(F.col("position") / piece_rows))
    start_states = (
        positioned.select(*_CHUNK_KEY, "position", "ts_ms")
        .groupBy(*_CHUNK_KEY)
        .applyInPandas(
            lambda key, piece: _summarize_chunk(span_ms, key, piece),
            _CHUNK_SUMMARY_SCHEMA,
        )
        .repartition(*SERIES_KEY)
        .sortWithinPartitions(*_CHUNK_KEY)
        .mapInPandas(partial(_resolve_start_states, span_ms), _START_STATE_SCHEMA)
    )
    return _number_chunks(
        null_safe_join(positioned.drop("position"), start_states, _CHUNK_KEY), span_ms
    )


def batch_points(
    points: DataFrame, span_ms: int = SPAN_MS, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Group points into batches in arrival order (``seq``, then ``position``).

    ``batch_no`` starts at 1 in each series, and every batch except possibly the last is ``closed``. Duplicate
    timestamps within a batch keep the last value to arrive.
    """
    samples = points.select(
        *SERIES_KEY, "seq", F.col("position").alias("place"), "ts_ms", "value"
    )
    number_whole = partial(_number_whole_series, span_ms=span_ms)
    number_chunked = partial(
        _number_chunked_series, span_ms=span_ms, piece_rows=max_rows_in_task
    )
    batch_key = [
        F.xxhash64(*SERIES_KEY, "batch_no").alias("_hash"),
        *SERIES_KEY,
        "batch_no",
    ]
    arrival_order = F.col("seq").cast("decimal(19,0)") * 2**31 + F.col("place")
    return (
        apply_by_group_size(
            samples, SERIES_KEY, max_rows_in_task, number_whole, number_chunked
        )
        .groupBy(*SERIES_KEY, "batch_no", "ts_ms")
        .agg(
            F.max_by("value", arrival_order).alias("value"),
            F.bool_or("closed").alias("closed"),
        )
        .groupBy(*batch_key)
        .agg(
            F.min("ts_ms").alias("start_ms"),
            F.sort_array(F.collect_list(F.struct("ts_ms", "value"))).alias("points"),
            F.bool_or("closed").alias("closed"),
        )
        .drop("_hash")
    )
