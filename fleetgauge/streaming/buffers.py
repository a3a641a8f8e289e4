"""Buffer the open batch of each series as arrays in streaming state.

A *segment* (identified by the ``piece`` column) is the samples of one series in one range partition of a micro-batch.
Short segments go directly to the series' state. For a long segment, only a *summary* does: the batches it would close
for any initial buffer, and the trailing samples it could leave open. The state function uses the summary to
fast-forward past the segment and emits the segment's actual initial buffer. The segment itself passes through under
a separate grouping key (``lane``) and is joined to that buffer afterwards, so any task can process it.

Calling the state function costs far more than processing the samples of one series. Series from the same sender whose
names differ only after the last dot (a ``family``) therefore share one state row. They are metrics of the same record,
so they arrive together.

Values are passed as strings because pandas cannot distinguish null from NaN.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from math import inf
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetgauge.operators.batching import (
    SERIES_KEY,
    SERIES_KEY_SCHEMA,
    compute_chunk_outcomes,
)
from fleetgauge.streaming.keyed_state import iter_python_rows, reduce_ranges

# Segments with more samples than this are treated as long and are summarized.
SHORT_SEGMENT_SIZE = 1024
_MAX_SEGMENT_SIZE = 1 << 19
_STATE_LANE = -1
_BUFFER_SCHEMA = "batch_no long, times array<long>, texts array<string>"
# The buffered samples of a metric family, concatenated by series.
_GROUP_STATE_SCHEMA = """
    series array<struct<metric_name string, batch_no long, first int, n_open int>>,
    times array<long>, texts array<string>"""
_BUFFER_COLUMNS = (*SERIES_KEY, "batch_no", "times", "texts")
_SEGMENT_SCHEMA = f"""
    {SERIES_KEY_SCHEMA}, lane long, piece long, times array<long>, texts array<string>,
    peaks array<long>, n_closed array<int>, open_from array<int>"""
_STATE_OUTPUT_SCHEMA = f"kind string, piece long, {SERIES_KEY_SCHEMA}, {_BUFFER_SCHEMA}"


class SegmentSummary(NamedTuple):
    """A segment's trailing samples and its possible outcomes (see :func:`compute_chunk_outcomes`).

    For each outcome, ``open_from`` is the index of the first trailing sample that stays in the open batch.
    """

    times: list[int]
    texts: list[str | None]
    peaks: list[int]
    n_closed: list[int]
    open_from: list[int]


def summarize_segment(
    times: list[int], texts: list[str | None], span_ms: int
) -> SegmentSummary:
    """Summarize a segment, deduplicating trailing samples by timestamp because a buffer keeps only the last one."""
    peaks, n_closed, _, open_from = compute_chunk_outcomes(times, span_ms)
    tail_indices = sorted(
        {times[i]: i for i in range(min(open_from), len(times))}.values()
    )
    tail_open_from = [bisect_left(tail_indices, i) for i in open_from]
    return SegmentSummary(
        [times[i] for i in tail_indices],
        [texts[i] for i in tail_indices],
        peaks,
        n_closed,
        tail_open_from,
    )


class SeriesBuffer:
    """Buffer for the open batch of one series."""

    def __init__(
        self,
        span_ms: int,
        batch_no: int = 1,
        times: Sequence[int] = (),
        texts: Sequence[str | None] = (),
    ):
        self._span_ms = span_ms
        self._batch_no = batch_no
        self._samples = dict(zip(times, texts))

    def contents(self) -> tuple[int, list[int], list[str | None]]:
        times = sorted(self._samples)
        return self._batch_no, times, [self._samples[ts_ms] for ts_ms in times]

    def fill(
        self, times: Sequence[int], texts: Sequence[str | None]
    ) -> Iterator[tuple]:
        """Add samples in order, yielding :meth:`contents` each time a sample closes the batch."""
        oldest_ms = min(self._samples, default=inf)
        for ts_ms, text in zip(times, texts):
            self._samples[ts_ms], oldest_ms = text, min(oldest_ms, ts_ms)
            if ts_ms - oldest_ms >= self._span_ms:
                yield self.contents()
                self._batch_no, self._samples, oldest_ms = self._batch_no + 1, {}, inf

    def leap(self, summary: SegmentSummary) -> int:
        """Fast-forward past a summarized segment as if by :meth:`fill`, and return the number of batches closed."""
        outcome_index = bisect_left(
            summary.peaks, min(self._samples, default=inf) + self._span_ms
        )
        n_closed = summary.n_closed[outcome_index]
        open_from = summary.open_from[outcome_index]
        if n_closed:
            self._batch_no, self._samples = self._batch_no + n_closed, {}
        self._samples.update(zip(summary.times[open_from:], summary.texts[open_from:]))
        return n_closed


def split_into_segments(
    points_df: DataFrame, span_ms: int, short_piece: int = SHORT_SEGMENT_SIZE
) -> DataFrame:
    """Split points into segments and summaries. ``piece`` increases with arrival order (``seq``, ``position``)."""
    samples = points_df.select(
        *SERIES_KEY,
        "seq",
        "position",
        "ts_ms",
        F.col("value").cast("string").alias("text"),
    )
    return reduce_ranges(
        samples,
        SERIES_KEY,
        ["seq", "position", "ts_ms"],
        partial(_segment_range, span_ms, short_piece),
        _SEGMENT_SCHEMA,
    )


def buffer_points(
    points_df: DataFrame, span_ms: int, short_piece: int = SHORT_SEGMENT_SIZE
) -> DataFrame:
    """Apply stateful buffering to a stream of points. Pass each output micro-batch to :func:`closed_batches`."""
    metric_name = F.col("metric_name")
    family = F.left(
        metric_name,
        F.length(metric_name) - F.length(F.substring_index(metric_name, ".", -1)),
    )
    segments_df = split_into_segments(points_df, span_ms, short_piece).withColumn(
        "family", family
    )
    grouped = segments_df.groupBy("family", "hostname", "app_id", "lane")
    update_state = partial(_update_buffer_state, span_ms)
    return grouped.applyInPandasWithState(
        update_state,
        _STATE_OUTPUT_SCHEMA,
        _GROUP_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def closed_batches(state_output_df: DataFrame, span_ms: int) -> DataFrame:
    """Return the batches closed by short and long segments in a materialized micro-batch of :func:`buffer_points`."""
    closed_df, initial_buffers_df, passthrough_df = (
        state_output_df.where(F.col("kind") == kind)
        for kind in ("closed", "start", "passed")
    )
    buffers_df = closed_df.select(*_BUFFER_COLUMNS)
    if not initial_buffers_df.isEmpty():
        samples = passthrough_df.select(
            "piece",
            F.col("times").alias("new_times"),
            F.col("texts").alias("new_texts"),
        )
        filled_df = samples.join(initial_buffers_df, "piece").mapInPandas(
            partial(_fill_batches, span_ms), f"{SERIES_KEY_SCHEMA}, {_BUFFER_SCHEMA}"
        )
        buffers_df = buffers_df.union(filled_df)
    return _buffers_to_batches(buffers_df, closed=True)


def get_open_batches(state: DataFrame) -> DataFrame:
    """Extract the open batches from the state store's ``key`` and ``value`` rows."""
    series_df = (
        state.select("key.*", "value.groupState.*")
        .select("*", F.inline("series"))
        .where(F.col("n_open") > 0)
    )
    series_slices = {
        name: F.slice(name, F.col("first") + 1, "n_open") for name in ("times", "texts")
    }
    return _buffers_to_batches(series_df.withColumns(series_slices), closed=False)


def _buffers_to_batches(buffers_df: DataFrame, closed: bool) -> DataFrame:
    points = F.arrays_zip(
        F.col("times").alias("ts_ms"),
        F.col("texts").cast("array<double>").alias("value"),
    )
    start_ms = F.col("times")[0].alias("start_ms")
    return buffers_df.select(
        *SERIES_KEY,
        "batch_no",
        start_ms,
        points.alias("points"),
        F.lit(closed).alias("closed"),
    )


def _segment_range(
    span_ms: int, short_piece: int, samples: pa.Table, is_first: np.ndarray
) -> Iterator[dict]:
    start_indices = np.union1d(
        np.flatnonzero(is_first), np.arange(0, len(samples), _MAX_SEGMENT_SIZE)
    )
    offsets = np.r_[start_indices, len(samples)].astype(np.int32)
    segment_ids = (TaskContext.get().partitionId() << 32) + start_indices
    times, texts = (
        pa.ListArray.from_arrays(offsets, samples[name].combine_chunks())
        for name in ("ts_ms", "text")
    )
    series_keys = {name: samples[name].take(start_indices) for name in SERIES_KEY}
    is_long = np.diff(offsets) > short_piece
    yield series_keys | {
        "lane": np.where(is_long, segment_ids, _STATE_LANE),
        "piece": segment_ids,
        "times": times,
        "texts": texts,
    }
    for i in np.flatnonzero(is_long):
        key_fields = {name: series_keys[name][i].as_py() for name in SERIES_KEY} | {
            "lane": _STATE_LANE,
            "piece": segment_ids[i],
        }
        summary = summarize_segment(times[i].as_py(), texts[i].as_py(), span_ms)
        yield {
            name: [value] for name, value in (key_fields | summary._asdict()).items()
        }


def _update_buffer_state(
    span_ms: int, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    _, *daemon_key, lane = key
    segments = sorted(
        iter_python_rows(chunks, ["piece", "metric_name", *SegmentSummary._fields]),
        key=itemgetter(0),
    )
    output_rows = []
    if lane != _STATE_LANE:
        output_rows = [
            ("passed", segment_id, metric_name, *daemon_key, 0, times, texts)
            for segment_id, metric_name, times, texts, *_ in segments
        ]
    else:
        buffers = _unpack_buffers(*state.get) if state.exists else {}
        for segment_id, metric_name, times, texts, peaks, *outcomes in segments:
            buffer = SeriesBuffer(span_ms, *buffers.get(metric_name, ()))
            if peaks is None:
                output_rows += [
                    ("closed", segment_id, metric_name, *daemon_key, *batch)
                    for batch in buffer.fill(times, texts)
                ]
            else:
                initial_contents = buffer.contents()
                if buffer.leap(SegmentSummary(times, texts, peaks, *outcomes)):
                    output_rows.append(
                        (
                            "start",
                            segment_id,
                            metric_name,
                            *daemon_key,
                            *initial_contents,
                        )
                    )
            buffers[metric_name] = buffer.contents()
        state.update(_pack_buffers(buffers))
    if output_rows:
        yield pd.DataFrame(output_rows, columns=["kind", "piece", *_BUFFER_COLUMNS])


def _unpack_buffers(
    series: list[tuple], times: list[int], texts: list[str | None]
) -> dict[str, tuple]:
    """Unpack a state row into the :meth:`SeriesBuffer.contents` of each series, keyed by metric name."""
    return {
        metric_name: (batch_no, times[offset : offset + n], texts[offset : offset + n])
        for metric_name, batch_no, offset, n in series
    }


def _pack_buffers(buffers: dict[str, tuple]) -> tuple[list, list, list]:
    series, all_times, all_texts = [], [], []
    for metric_name, (batch_no, times, texts) in buffers.items():
        series.append((metric_name, batch_no, len(all_times), len(times)))
        all_times += times
        all_texts += texts
    return series, all_times, all_texts


def _fill_batches(
    span_ms: int, chunks: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    long_segments = iter_python_rows(
        chunks, [*_BUFFER_COLUMNS, "new_times", "new_texts"]
    )
    for *series_key, batch_no, times, texts, new_times, new_texts in long_segments:
        batches = SeriesBuffer(span_ms, batch_no, times, texts).fill(
            new_times, new_texts
        )
        yield pd.DataFrame(
            [(*series_key, *batch) for batch in batches], columns=_BUFFER_COLUMNS
        )
