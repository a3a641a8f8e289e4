"""Cross-host slice aggregation without materializing a row per sample or per host slice.

A *pack* is a single row holding samples from many batches for one metric, host group and period. All duplicates of a
sample, and all samples in one slice of a series, are in packs with the same key. To limit skew, a hot series is
partitioned by period, and a metric that every host reports is also partitioned by host group.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.schemas import CLUSTER_SERIES_KEYS, SERIES_KEYS

# Changing either of these two values invalidates stored packs.
_HOST_GROUPS, _SLICES_PER_PERIOD = 16, 20
_SAMPLES_PER_PACK = 1024
_PACKS_AT_ONCE, _BYTES_AT_ONCE = 2000, 16 << 20

_KEY = (*CLUSTER_SERIES_KEYS, "host_group", "period_ms")
# A pack's numeric arrays are encoded as binary, so Spark stores and shuffles them without per-element overhead.
_PER_BATCH = {"arrivals": "<i8", "seqs": "<i8", "sizes": "<i2"}
_PER_SAMPLE = {"offsets": "<i4", "point_nos": "<i4", "values": "<f8"}
_LABELS = dict.fromkeys(CLUSTER_SERIES_KEYS, pa.string())
_PACK = pa.schema(
    _LABELS
    | dict.fromkeys(
        ("host_group", "period_ms", "oldest_ms", "newest_ms", "received_ms"), pa.int64()
    )
    | {"hosts": pa.list_(pa.string())}
    | dict.fromkeys(_PER_BATCH | _PER_SAMPLE, pa.binary())
)
_SHARE = pa.schema(
    _LABELS
    | dict.fromkeys(("slice_ms", "hosts_count"), pa.int64())
    | dict.fromkeys(
        ("metric_sum", "metric_max", "metric_min", "plain_sum"), pa.float64()
    )
)


class _Samples(NamedTuple):
    """Samples as parallel arrays. ``batch`` is a row index into the accompanying table of batches."""

    batch: np.ndarray
    ts_ms: np.ndarray
    point_no: np.ndarray
    value: np.ndarray

    def take(self, indices: np.ndarray) -> "_Samples":
        return _Samples(*(field[indices] for field in self))


def pack_samples(
    batches: DataFrame,
    first_ms: Column,
    last_ms: Column,
    slice_ms: int,
    max_batches: int,
) -> DataFrame:
    """Pack each batch's samples from ``first_ms`` to ``last_ms`` inclusive, without a shuffle.

    A task packs up to ``max_batches`` at a time. A pack's ``received_ms`` is that of its latest batch.
    """

    def pack_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _coalesce_batches(record_batches, max_batches):
            rows = rows.take(
                np.argsort(_factorize_rows(rows, _KEY[:-1]), kind="stable")
            )
            yield from _pack(rows, _flatten_samples(rows), slice_ms).to_batches()

    return batches.select(
        *SERIES_KEYS,
        F.pmod(F.xxhash64("hostname"), F.lit(_HOST_GROUPS)).alias("host_group"),
        "received_ms",
        F.coalesce("seq", F.lit(-(2**63))).alias("seq"),
        F.col("points.ts_ms").alias("times"),
        F.col("points.value").alias("values"),
        first_ms.alias("first_ms"),
        last_ms.alias("last_ms"),
    ).mapInArrow(pack_partition, from_arrow_schema(_PACK))


def aggregate_packs_to_slices(
    packs: DataFrame, first_ms: int, last_ms: int, slice_ms: int
) -> DataFrame:
    """Compute partial slice aggregates per host group for the samples from ``first_ms`` to ``last_ms`` inclusive.

    For duplicate timestamps, the last sample received wins. A task holds the distinct samples of one key at a time.
    """

    def aggregate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _align_to_key_boundaries(record_batches, slice_ms):
            batches, samples = _unpack(rows)
            samples_in_range = samples.take(
                np.flatnonzero((samples.ts_ms >= first_ms) & (samples.ts_ms <= last_ms))
            )
            with np.errstate(over="ignore", invalid="ignore"):
                partial_aggregates = _shares(
                    batches,
                    _deduplicate_samples(batches, samples_in_range, slice_ms),
                    slice_ms,
                )
            yield from partial_aggregates.to_batches()

    packs = packs.where(
        (F.col("newest_ms") >= first_ms) & (F.col("oldest_ms") <= last_ms)
    ).select(*_PACK.names)
    sorted_packs = packs.repartition(*_KEY).sortWithinPartitions(
        F.xxhash64(*_KEY), *_KEY
    )
    return sorted_packs.mapInArrow(aggregate_partition, from_arrow_schema(_SHARE))


def _coalesce_batches(
    record_batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    buffer, n_rows, n_bytes = [], 0, 0
    for chunk in _split_batches(record_batches, max_rows):
        if n_rows + len(chunk) > max_rows or n_bytes >= _BYTES_AT_ONCE:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_rows, n_bytes = [], 0, 0
        buffer.append(chunk)
        n_rows = n_rows + len(chunk)
        n_bytes = n_bytes + chunk.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _split_batches(
    record_batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in record_batches
        for start in range(0, len(batch), max_rows)
    )


def _align_to_key_boundaries(
    record_batches: Iterator[pa.RecordBatch], slice_ms: int
) -> Iterator[pa.Table]:
    """Regroup key-sorted packs so that no key spans two tables.

    A large key is deduplicated each time its buffered size doubles.
    """
    buffer = _PACK.empty_table()
    max_bytes = _BYTES_AT_ONCE
    for chunk in _split_batches(record_batches, _PACKS_AT_ONCE):
        buffer = pa.concat_tables([buffer, pa.table(chunk.columns, schema=_PACK)])
        if last_key_start := _run_starts(_factorize_rows(buffer, _KEY))[-1]:
            yield buffer.slice(0, last_key_start)
            buffer = buffer.slice(last_key_start)
            max_bytes = _BYTES_AT_ONCE
        if buffer.nbytes > max_bytes:
            batches, samples = _unpack(buffer)
            buffer = _pack(
                batches, _deduplicate_samples(batches, samples, slice_ms), slice_ms
            )
            max_bytes = max(max_bytes, 2 * buffer.nbytes)
    if len(buffer):
        yield buffer


def _factorize_rows(rows: pa.Table, names: Sequence[str]) -> np.ndarray:
    """Return a dense integer code per row, shared by rows that are equal in these columns. Nulls compare equal."""
    codes = np.zeros(len(rows), np.int64)
    for name in names:
        encoded = rows[name].combine_chunks().dictionary_encode(null_encoding="encode")
        combined = pa.array(
            codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        codes = combined.dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes


def _is_run_start(*keys: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_is_run_start(*keys))


def _parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the row index of each flattened list element."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _position_in_run(*keys: np.ndarray) -> np.ndarray:
    starts, size = _run_starts(*keys), len(keys[0])
    return np.arange(size) - np.repeat(starts, np.diff(starts, append=size))


def _flatten_samples(rows: pa.Table) -> _Samples:
    batch_idx = _parent_indices(rows["times"])
    raw_times = pc.list_flatten(rows["times"])
    times = raw_times.fill_null(0).to_numpy()
    values = pc.list_flatten(rows["values"]).fill_null(np.nan).to_numpy()
    in_range = (times >= rows["first_ms"].to_numpy()[batch_idx]) & (
        times <= rows["last_ms"].to_numpy()[batch_idx]
    )
    valid_idx = np.flatnonzero(
        in_range & raw_times.is_valid().to_numpy() & np.isfinite(values)
    )
    return _Samples(batch_idx, times, _position_in_run(batch_idx), values).take(
        valid_idx
    )


def _pack(batches: pa.Table, samples: _Samples, slice_ms: int) -> pa.Table:
    """Encode samples as packs. Only adjacent samples share a pack, so group the input by metric and host group."""
    if not (n_samples := len(samples.batch)):
        return _PACK.empty_table()
    period_ms = slice_ms * _SLICES_PER_PERIOD
    samples = samples.take(np.argsort(samples.ts_ms // period_ms, kind="stable"))
    periods = samples.ts_ms // period_ms * period_ms
    is_pack_start = (
        _position_in_run(periods, _factorize_rows(batches, _KEY[:-1])[samples.batch])
        % _SAMPLES_PER_PACK
        == 0
    )
    pack_starts = np.flatnonzero(is_pack_start)
    run_starts = np.flatnonzero(is_pack_start | _is_run_start(samples.batch))
    first_runs = np.flatnonzero(is_pack_start[run_starts])
    batch_idx = samples.batch[run_starts]
    received_ms, seqs = (
        batches[name].to_numpy()[batch_idx] for name in ("received_ms", "seq")
    )
    per_batch = zip(
        (received_ms, seqs, np.diff(run_starts, append=n_samples)), _PER_BATCH.values()
    )
    per_sample = zip(
        (samples.ts_ms - periods, samples.point_no, samples.value), _PER_SAMPLE.values()
    )
    columns = [
        *batches.select(list(_KEY[:-1])).take(samples.batch[pack_starts]).columns,
        periods[pack_starts],
        np.minimum.reduceat(samples.ts_ms, pack_starts),
        np.maximum.reduceat(samples.ts_ms, pack_starts),
        np.maximum.reduceat(received_ms, first_runs),
        pa.ListArray.from_arrays(
            np.append(first_runs, len(run_starts)),
            batches["hostname"].take(batch_idx).combine_chunks(),
        ),
        *(
            _to_binary_array(values.astype(dtype, copy=False), first_runs)
            for values, dtype in per_batch
        ),
        *(
            _to_binary_array(values.astype(dtype, copy=False), pack_starts)
            for values, dtype in per_sample
        ),
    ]
    return pa.table(columns, schema=_PACK)


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = np.append(starts, len(values)) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _unpack(packs: pa.Table) -> tuple[pa.Table, _Samples]:
    """Decode packs into batches and samples. Each batch gets integer codes for its pack ``key`` and its ``series``."""
    arrays = {
        name: np.frombuffer(b"".join(packs[name].to_numpy()), dtype)
        for name, dtype in (_PER_BATCH | _PER_SAMPLE).items()
    }
    pack_idx = _parent_indices(packs["hosts"])
    batch_columns = {
        "hostname": pc.list_flatten(packs["hosts"]),
        "received_ms": arrays["arrivals"],
        "seq": arrays["seqs"],
    }
    batches = pa.table(
        {name: packs[name].take(pack_idx) for name in _KEY}
        | batch_columns
        | {"key": _factorize_rows(packs, _KEY)[pack_idx]}
    )
    batches = batches.append_column(
        "series", [_factorize_rows(batches, ["key", "hostname"])]
    )
    batch_idx = np.repeat(np.arange(len(pack_idx)), arrays["sizes"])
    times = batches["period_ms"].to_numpy()[batch_idx] + arrays["offsets"]
    return batches, _Samples(batch_idx, times, arrays["point_nos"], arrays["values"])


def _deduplicate_samples(
    batches: pa.Table, samples: _Samples, slice_ms: int
) -> _Samples:
    """Keep the last sample received for each series and timestamp, sorted by series and then timestamp."""
    period_ms = slice_ms * _SLICES_PER_PERIOD
    dedup_key = (
        batches["series"].to_numpy()[samples.batch] * period_ms
        + samples.ts_ms % period_ms
    )
    order = np.argsort(dedup_key, kind="stable")
    is_first = _is_run_start(dedup_key[order])
    is_last = np.roll(is_first, -1)
    dup_positions = np.flatnonzero(~(is_first & is_last))
    dup_idx = order[dup_positions]
    received_ms, seqs = (
        batches[name].to_numpy()[samples.batch[dup_idx]]
        for name in ("received_ms", "seq")
    )
    order[dup_positions] = dup_idx[
        np.lexsort((seqs, samples.point_no[dup_idx], received_ms, dedup_key[dup_idx]))
    ]
    return samples.take(order[is_last])


def _shares(batches: pa.Table, samples: _Samples, slice_ms: int) -> pa.Table:
    slice_no = samples.ts_ms // slice_ms
    run_starts = _run_starts(batches["series"].to_numpy()[samples.batch], slice_no)
    sizes = np.diff(run_starts, append=len(slice_no))
    value, total, active_runs = (
        samples.value[run_starts],
        np.zeros(len(run_starts)),
        np.arange(len(run_starts)),
    )
    for step in range(sizes.max(initial=0)):
        active_runs = active_runs[sizes[active_runs] > step]
        sample = samples.value[run_starts[active_runs] + step]
        value[active_runs] = (value[active_runs] + sample) / 2
        total[active_runs] += sample

    pack_key = batches["key"].to_numpy()[samples.batch[run_starts]]
    group_key = (
        pack_key * _SLICES_PER_PERIOD + slice_no[run_starts] % _SLICES_PER_PERIOD
    )
    order = np.argsort(group_key, kind="stable")
    group_starts, value, mean = (
        _run_starts(group_key[order]),
        value[order],
        (total / sizes)[order],
    )
    first_sample_idx = run_starts[order[group_starts]]
    columns = [
        *batches.select(list(CLUSTER_SERIES_KEYS))
        .take(samples.batch[first_sample_idx])
        .columns,
        slice_no[first_sample_idx] * slice_ms,
        np.diff(group_starts, append=len(order)),
        *(
            ufunc.reduceat(value, group_starts)
            for ufunc in (np.add, np.maximum, np.minimum)
        ),
        np.add.reduceat(mean, group_starts),
    ]
    return pa.table(columns, schema=_SHARE)
