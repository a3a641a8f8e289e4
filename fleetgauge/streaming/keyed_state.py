"""Skew-resistant helpers for keyed streaming state.

Spark passes all of a key's rows in a micro-batch to a single call, unsorted. To handle hot keys, the micro-batch is
first range-partitioned evenly by key and sort order, and each partition is sorted and pre-aggregated in its own task.
The state function then receives only partial aggregates: from one partition for a typical key, from many for a hot key.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

# Spark's watermark starts at the epoch. This offset moves any timestamp within 140,000 years of the epoch past it.
_CLOCK_SHIFT_MS = 2**52

RangeReducer = Callable[[pa.Table, np.ndarray], Iterable[dict]]


def reduce_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    reducer: RangeReducer,
    schema: str,
) -> DataFrame:
    """Range-partition ``df`` and apply ``reducer`` to each partition, sorted by key and ``order_cols``.

    ``reducer`` also receives a boolean mask marking each key's first row in the partition. It yields dicts of
    ``schema`` columns by name; omitted columns are null. ``order_cols`` must be numeric and non-null.
    There is at least one partition per core, so the stream's per-core input limit bounds the data held by a task.
    Duplicate rows may also be split across adjacent partitions.
    """
    spark = df.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def dictionary_encode_keys(batch: pa.RecordBatch) -> pa.Table:
        columns = dict(zip(batch.schema.names, batch.columns))
        return pa.table(columns | {key: batch[key].dictionary_encode() for key in keys})

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (
            tables := [dictionary_encode_keys(batch) for batch in batches if len(batch)]
        ):
            return
        partition = pa.concat_tables(tables).unify_dictionaries()
        key_codes = np.stack(
            [partition[key].combine_chunks().indices.fill_null(-1) for key in keys]
        )
        sort_indices = np.lexsort(
            [*[partition[name].to_numpy() for name in reversed(order_cols)], *key_codes]
        )
        for columns in reducer(
            partition.take(sort_indices),
            np.diff(key_codes[:, sort_indices], prepend=-2).any(axis=0),
        ):
            nulls = pa.nulls(len(columns[keys[0]]))
            yield from pa.table(
                {name: columns.get(name, nulls) for name in arrow_schema.names}
            ).cast(arrow_schema).to_batches()

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )
    hashed_df = df.withColumns(
        {"_hash": F.xxhash64(*keys), "_split": F.spark_partition_id()}
    )
    partitioned_df = hashed_df.repartitionByRange(
        num_partitions, "_hash", *order_cols, "_split"
    )
    return partitioned_df.drop("_hash", "_split").mapInArrow(reduce_partition, schema)


def with_timer_watermark(df: DataFrame, time_col: str) -> DataFrame:
    """Add a watermark on ``time_col`` that drives :func:`set_event_time_timeout` without dropping late rows.

    Spark filters late rows on the watermarked column, so that column is set to null after the watermark is applied.
    """
    clamped_ms = F.greatest(
        F.least(time_col, F.lit(_CLOCK_SHIFT_MS)), F.lit(-_CLOCK_SHIFT_MS)
    )
    event_time_df = df.withColumn(
        "_clock", F.timestamp_millis(clamped_ms + _CLOCK_SHIFT_MS)
    )
    watermarked_df = event_time_df.withWatermark("_clock", "0 seconds")
    null_event_time = (
        F.lit(None)
        .cast("timestamp")
        .alias("_clock", metadata=watermarked_df.schema["_clock"].metadata)
    )
    return watermarked_df.select(*df.columns, null_event_time)


def set_event_time_timeout(state: GroupState, time_ms: int) -> None:
    """Time out the key once the watermark is strictly past ``time_ms``, unless new rows arrive for it first."""
    state.setTimeoutTimestamp(
        max(
            min(time_ms, _CLOCK_SHIFT_MS) + _CLOCK_SHIFT_MS,
            state.getCurrentWatermarkMs(),
            1,
        )
    )


def iter_python_rows(
    chunks: Iterable[pd.DataFrame], columns: Sequence[str]
) -> Iterator[tuple]:
    """Yield ``columns`` of each row as a tuple of native Python values, as required for storing them in state."""
    for chunk in chunks:
        for row in zip(*[chunk[name].tolist() for name in columns]):
            yield tuple(
                value.tolist() if isinstance(value, np.ndarray) else value
                for value in row
            )
