"""Concatenate an application's logs into a single text *dump* of arbitrary size.

A small dump is assembled by one task after a single shuffle. For a large dump, each log's offset is computed from the
log sizes alone, so chunks can be shuffled directly to their final positions in parallel.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.functions.pieces import split_chunks, concat_chunks
from fleetgauge.plans.hot_keys import apply_by_group_size
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.running import RunningSum, running

DUMP_KEY = ("application", "owner")
LOG_ORDER = ("node_id", "container_id", "log_type", "path")
DUMP_CHUNK_BYTES = 1 << 16
# A single task can comfortably process a dump of about this size.
MAX_BYTES_IN_TASK = 32 << 20
# Approximate per-log overhead of the container and log headers.
_HEADER_BYTES = 256
_CHUNK_ORDER = (*LOG_ORDER, "byte_offset")
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(DUMP_KEY, pa.string())
    | {"byte_offset": pa.int64(), "content": pa.binary()}
)
_CHUNKS_PER_BATCH = 64


def dump_logs(
    bundles: DataFrame,
    piece_bytes: int = DUMP_CHUNK_BYTES,
    max_bytes_in_task: int = MAX_BYTES_IN_TASK,
) -> DataFrame:
    """Build one dump per owner and application, in chunks of ``piece_bytes``. Only the last chunk may be shorter.

    ``bundles`` contains log chunks, with ``n_bytes`` giving the size of the whole log. Each container on a node starts
    with an underlined header, followed by each log's type, length, content and a trailing newline.

    The result is range-partitioned by dump and offset, with dumps over ``max_bytes_in_task`` partitioned separately.
    """
    if piece_bytes < 1:
        raise ValueError(f"a piece must have at least one byte, not {piece_bytes}")
    dump_small, dump_large = (
        partial(dump_fn, piece_bytes=piece_bytes)
        for dump_fn in (_dump_in_single_task, _dump_by_offsets)
    )
    estimated_bytes = F.when(
        F.col("byte_offset") == 0, F.col("n_bytes") + _HEADER_BYTES
    )
    return apply_by_group_size(
        bundles, DUMP_KEY, max_bytes_in_task, dump_small, dump_large, estimated_bytes
    )


def _dump_in_single_task(bundles: DataFrame, piece_bytes: int) -> DataFrame:
    """Sort, concatenate and re-chunk each dump within a single task."""
    window = Window.partitionBy(*DUMP_KEY).orderBy(*_CHUNK_ORDER)
    container = F.struct("node_id", "container_id")
    header = _full_header(~F.lag(container).over(window).eqNullSafe(container))
    formatted = bundles.repartitionByRange(*DUMP_KEY).withColumn(
        "content", F.concat(_chunk_prefix(header), "content", _chunk_suffix())
    )
    sorted_chunks = formatted.sortWithinPartitions(*DUMP_KEY, *_CHUNK_ORDER).select(
        *DUMP_KEY, "content"
    )
    return sorted_chunks.mapInArrow(
        partial(_split_dumps, piece_bytes), from_arrow_schema(_CHUNK_SCHEMA)
    )


def _split_dumps(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy(False) for column in batch.columns))
        )
        for dump_key, dump_rows in groupby(rows, lambda row: row[:-1]):
            content = b"".join(row[-1] for row in dump_rows)
            yield from (
                (*dump_key, offset, content[offset : offset + piece_bytes])
                for offset in range(0, len(content), piece_bytes)
            )

    chunks = iter_chunks()
    while batch_rows := list(islice(chunks, _CHUNKS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=_CHUNK_SCHEMA)


def _dump_by_offsets(bundles: DataFrame, piece_bytes: int) -> DataFrame:
    logs = bundles.where(F.col("byte_offset") == 0).select(
        *DUMP_KEY, *LOG_ORDER, "n_bytes"
    )
    container_keys = [*DUMP_KEY, "node_id", "container_id"]
    log_key = F.struct("log_type", "path")
    logs = null_safe_join(
        logs,
        logs.groupBy(*container_keys).agg(F.min(log_key).alias("first_log")),
        container_keys,
    )
    header = _full_header(log_key == F.col("first_log"))
    size = F.length("caption") + F.col("n_bytes") + 1
    log_offsets = running(
        logs.withColumn("caption", header).drop("first_log"),
        DUMP_KEY,
        LOG_ORDER,
        end=RunningSum(size),
    )

    offset = F.col("byte_offset")
    prefix = _chunk_prefix(F.col("caption"))
    dump_offset = F.col("end") - 1 - F.col("n_bytes") + offset - F.length(prefix)
    positioned = null_safe_join(
        bundles.select("path", "byte_offset", "content"), log_offsets, ["path"]
    ).select(
        *DUMP_KEY,
        dump_offset.alias("byte_offset"),
        F.concat(prefix, "content", _chunk_suffix()).alias("content"),
    )
    fragments = split_chunks(positioned, piece_bytes).withColumn(
        "start", offset - offset % piece_bytes
    )
    chunks = fragments.repartitionByRange(*DUMP_KEY, "start").groupBy(
        *DUMP_KEY, "start"
    )
    return chunks.agg(concat_chunks()).withColumnRenamed("start", "byte_offset")


def _chunk_prefix(header: Column) -> Column:
    return F.when(F.col("byte_offset") == 0, header).otherwise(F.lit(b""))


def _chunk_suffix() -> Column:
    return F.when(
        F.col("byte_offset") + F.length("content") == F.col("n_bytes"), F.lit(b"\n")
    ).otherwise(F.lit(b""))


def _full_header(is_first_in_container: Column) -> Column:
    return F.concat(
        F.when(is_first_in_container, _container_header()).otherwise(""), _log_header()
    ).cast("binary")


def _container_header() -> Column:
    """Build the container header, underlined with one ``=`` per UTF-16 code unit, counting the two leading newlines."""
    heading = F.format_string(
        "\n\nContainer: %s on %s", "container_id", F.translate("node_id", ":", "_")
    )
    n_code_units = (F.length(F.encode(heading, "UTF-16BE")) / 2).cast("int")
    return F.concat(
        heading, F.lit("\n"), F.repeat(F.lit("="), n_code_units), F.lit("\n")
    )


def _log_header() -> Column:
    return F.format_string(
        "LogType: %s\nLogLength: %d\nLog Contents:\n", "log_type", "n_bytes"
    )
