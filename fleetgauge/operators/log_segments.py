"""Parsing for logs too large for a single task, given as chunks split at arbitrary byte offsets.

Chunks are first aligned to line boundaries, producing *segments* that can be parsed independently, like whole files.
A segment needs only two values from the preceding segments: their total line count, and which of them holds the last
event, whose stack trace may continue into this segment. Both are running aggregates over one small row per segment.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import bind_once
from fleetgauge.functions.pieces import concat_chunks
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.running import NearestNonNull, RunningSum, running
from fleetgauge.plans.staging import materialize, with_non_inlined_column

_SEGMENT_KEY = ["path", "segment"]
_LAST_SEGMENT = 2**63 - 1
# Running aggregates are bucketed by offset, so one task covers 2 ** 30 bytes of a file.
_OFFSET_BUCKET_BITS = 30


def align_to_line_boundaries(chunks: DataFrame) -> DataFrame:
    """Regroup each ``path``'s chunks into segments of complete lines, with increasing, non-consecutive ``segment`` ids.

    A chunk's trailing partial line moves to the next chunk that contains a line terminator. Other columns are
    preserved and must be constant across all chunks of a file.
    """
    file_cols = [
        name for name in chunks.columns if name not in ("byte_offset", "content")
    ]
    content = F.col("content")
    n_complete_bytes = F.col("n_whole")
    split_chunks = materialize(
        with_non_inlined_column(
            chunks, "n_whole", F.length(content) - _partial_line_length()
        ).select(
            *file_cols,
            "byte_offset",
            (n_complete_bytes > 0).alias("ends_a_line"),
            content.substr(F.lit(1), n_complete_bytes).alias("head"),
            F.substr(content, n_complete_bytes + 1).alias("tail"),
        )
    )
    next_segment = NearestNonNull(
        F.when(F.col("ends_a_line"), F.col("byte_offset")),
        inclusive=False,
        backward=True,
    )
    tails = running(
        split_chunks.drop("head"),
        ["path"],
        ["byte_offset"],
        _offset_bucket("byte_offset"),
        segment=next_segment,
    )
    tails = tails.where(F.length("tail") > 0).withColumn(
        "segment", F.coalesce("segment", F.lit(_LAST_SEGMENT))
    )
    heads = split_chunks.where("ends_a_line").withColumn(
        "segment", F.col("byte_offset")
    )
    columns = [*file_cols, "segment", "byte_offset"]
    parts = heads.select(*columns, F.col("head").alias("content")).union(
        tails.select(*columns, "tail")
    )
    return parts.groupBy(*file_cols, "segment").agg(concat_chunks())


def parse_chunks(
    chunks: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``log_parsing`` parser to chunked files, with the same result as parsing each file whole."""
    n_lines = F.regexp_count(_decode_latin1(), F.lit(r"\r\n|\r|\n")).cast("bigint")
    segments = materialize(
        align_to_line_boundaries(chunks).withColumn("n_lines", n_lines)
    )
    lines = materialize(parse(segments.drop("n_lines")))

    last_events = (
        lines.where(F.col("reason").isNull())
        .groupBy(*_SEGMENT_KEY)
        .agg(F.max("line_no").alias("last_event"))
    )
    segment_state = running(
        segments.select(*_SEGMENT_KEY, "n_lines").join(
            last_events, _SEGMENT_KEY, "left"
        ),
        ["path"],
        ["segment"],
        _offset_bucket("segment"),
        lines_before=RunningSum("n_lines", inclusive=False),
        open_segment=NearestNonNull(
            F.when(F.col("last_event").isNotNull(), F.col("segment")), inclusive=False
        ),
    )
    if "stack" in lines.columns:
        joined = _merge_split_stack_traces(lines, materialize(segment_state))
    else:
        joined = null_safe_join(lines, segment_state, _SEGMENT_KEY)
    renumbered = joined.withColumn(
        "line_no", F.col("line_no") + F.zeroifnull("lines_before")
    )
    return renumbered.select(*lines.drop("segment").columns)


def _merge_split_stack_traces(lines: DataFrame, segment_state: DataFrame) -> DataFrame:
    """Append the lines before a segment's first event to the stack trace of the file's previous event, if any."""
    is_continuation = (
        F.col("reason").eqNullSafe("no_line_head") & F.col("open_segment").isNotNull()
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("segment", "line_no", "line")))[
        "line"
    ].alias("rest_of_stack")
    continuations = (
        null_safe_join(lines, segment_state, _SEGMENT_KEY)
        .where(is_continuation)
        .groupBy("path", "open_segment")
        .agg(sorted_lines)
    )
    segment_state = segment_state.join(
        continuations.withColumnRenamed("open_segment", "segment"), _SEGMENT_KEY, "left"
    )
    merged_stack = F.when(
        F.col("line_no") == F.col("last_event"), F.concat("stack", "rest_of_stack")
    )
    return (
        null_safe_join(lines, segment_state, _SEGMENT_KEY)
        .where(~is_continuation)
        .withColumn("stack", F.coalesce(merged_stack, "stack"))
    )


def _offset_bucket(offset_col: str) -> Column:
    return F.shiftright(offset_col, _OFFSET_BUCKET_BITS)


def _decode_latin1() -> Column:
    return F.decode("content", "ISO-8859-1")


def _partial_line_length() -> Column:
    """Count the bytes after the last line terminator. A trailing CR is not a terminator, since an LF may follow."""

    def length_after_last_cr(tail: Column) -> Column:
        without_last_char = F.left(tail, F.length(tail) - 1)
        return F.when(tail == "", 0).otherwise(
            F.length(F.substring_index(without_last_char, "\r", -1)) + 1
        )

    return bind_once(
        F.substring_index(_decode_latin1(), "\n", -1), length_after_last_cr
    )
