"""Deduplication of long substrings using suffix arrays partitioned by content.

A *window* is the ``min_length`` bytes starting at some position in a text. A suffix array over the whole corpus would
not fit in one task, but identical windows have the same anchor, so the index can be partitioned by anchor.

1. Split each text into runs of windows that share an anchor. A run whose anchor occurs nowhere else cannot match, so
   only the bytes of the remaining runs, the *fragments*, are shuffled.
2. Deduplicate and count fragments before the shuffle, so a passage with a million copies is indexed only twice.
   If an anchor still has too many fragments, re-split them using longer n-grams, and finally whole windows.
3. Build a suffix array and a Burrows-Wheeler transform for each block of complete anchor groups. Interval expansion up
   to ``min_length`` finds the duplicate windows. Each document's fragments, minus their unique windows, are removed.

Hashes only determine partitioning. Matches are always made on the bytes themselves, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.anchors import RUN_SCHEMA, anchor_runs, explode_runs
from fleetgauge.llm.batches import concat_ranges, with_computed_fields
from fleetgauge.llm.burrows_wheeler import find_repeated_positions
from fleetgauge.llm.corpus import PassthroughColumns, document_key, stage, text_bytes
from fleetgauge.plans.joins import null_safe_join

MIN_LENGTH = 200
MAX_FRAGMENTS = 1000
_DOCUMENT_KEY_COLUMNS = ["no_id", "doc_id", "text_hash"]
_BLOCK_BYTES = 1 << 18
# Each re-split of a skewed anchor divides the maximum run length by this factor.
_REFINEMENT_FACTOR = 6


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_fragments: int = MAX_FRAGMENTS
) -> DataFrame:
    """Remove every UTF-8 byte covered by a window that also occurs elsewhere, in the same or another document.

    All occurrences are removed. Matches are found on the original input and may overlap, but never cross documents.
    Adds ``removed_spans`` (maximal half-open byte ranges), ``kept_bytes``, and ``kept_text``, in which partially
    removed characters become U+FFFD. Texts shorter than a window are unchanged. Repeated rows count as duplicates of
    each other. ``max_fragments`` bounds task memory and does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = docs.select(document_key().alias("key"), text_bytes().alias("data"))
    max_run_length = min_length - min_length // 6
    candidates = _find_candidate_runs(texts, min_length, max_run_length)
    runs = texts.join(candidates, "key").select("key.*", "data", F.inline("runs"))
    fragments = _deduplicate_fragments(
        runs.withColumns({"offset": F.lit(0), "copies": F.lit(1)}), min_length
    )
    unique_runs = _find_unique_runs(
        _split_skewed_fragments(fragments, min_length, max_run_length, max_fragments),
        min_length,
    )
    spans = stage(
        _compute_duplicate_spans(
            candidates.join(unique_runs, "key", "left"), min_length
        )
    )

    passthrough = PassthroughColumns(docs, ["removed_spans", "kept_bytes", "kept_text"])
    result = docs.select(*passthrough.hidden, document_key().alias("key")).join(
        spans, "key", "left"
    )
    result = result.select(
        *passthrough.restored,
        F.coalesce("removed_spans", F.array()).alias("removed_spans")
    )
    result = result.withColumn(
        "kept_bytes", _remove_spans(text_bytes(), F.col("removed_spans"))
    )
    return result.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _with_runs(df: DataFrame, min_length: int, max_run_length: int) -> DataFrame:
    """Split ``data`` into runs of at most ``max_run_length`` windows."""
    return with_computed_fields(
        df,
        F.col("data"),
        lambda: partial(anchor_runs, min_length, min_length - max_run_length + 1),
        RUN_SCHEMA,
    )


def _find_candidate_runs(
    texts: DataFrame, min_length: int, max_run_length: int
) -> DataFrame:
    """Return, per document, the ``runs`` that may contain a duplicate window."""
    runs = stage(_with_runs(texts, min_length, max_run_length).drop("data")).select(
        "key", explode_runs()
    )
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("sightings").alias("sightings"))
        .where("sightings > 1")
    )
    candidates = null_safe_join(
        runs, repeated_anchors.select("anchor"), ["anchor"], "left_semi"
    )
    return stage(
        candidates.groupBy("key").agg(
            F.collect_set(F.struct("anchor", "start", "end")).alias("runs")
        )
    )


def _deduplicate_fragments(runs: DataFrame, min_length: int) -> DataFrame:
    """Deduplicate runs by their bytes and sum ``copies``. The document key and ``offset`` are valid only if ``copies`` is 1."""
    data = F.substring(
        "data", F.col("start") + 1, F.col("end") - F.col("start") + min_length - 1
    )
    location_aggs = [
        *(F.min(name).alias(name) for name in _DOCUMENT_KEY_COLUMNS),
        F.min(F.col("offset") + F.col("start")).alias("offset"),
    ]
    return stage(
        runs.groupBy("anchor", data.alias("data")).agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
    )


def _split_skewed_fragments(
    fragments: DataFrame, min_length: int, max_run_length: int, max_fragments: int
) -> DataFrame:
    """Re-split the fragments of skewed anchors. At one window each, an anchor's fragments are identical and merge."""
    unskewed_dfs = []
    while max_run_length > 1:
        skewed_anchors = stage(
            fragments.groupBy("anchor")
            .count()
            .where(F.col("count") > max_fragments)
            .select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        unskewed_dfs.append(
            null_safe_join(fragments, skewed_anchors, ["anchor"], "left_anti")
        )
        max_run_length = max(1, max_run_length // _REFINEMENT_FACTOR)
        resplit = _with_runs(
            null_safe_join(fragments, skewed_anchors, ["anchor"], "left_semi"),
            min_length,
            max_run_length,
        )
        fragments = _deduplicate_fragments(
            resplit.select(
                *_DOCUMENT_KEY_COLUMNS, "offset", "copies", "data", explode_runs()
            ),
            min_length,
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, fragments)


def _find_unique_runs(fragments: DataFrame, min_length: int) -> DataFrame:
    """Return, per document, the ``unique`` runs: windows within its fragments that have no duplicate."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_anchor_blocks(batches):
            yield from _find_unique_runs_in_block(block, min_length).to_batches()

    by_anchor = fragments.repartition("anchor").sortWithinPartitions("anchor")
    runs = by_anchor.mapInArrow(
        search_partition,
        "no_id boolean, doc_id long, text_hash long, start int, end int",
    )
    return runs.groupBy(F.struct(*_DOCUMENT_KEY_COLUMNS).alias("key")).agg(
        F.collect_list(F.struct("start", "end")).alias("unique")
    )


def _iter_anchor_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch fragments, sorted by anchor, into blocks that never split an anchor group."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        _, anchor_starts = np.unique(table["anchor"].to_numpy(), return_index=True)
        cumulative_bytes = np.cumsum(pc.binary_length(table["data"]).to_numpy())[
            anchor_starts
        ]
        block_starts = anchor_starts[
            np.unique(cumulative_bytes // _BLOCK_BYTES, return_index=True)[1]
        ]
        yield from map(table.slice, block_starts, np.diff(block_starts))
        pending = table.slice(block_starts[-1]).combine_chunks().to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_unique_runs_in_block(block: pa.Table, min_length: int) -> pa.Table:
    # Two copies of a fragment are enough for the Burrows-Wheeler transform to detect it as a duplicate.
    copies = np.minimum(block["copies"].to_numpy(), 2)
    is_repeated = find_repeated_positions(block["data"].to_pylist(), min_length, copies)
    block = block.take(np.repeat(np.arange(len(block)), copies))
    lengths = pc.binary_length(block["data"]).to_numpy()
    fragment_starts = np.cumsum(lengths + 1) - lengths - 1
    windows = concat_ranges(fragment_starts, lengths - min_length + 1)
    unique_windows = windows[~is_repeated[windows]]
    starts = unique_windows[np.diff(unique_windows, prepend=-2) != 1]
    ends = unique_windows[np.diff(unique_windows, append=-1) != 1] + 1
    fragment_idx = np.searchsorted(fragment_starts, starts, side="right") - 1
    shift = block["offset"].to_numpy()[fragment_idx] - fragment_starts[fragment_idx]
    runs = (
        block.select(_DOCUMENT_KEY_COLUMNS)
        .take(fragment_idx)
        .append_column("start", pa.array(starts + shift, pa.int32()))
    )
    return runs.append_column("end", pa.array(ends + shift, pa.int32()))


def _compute_duplicate_spans(documents: DataFrame, min_length: int) -> DataFrame:
    """Subtract the ``unique`` runs from the candidate ``runs`` and merge the remaining windows into byte spans."""
    unique_runs = F.coalesce("unique", F.array())
    byte_spans = F.col("covers")
    # Each unique run lies within a candidate run, so remaining runs start at a candidate's start or a unique run's end.
    starts = F.sort_array(F.concat("runs.start", unique_runs["end"]))
    ends = F.sort_array(F.concat("runs.end", unique_runs["start"]))
    remaining = F.zip_with(
        starts,
        ends,
        lambda start, end: F.when(start < end, _make_span(start, end + min_length - 1)),
    )
    opening_spans = F.filter(
        byte_spans,
        lambda span, i: F.coalesce(
            F.get(byte_spans, i - 1)["end"] < span["start"], F.lit(True)
        ),
    )
    closing_spans = F.filter(
        byte_spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(byte_spans, i + 1)["start"], F.lit(True)
        ),
    )
    merged = F.zip_with(opening_spans["start"], closing_spans["end"], _make_span)
    return documents.select("key", F.array_compact(remaining).alias("covers")).select(
        "key", merged.alias("removed_spans")
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_retained_segments(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    # Wrap the bytes in a single-element array so they are evaluated once rather than once per segment.
    return F.array_join(
        F.transform(F.array(data), extract_retained_segments)[0], ""
    ).cast("binary")
