"""Exact deduplication that handles heavy hitters separately to avoid skew, using only built-in Spark functions.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the row with the longest
original text, then the smallest ID. If rows still tie, exactly one is kept.

1. A Misra-Gries sketch finds the digests that may be frequent.
2. These few candidates are counted exactly, which also selects the winning row of each. The winners are broadcast, so
   large groups are resolved without shuffling their rows.
3. All other digests are shuffled. None of their groups holds more than ``6 / counters`` of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import WHITE_SPACE, PassthroughColumns, stage, text_or_empty

SKETCH_COUNTERS = 10_000
# Number of tasks that merge the per-partition sketches before the final merge.
_MERGE_TASKS = 256


def text_digest() -> Column:
    return F.sha2(
        F.regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", ""), 256
    ).alias("text_sha256")


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return at most ``counters`` values of ``text_sha256``, including all with a row share above ``6 / counters``.

    Spark's top-k aggregate is the mergeable Misra-Gries sketch of Anderson et al. (2017): a fixed-size table of
    counters. When a new value arrives and the table is full, all counters are decremented and any at zero are evicted.
    """
    sketch_size = F.lit(counters)
    sketches = digests.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("text_sha256"), sketch_size
        ).alias("summary")
    )
    # Group by a constant so that empty input yields no groups. A global aggregate fails with no sketches to merge.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("summary"), sketch_size).alias(
            "summary"
        )
    )
    top_items = merged.select(
        F.inline(
            F.call_function("approx_top_k_estimate", F.col("summary"), sketch_size)
        )
    )
    return top_items.select(F.col("item").alias("text_sha256"))


def label_copies(docs: DataFrame, counters: int = SKETCH_COUNTERS) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Null, empty and whitespace-only texts form one group. Identical rows each count towards the group size, and at most
    one of them is kept.
    """
    digests = _stage_digests(docs)
    winners = F.broadcast(_resolve_heavy_hitters(digests, counters))
    frequent = digests.join(winners, "text_sha256")
    digest_window = Window.partitionBy("text_sha256")
    infrequent = digests.join(winners, "text_sha256", "left_anti").withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": F.min("claim").over(digest_window),
        }
    )
    return frequent.unionByName(infrequent).select(
        F.col("claim.merit.doc_id").alias("doc_id"),
        F.col("winner.merit.doc_id").alias("keep_id"),
        "group_size",
        (F.col("claim.row_no") == F.col("winner.row_no")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, counters: int = SKETCH_COUNTERS) -> DataFrame:
    """Deduplicate ``docs``, returning the documents that ``label_copies`` keeps, with all their columns.

    Duplicates of a frequent text that rank below its winning row are filtered out before the shuffle.
    """
    winners = _resolve_heavy_hitters(_stage_digests(docs), counters).withColumnRenamed(
        "text_sha256", "heavy_digest"
    )
    is_outranked = (F.col("text_sha256") == F.col("heavy_digest")) & (
        F.col("merit") > F.col("winner.merit")
    )
    passthrough = PassthroughColumns(docs)
    candidates = docs.select(
        *passthrough.hidden, text_digest(), _dedup_sort_key()
    ).join(F.broadcast(winners), is_outranked, "left_anti")
    return passthrough.first_rows(candidates, "text_sha256", "merit").select(
        passthrough.restored
    )


def _dedup_sort_key() -> Column:
    """Return a sort key that puts the row to keep first: longest text, then smallest ID with nulls last."""
    negative_length = (-F.length(text_or_empty())).alias("shortness")
    return F.struct(
        negative_length, F.col("doc_id").isNull().alias("no_id"), "doc_id"
    ).alias("merit")


def _stage_digests(docs: DataFrame) -> DataFrame:
    """Materialize the narrow digest table that all passes read, so its row numbers stay stable across task retries."""
    unique_sort_key = F.struct(
        _dedup_sort_key(), F.monotonically_increasing_id().alias("row_no")
    )
    return stage(docs.select(text_digest(), unique_sort_key.alias("claim")))


def _resolve_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact group size and winner of each candidate digest with duplicates (at most ``counters`` rows)."""
    candidates = digests.join(
        F.broadcast(find_frequent_digests(digests, counters)),
        "text_sha256",
        "left_semi",
    )
    group_stats = candidates.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"), F.min("claim").alias("winner")
    )
    return stage(group_stats.where("group_size > 1"))
