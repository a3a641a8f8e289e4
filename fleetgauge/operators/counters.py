"""Replay updates to counters and gauges.

A *cell* is identified by host, record, tag set and metric. ``incr``, ``decr`` and ``set`` change a cell. ``remove``
deletes every cell with the same host and record whose tags are a superset of the remove's tags.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import format_key_value
from fleetgauge.functions.times import period_start
from fleetgauge.plans.hot_keys import MAX_ROWS_IN_TASK, apply_by_group_size
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.running import (
    Balance,
    NearestNonNull,
    explode_range,
    running,
    running_unsplit,
)
from fleetgauge.plans.staging import materialize

_RECORD_KEY = ["hostname", "record_name"]
_CELL_KEY = [*_RECORD_KEY, "tags", "metric"]
_ORDER_COLUMNS = ["ts_ms", "seq"]


def _match_remove_patterns(changes: DataFrame, removes: DataFrame) -> DataFrame:
    """Join each distinct tag set in ``changes`` to the distinct remove tag sets (``pattern``) that are subsets of it.

    Each pattern is indexed by its rarest tag, or by null if it is empty, and a tag set is compared only with patterns
    indexed by one of its own tags. This avoids a cross join within each host and record.
    """
    join_keys = [*_RECORD_KEY, "tag"]
    tag_sets = changes.select(*_RECORD_KEY, "tags").distinct()
    tag_sets = tag_sets.withColumn(
        "tag", F.explode(F.concat("tags", F.array(F.lit(None))))
    )
    patterns = (
        removes.select(*_RECORD_KEY, "pattern")
        .distinct()
        .withColumn("tag", F.explode_outer("pattern"))
    )
    pattern_index = (
        null_safe_join(patterns, tag_sets.groupBy(*join_keys).count(), join_keys)
        .groupBy(*_RECORD_KEY, "pattern")
        .agg(F.min(F.struct("count", "tag"))["tag"].alias("tag"))
    )
    return (
        null_safe_join(tag_sets, pattern_index, join_keys)
        .where(F.array_size(F.array_except("pattern", "tags")) == 0)
        .drop("tag")
    )


def _union_changes_and_removes(updates: DataFrame) -> DataFrame:
    """Union the removes with the changes, repeating each change per matching ``pattern``.

    Removes are never fanned out to the cells they delete.
    """
    changes = updates.where(F.col("op") != "remove")
    removes = updates.where(F.col("op") == "remove").withColumnRenamed(
        "tags", "pattern"
    )
    changes_with_patterns = null_safe_join(
        changes,
        _match_remove_patterns(changes, removes),
        [*_RECORD_KEY, "tags"],
        "left",
    )
    return changes_with_patterns.unionByName(removes, allowMissingColumns=True)


def _compute_running_values(df: DataFrame, run: Callable[..., DataFrame]) -> DataFrame:
    """Find the previous and next remove for each change, then compute each cell's running value between removes."""
    op, value = F.col("op"), F.col("value")
    removal = F.when(op == "remove", F.struct(*_ORDER_COLUMNS))
    changes = (
        run(
            df,
            [*_RECORD_KEY, "pattern"],
            _ORDER_COLUMNS,
            before=NearestNonNull(removal),
            after=NearestNonNull(removal, backward=True),
        )
        .where(op != "remove")
        .groupBy("seq", "ts_ms", *_CELL_KEY, "op", "value")
        .agg(
            F.max("before")["seq"].alias("life"),
            F.min("after.ts_ms").alias("removed_ms"),
        )
    )
    balance_entry = Balance.entry(
        amount=F.when(op == "decr", -value).otherwise(value), resets=op == "set"
    )
    return run(changes, [*_CELL_KEY, "life"], _ORDER_COLUMNS, balance=balance_entry)


def replay_changes(
    updates: DataFrame, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Return the deduplicated changes, each with its cell's ``value_after`` and next removal time, if any."""

    def replay_regular_keys(regular_updates: DataFrame) -> DataFrame:
        return _compute_running_values(
            _union_changes_and_removes(regular_updates).repartition(*_RECORD_KEY),
            running_unsplit,
        )

    def replay_hot_keys(hot_updates: DataFrame) -> DataFrame:
        return _compute_running_values(_union_changes_and_removes(hot_updates), running)

    op = F.col("op")
    is_change = (
        op.isin("incr", "decr", "set")
        & F.col("metric").isNotNull()
        & F.col("value").isNotNull()
    )
    valid_updates = updates.where(is_change | (op == "remove")).withColumn(
        "tags", F.sort_array(F.array_distinct("tags"))
    )
    valid_updates = materialize(
        valid_updates.select("seq", "ts_ms", *_CELL_KEY, "op", "value").distinct()
    )
    formatted_tags = F.transform(
        "tags", lambda tag: format_key_value(tag["name"], tag["value"])
    )
    return apply_by_group_size(
        valid_updates,
        _RECORD_KEY,
        max_rows_in_task,
        replay_regular_keys,
        replay_hot_keys,
    ).select(
        *_ORDER_COLUMNS,
        *_CELL_KEY,
        F.concat_ws(",", F.sort_array(F.array_distinct(formatted_tags))).alias(
            "tags_text"
        ),
        F.col("balance.amount").alias("value_after"),
        "removed_ms",
    )


def snapshot_values(
    updates: DataFrame, period_ms: int, touched_only: bool = False
) -> DataFrame:
    """Return each existing cell's value at the end of every period from its first change to its last.

    ``touched`` marks periods in which the cell received a change, even if its value stayed the same.
    """
    period_end_values = (
        replay_changes(updates)
        .groupBy(
            period_start("ts_ms", period_ms).alias("changed_ms"),
            *_CELL_KEY,
            "tags_text",
        )
        .agg(
            F.max_by(
                F.struct("value_after", "removed_ms"), F.struct(*_ORDER_COLUMNS)
            ).alias("last")
        )
    )
    # Each cell has at most one row per period here, so window partition size is bounded by the time span.
    next_change = F.lead("changed_ms").over(
        Window.partitionBy(*_CELL_KEY).orderBy("changed_ms")
    )
    next_period = F.col("changed_ms") + period_ms
    valid_until = next_period if touched_only else F.coalesce(next_change, next_period)
    last_period = (
        F.least(valid_until, period_start("last.removed_ms", period_ms)) - period_ms
    )
    return explode_range(
        period_end_values, "period_ms", F.col("changed_ms"), last_period, period_ms
    ).select(
        *_RECORD_KEY,
        "tags_text",
        "metric",
        "period_ms",
        F.col("last.value_after").alias("value"),
        (F.col("period_ms") == F.col("changed_ms")).alias("touched"),
    )
