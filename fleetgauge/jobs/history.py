"""The history store: a log of start and finish records, plus application, attempt and container tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.accounting import (
    container_runs,
    daily_usage,
    invalid_run_reason,
)
from fleetgauge.operators.applications import MAX_FINISHED, with_retention_status
from fleetgauge.operators.history import (
    CHILDREN,
    LEVELS,
    look_up_items,
    merge_lifecycle,
    rejection_reason,
)
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.staging import materialize
from fleetgauge.schemas import HISTORY_EVENTS_SCHEMA
from fleetgauge.session import run_concurrently
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.layouts import ValuePartitioning
from fleetgauge.sources.table import Table

_APPLICATIONS_PER_COHORT = 100_000
# Table metadata key for the cohorts that contain a child whose id maps to a different cohort than its parent's.
_MISMATCHED_COHORTS_KEY = "stray_cohorts"


def _cohort_expr(id_col: str) -> str:
    """Return a SQL expression that derives the cohort from the application number embedded in every id.

    Application numbers increase over time, so a load touches only the latest cohort partitions.
    """
    return f"coalesce(try_cast(split_part({id_col}, '_', 3) AS int) div {_APPLICATIONS_PER_COHORT}, 0)"


class HistoryStore:
    """The history tables stored under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        log_layout = ValuePartitioning(
            {"kind": "level", "cohort": _cohort_expr("record_id")}
        )
        self.log = Table(
            spark,
            f"{base_dir}/history_events",
            HISTORY_EVENTS_SCHEMA,
            ["seq"],
            layout=log_layout,
        )
        self.rejects = Table(
            spark,
            f"{base_dir}/history_rejects",
            f"{HISTORY_EVENTS_SCHEMA}, reason string",
            ["seq"],
        )
        self.levels = {
            level: Table(
                spark,
                f"{base_dir}/{level}s",
                None,
                [key],
                [key],
                ValuePartitioning({"cohort": _cohort_expr(key)}),
            )
            for level, key in ((level, f"{level}_id") for level in LEVELS)
        }

    def attempts_of(self, application_id: str) -> DataFrame:
        return self._children("attempt", application_id)

    def containers_of(self, attempt_id: str) -> DataFrame:
        return self._children("container", attempt_id)

    def get(self, level: str, item_id: str, with_children: bool = True) -> DataFrame:
        """Run :func:`look_up_items` for one id, reading only the partitions that may contain it or its children."""
        item = self._near(level, item_id).where(F.col(f"{level}_id") == item_id)
        children = (
            self._children(CHILDREN[level], item_id)
            if with_children and level in CHILDREN
            else None
        )
        return look_up_items(self._as_row(level, item_id), level, item, children)

    def look_up(self, level: str, ids_df: DataFrame) -> DataFrame:
        """Run :func:`look_up_items` for a DataFrame of ids, including their children."""
        children = self.levels[CHILDREN[level]].read() if level in CHILDREN else None
        return look_up_items(ids_df, level, self.levels[level].read(), children)

    def _as_row(self, level: str, item_id: str) -> DataFrame:
        return self.log.spark.range(1, numPartitions=1).select(
            F.lit(item_id).alias(f"{level}_id")
        )

    def _near(
        self, level: str, item_id: str, extra_partitions: Sequence[str] = ()
    ) -> DataFrame:
        table = self.levels[level]
        return table.read(
            [*table.partitions_of(self._as_row(level, item_id)), *extra_partitions]
        )

    def _children(self, level: str, parent_id: str) -> DataFrame:
        return self._near(
            level, parent_id, self.log.notes().get(_MISMATCHED_COHORTS_KEY, ())
        ).where(F.col("parent_id") == parent_id)


def _find_mismatched_cohorts(records: DataFrame) -> set[str]:
    parent_expr = "CASE level WHEN 'attempt' THEN application_id WHEN 'container' THEN attempt_id END"
    mismatched = records.where(
        f"{parent_expr} IS NOT NULL AND {_cohort_expr(parent_expr)} != {_cohort_expr('record_id')}"
    )
    return {
        f"cohort={cohort}"
        for (cohort,) in mismatched.selectExpr(_cohort_expr("record_id"))
        .distinct()
        .collect()
    }


def load_history(spark: SparkSession, input_dir: str, output_dir: str) -> HistoryStore:
    """Append new ``history_events`` records to the log, then recompute and upsert the rows for the affected ids."""
    store = HistoryStore(spark, output_dir)
    records = load_table(spark, input_dir, "history_events").withColumn(
        "reason", rejection_reason()
    )
    valid_records = records.where(F.col("reason").isNull()).drop("reason")
    is_first_load = not store.log.exists()
    mismatched_cohorts = sorted(
        _find_mismatched_cohorts(valid_records).union(
            store.log.notes().get(_MISMATCHED_COHORTS_KEY, ())
        )
    )
    run_concurrently(
        spark,
        lambda: store.rejects.upsert(records.where(F.col("reason").isNotNull())),
        lambda: store.log.append(
            store.log.unseen(valid_records),
            notes={_MISMATCHED_COHORTS_KEY: mismatched_cohorts},
        ),
    )
    join_keys = ["level", "record_id"]
    if is_first_load:
        affected_records = store.log.read()
    else:
        affected_records = null_safe_join(
            store.log.read_near(valid_records),
            valid_records.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
    run_concurrently(
        spark,
        *[
            partial(table.upsert, merge_lifecycle(affected_records, level))
            for level, table in store.levels.items()
        ],
    )
    return store


def trim_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    max_finished: int = MAX_FINISHED,
) -> DataFrame:
    """Write the history without the oldest finished applications, and list the dropped ones in a separate table.

    Returns the retention status of every application.
    """
    history = load_table(spark, input_dir, "history_events")
    retention_status = with_retention_status(
        merge_lifecycle(history, "application"), max_finished
    )
    dropped = Table(spark, f"{output_dir}/dropped_applications").replace(
        retention_status.where(~F.col("kept")).drop("kept")
    )
    trimmed = null_safe_join(
        history,
        dropped.read().select("application_id"),
        ["application_id"],
        "left_anti",
    )
    Table(spark, f"{output_dir}/history_events").replace(trimmed)
    return retention_status


def account_usage(
    spark: SparkSession, input_dir: str, output_dir: str, now_ms: int
) -> Table:
    """Write daily resource usage per queue and user up to ``now_ms``, and list the containers that cannot be charged."""
    history = load_table(spark, input_dir, "history_events")
    containers = merge_lifecycle(history, "container")
    applications = merge_lifecycle(history, "application")
    runs = materialize(container_runs(containers, applications, now_ms))
    invalid_runs = runs.withColumn("reason", invalid_run_reason(now_ms)).dropna(
        subset="reason"
    )
    Table(spark, f"{output_dir}/uncharged_containers").replace(invalid_runs)
    return Table(spark, f"{output_dir}/daily_usage").replace(daily_usage(runs, now_ms))
