"""Jobs on the log listing (``log_files``): parse logs into tables, bundle them and apply archive retention."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.pieces import CHUNK_BYTES, split_chunks
from fleetgauge.functions.times import DAY_MS, MIN_DATE_MS, period_start
from fleetgauge.operators.container_logs import (
    link_to_history,
    select_container_logs,
    with_bundle,
    with_lineage,
)
from fleetgauge.operators.history import merge_lifecycle
from fleetgauge.operators.listings import find_log_folders_with_expiry, exclude_folders
from fleetgauge.operators.log_parsing import (
    JSON_LOG_TYPE,
    TEXT_LOG_TYPES,
    application_summaries,
    audit_entries,
    log_events,
)
from fleetgauge.operators.log_segments import parse_chunks
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.staging import materialize
from fleetgauge.session import run_concurrently
from fleetgauge.sources.files import FileTree
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.layouts import DatePartitioning
from fleetgauge.sources.table import Table

RETENTION_MS = 7 * DAY_MS
_EVENT_LOG_TYPES = [*TEXT_LOG_TYPES, JSON_LOG_TYPE]

Parser = Callable[[DataFrame], DataFrame]


class LoadResult(NamedTuple):
    """A job's output table and its table of rejected input."""

    table: Table
    rejects: Table


def _load_listed_logs(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    log_types: list[str],
    parser: Parser,
    piece_bytes: int,
) -> LoadResult:
    """Parse and save the listed logs. Files larger than ``piece_bytes`` are split into chunks and parsed in parallel."""
    files = load_table(spark, input_dir, "log_files", spread=True)
    files = files.where(
        F.col("log_type").isin(log_types) & F.col("content").isNotNull()
    )
    is_large = F.col("length") > piece_bytes
    columns = ["path", "node_id", "log_type", "content"]
    parsed = parser(files.where(~is_large.eqNullSafe(True)).select(columns))
    if not files.where(is_large).isEmpty():
        chunks = split_chunks(
            files.where(is_large).select(*columns, F.lit(0).alias("byte_offset")),
            piece_bytes,
        )
        parsed = parsed.unionByName(parse_chunks(chunks, parser))
    return _save_parsed_lines(spark, table_path, files.select("path"), parsed)


def _save_parsed_lines(
    spark: SparkSession, table_path: str, source_paths: DataFrame, parsed: DataFrame
) -> LoadResult:
    """Upsert the parsed lines. Reloading a file replaces all its previous lines and rejects, regardless of date.

    A small index table tracks the days on which each file has had lines, so only those partitions are scanned.
    """
    parsed, is_valid = materialize(parsed), F.col("reason").isNull()
    lines = Table(spark, table_path, keys=["path"], layout=DatePartitioning("ts_ms"))
    rejects = Table(spark, f"{table_path}_rejects", keys=["path"])

    def upsert_lines() -> None:
        day = period_start(F.greatest("ts_ms", F.lit(MIN_DATE_MS)), DAY_MS).alias(
            "ts_ms"
        )
        day_index = Table(spark, f"{table_path}_days", keys=["path", "ts_ms"])
        day_index.append_unseen(parsed.where(is_valid).select("path", day).distinct())
        lines.upsert(
            parsed.where(is_valid).drop("reason", "line"),
            null_safe_join(day_index.read(), source_paths, ["path"], "left_semi"),
        )

    rejected_lines = parsed.where(~is_valid).select("path", "line_no", "reason", "line")
    run_concurrently(
        spark, upsert_lines, lambda: rejects.upsert(rejected_lines, stale=source_paths)
    )
    return LoadResult(lines, rejects)


def load_log_events(
    spark: SparkSession, input_dir: str, output_dir: str, piece_bytes: int = CHUNK_BYTES
) -> LoadResult:
    """Load events from daemon and container logs, including their stack traces."""
    return _load_listed_logs(
        spark,
        input_dir,
        f"{output_dir}/log_events",
        _EVENT_LOG_TYPES,
        log_events,
        piece_bytes,
    )


def load_log_tree(
    spark: SparkSession,
    root: str,
    output_dir: str,
    glob: str,
    log_type: str = "daemon",
    piece_bytes: int = CHUNK_BYTES,
) -> LoadResult:
    """Load events from log files of any size under ``root`` that match a glob such as ``/*/daemon/*.log``."""
    if log_type not in _EVENT_LOG_TYPES:
        raise ValueError(
            f"log_type must be one of {_EVENT_LOG_TYPES}, not {log_type!r}"
        )

    def with_log_metadata(files: DataFrame, *columns: str) -> DataFrame:
        metadata_cols = F.lit(None).cast("string").alias("node_id"), F.lit(
            log_type
        ).alias("log_type")
        return files.select("path", *metadata_cols, *columns)

    (tree, matches_glob), is_large = (
        FileTree.around(spark, root, glob),
        F.col("n_bytes") > piece_bytes,
    )
    parsed = log_events(
        with_log_metadata(tree.read(matches_glob & ~is_large), "content")
    )
    if tree.paths(matches_glob & is_large):
        chunks = with_log_metadata(
            tree.read_pieces(matches_glob & is_large, piece_bytes),
            "byte_offset",
            "content",
        )
        parsed = parsed.unionByName(parse_chunks(chunks, log_events))
    return _save_parsed_lines(
        spark,
        f"{output_dir}/log_events",
        tree.files.where(matches_glob).select("path"),
        parsed,
    )


def load_audit_log(
    spark: SparkSession, input_dir: str, output_dir: str, piece_bytes: int = CHUNK_BYTES
) -> LoadResult:
    """Load the audit logs."""
    return _load_listed_logs(
        spark,
        input_dir,
        f"{output_dir}/audit_log",
        ["audit"],
        audit_entries,
        piece_bytes,
    )


def load_application_summaries(
    spark: SparkSession, input_dir: str, output_dir: str, piece_bytes: int = CHUNK_BYTES
) -> LoadResult:
    """Load the application summary logs."""
    table_path = f"{output_dir}/application_summaries"
    return _load_listed_logs(
        spark, input_dir, table_path, ["summary"], application_summaries, piece_bytes
    )


def bundle_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    policy: str = "master_and_failed",
) -> LoadResult:
    """Bundle container logs by user, application and node, and list unreadable logs in a separate table.

    A bundle is a contiguous range of rows in a sorted table. Large bundles span files, and small ones share a file.
    """
    containers = merge_lifecycle(
        load_table(spark, input_dir, "history_events"), "container"
    )
    logs = with_bundle(
        select_container_logs(
            load_table(spark, input_dir, "log_files"), containers, policy
        )
    )
    is_readable = F.col("content").isNotNull()
    bundles = Table(
        spark,
        f"{output_dir}/log_bundles",
        order=["bundle", "container_id", "log_type", "path"],
    )
    unreadable = Table(spark, f"{output_dir}/unreadable_logs")
    return LoadResult(
        *run_concurrently(
            spark,
            lambda: bundles.replace(logs.where(is_readable)),
            lambda: unreadable.replace(logs.where(~is_readable).drop("content")),
        )
    )


def trace_log_lineage(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Join each container log to its application and queue, and quarantine logs with a malformed container id."""
    files = load_table(spark, input_dir, "log_files")
    logs = with_lineage(
        files.where(F.col("container_id").isNotNull()).select("path", "container_id")
    )
    malformed = logs.where(~F.col("valid")).select("path", "container_id")
    Table(spark, f"{output_dir}/malformed_container_ids").replace(malformed)
    history = load_table(spark, input_dir, "history_events")
    return link_to_history(logs, history, merge_lifecycle(history, "application"))


def sweep_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    now_ms: int,
    retention_ms: int = RETENTION_MS,
) -> Table:
    """Check each archived application folder for expiry, list those to delete and write the listing without them."""
    files = load_table(spark, input_dir, "log_files")
    folder_status = Table(spark, f"{output_dir}/log_folders").replace(
        find_log_folders_with_expiry(files, now_ms - retention_ms)
    )
    expired = folder_status.read().where("expired").select("path")
    run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/folders_to_delete").replace(expired),
        lambda: Table(spark, f"{output_dir}/log_files").replace(
            exclude_folders(files, expired)
        ),
    )
    return folder_status
