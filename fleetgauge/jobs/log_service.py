"""The log service: aggregate container log files of any size into bundles, and print them by application."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.pieces import CHUNK_BYTES
from fleetgauge.operators.container_logs import application_id_from_path
from fleetgauge.operators.log_dumps import DUMP_KEY, LOG_ORDER, dump_logs
from fleetgauge.plans.staging import materialize
from fleetgauge.session import run_concurrently
from fleetgauge.sources.files import FileTree
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.table import Table


class LogArchive:
    """Aggregated logs stored under one directory.

    Each row in ``bundles`` is a log chunk. A bundle is the contiguous range of rows for one user, application and node.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        sort_cols = [*DUMP_KEY, *LOG_ORDER, "byte_offset"]
        self.bundles = Table(
            spark, f"{base_dir}/bundled_pieces", order=sort_cols, lookup="container_id"
        )
        self.unreadable = Table(spark, f"{base_dir}/unreadable_logs")
        self.dumps = Table(
            spark, f"{base_dir}/log_dumps", order=[*DUMP_KEY, "byte_offset"]
        )

    def gather(
        self, listing: DataFrame, root: str, piece_bytes: int = CHUNK_BYTES
    ) -> None:
        """Read the listed container logs from ``root`` and bundle them. Missing files are recorded in ``unreadable``."""
        logs = (
            listing.where(~F.col("is_dir"))
            .dropna(subset=LOG_ORDER)
            .withColumn("application", application_id_from_path())
        )
        tree = FileTree(listing.sparkSession, root)
        file_exists = F.col("n_bytes").isNotNull()
        logs = materialize(
            logs.select(*DUMP_KEY, *LOG_ORDER).join(
                tree.files.drop("modified_ms"), "path", "left"
            )
        )

        def write_bundles() -> None:
            node_col, *sort_cols = LOG_ORDER
            chunks = tree.read_in_ranges(
                logs.where(file_exists), [*DUMP_KEY, node_col], sort_cols, piece_bytes
            )
            self.bundles.replace_as_dealt(chunks)

        missing_logs = logs.where(~file_exists).drop("n_bytes")
        run_concurrently(
            listing.sparkSession,
            write_bundles,
            lambda: self.unreadable.replace(missing_logs),
        )

    def dump(
        self,
        application: str | None = None,
        container: str | None = None,
        owner: str | None = None,
    ) -> DataFrame:
        """Run :func:`dump_logs` on the matching bundles. Predicate pushdown skips the files and pages of all others."""
        bundles = self.bundles.read()
        for col_name, value in (
            ("application", application),
            ("container_id", container),
            ("owner", owner),
        ):
            if value is not None:
                bundles = bundles.where(F.col(col_name) == value)
        return dump_logs(bundles)


def run_log_service(
    spark: SparkSession,
    input_dir: str,
    root: str,
    output_dir: str,
    piece_bytes: int = CHUNK_BYTES,
) -> LogArchive:
    """Bundle the container logs listed in ``log_files``, reading them from ``root``, and write all dumps.

    Each table is replaced atomically, so an interrupted run is safe to retry.
    """
    archive = LogArchive(spark, output_dir)
    archive.gather(load_table(spark, input_dir, "log_files"), root, piece_bytes)
    archive.dumps.replace_as_dealt(archive.dump())
    return archive


def print_logs(
    spark: SparkSession,
    archive_dir: str,
    application: str,
    container: str | None = None,
    owner: str | None = None,
) -> None:
    """Print the aggregated logs of an application, or of one of its containers."""
    chunks = LogArchive(spark, archive_dir).dump(application, container, owner)
    for (content,) in (
        chunks.orderBy(*DUMP_KEY, "byte_offset").select("content").toLocalIterator()
    ):
        sys.stdout.buffer.write(content)
