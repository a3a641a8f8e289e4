"""Reports computed from a file listing, without accessing the files themselves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import path_prefixes
from fleetgauge.functions.numbers import sum_or_zero
from fleetgauge.plans.joins import null_safe_join

ARCHIVE_ROOT = "/archive"


def summarize_folders(files: DataFrame) -> DataFrame:
    """Compute recursive byte, file and folder counts for each listed folder. The folder count includes itself.

    Rows are pre-aggregated by their nearest folder, so only those subtotals are rolled up to the ancestors.
    """
    is_dir, path = F.col("is_dir"), F.col("path")
    parent = F.when(
        path.contains("/"), F.regexp_replace(path, r"/[^/]*+\z", "")
    ).otherwise("/")
    subtotals = files.groupBy(
        F.when(is_dir, path).otherwise(parent).alias("folder")
    ).agg(
        sum_or_zero(F.when(~is_dir, F.col("length"))).alias("n_bytes"),
        F.count_if(~is_dir).alias("n_files"),
        F.count_if(is_dir).alias("n_dirs"),
    )
    is_listed = F.bool_or((path == F.col("folder")) & (F.col("n_dirs") > 0))
    return (
        subtotals.withColumn(
            "path", F.explode(F.array_union(path_prefixes("folder", "/"), F.lit(["/"])))
        )
        .groupBy("path")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_bytes", "n_files", "n_dirs")],
            is_listed.alias("is_listed"),
        )
        .where("is_listed")
        .drop("is_listed")
    )


def _application_folder(root: str, suffix_pattern: str) -> Column:
    """Extract the ``<root>/<user>/logs/<application>`` prefix if the rest matches ``suffix_pattern``, else ''."""
    return F.regexp_extract(
        "path", rf"(?s)\A(\Q{root}\E/[^/]++/logs/[^/]++){suffix_pattern}\z", 1
    )


def find_log_folders_with_expiry(
    files: DataFrame, cutoff_ms: int, root: str = ARCHIVE_ROOT
) -> DataFrame:
    """Return each application's archive folder, marked ``expired`` if it and its direct children predate the cutoff."""
    is_child = F.col("path") != F.col("folder")
    return (
        files.where(F.col("path").startswith(f"{root}/"))
        .withColumn("folder", _application_folder(root, "(?:/[^/]++)?"))
        .where(F.col("folder") != "")
        .groupBy("folder")
        .agg(
            F.bool_or(~is_child & F.col("is_dir")).alias("is_listed"),
            F.count_if(is_child).alias("n_entries"),
            sum_or_zero(F.when(is_child & ~F.col("is_dir"), F.col("length"))).alias(
                "n_bytes"
            ),
            F.max("modified_ms").alias("newest_ms"),
        )
        .where("is_listed")
        .select(F.col("folder").alias("path"), "n_entries", "n_bytes", "newest_ms")
        .withColumn("expired", F.col("newest_ms") < cutoff_ms)
    )


def exclude_folders(
    files: DataFrame, folders: DataFrame, root: str = ARCHIVE_ROOT
) -> DataFrame:
    """Filter the given application folders and all their descendants out of the listing."""
    with_folder = files.withColumn("folder", _application_folder(root, ".*"))
    return null_safe_join(
        with_folder,
        folders.select(F.col("path").alias("folder")),
        ["folder"],
        "left_anti",
    ).drop("folder")
