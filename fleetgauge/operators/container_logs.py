"""Select, bundle and excerpt container logs, and join them to application history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.ids import parse_container_id, is_application_master
from fleetgauge.plans.joins import null_safe_join

POLICIES = ("all", "master", "master_and_failed")
TAIL_BYTES = 4096


def application_id_from_path(path: str = "path") -> Column:
    """Extract the application ID from a log path of the form ``.../<application>/<container>/<log type>``."""
    return F.split_part(path, F.lit("/"), F.lit(-3))


def select_container_logs(
    files: DataFrame, containers: DataFrame, policy: str
) -> DataFrame:
    """Return the node-local container logs retained by ``policy``. A non-zero exit status counts as a failure."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    logs = files.where(F.col("container_id").isNotNull() & F.col("node_id").isNotNull())
    if policy == "all":
        return logs
    if policy == "master":
        return logs.where(is_application_master("container_id"))
    failed_containers = containers.where(F.col("exit_status") != 0).select(
        "container_id", F.lit(True).alias("failed")
    )
    flagged_logs = null_safe_join(logs, failed_containers, ["container_id"], "left")
    return flagged_logs.where(
        is_application_master("container_id") | F.col("failed")
    ).drop("failed")


def with_bundle(logs: DataFrame) -> DataFrame:
    """Add each log's ``bundle`` name: ``<owner>/logs/<application>/<host>_<port>``."""
    node = F.translate("node_id", ":", "_")
    return logs.withColumn(
        "bundle",
        F.concat_ws("/", "owner", F.lit("logs"), application_id_from_path(), node),
    )


def select_bundles(
    bundled_logs: DataFrame,
    user: str,
    application: str | None = None,
    node: str | None = None,
) -> DataFrame:
    """Filter bundled logs by user, optionally narrowing to one application and then to one node."""
    if application is None and node is not None:
        raise ValueError("a node can be chosen only within an application")
    prefix = f"{user}/logs/" if application is None else f"{user}/logs/{application}/"
    bundle = F.col("bundle")
    return bundled_logs.where(
        bundle.startswith(prefix)
        if node is None
        else bundle == prefix + node.replace(":", "_")
    )


def fetch_logs(
    logs: DataFrame,
    user: str | None = None,
    application: str | None = None,
    container: str | None = None,
    log_type: str | None = None,
    start: int = -TAIL_BYTES,
    end: int | None = None,
) -> DataFrame:
    """Return a byte range of each matching container log.

    Negative offsets count from the end. Both offsets are clamped to the bounds of the log.
    """
    filters = [
        (F.col("owner"), user),
        (application_id_from_path(), application),
        (F.col("container_id"), container),
        (F.col("log_type"), log_type),
    ]
    logs = logs.where(F.col("container_id").isNotNull() & F.col("content").isNotNull())
    for column, value in filters:
        if value is not None:
            logs = logs.where(column == value)
    size = F.length("content").cast("bigint")

    def clamp_offset(offset: int) -> Column:
        return (
            F.greatest(size + offset, F.lit(0))
            if offset < 0
            else F.least(size, F.lit(offset))
        )

    from_byte = clamp_offset(start)
    to_byte = size if end is None else F.greatest(clamp_offset(end), from_byte)
    excerpt = F.col("content").substr(
        (from_byte + 1).cast("int"), (to_byte - from_byte).cast("int")
    )
    return logs.select(
        "path",
        size.alias("n_bytes"),
        from_byte.alias("from_byte"),
        to_byte.alias("to_byte"),
        excerpt.alias("excerpt"),
    )


def with_lineage(df: DataFrame, id_col: str = "container_id") -> DataFrame:
    """Add a ``valid`` flag and the application, attempt and container IDs parsed from ``id_col``."""
    return df.withColumns(parse_container_id(id_col))


def link_to_history(
    df: DataFrame, history: DataFrame, applications: DataFrame
) -> DataFrame:
    """Enrich ``with_lineage`` output with the container's ``in_history`` flag and the application's ``queue``."""
    known_ids = (
        history.where(F.col("level") == "container")
        .select(F.col("record_id").alias("canonical_id"))
        .distinct()
    )
    joined = null_safe_join(
        df, known_ids.withColumn("in_history", F.lit(True)), ["canonical_id"], "left"
    )
    joined = joined.withColumn(
        "in_history", F.when(F.col("valid"), F.col("in_history").isNotNull())
    )
    return null_safe_join(
        joined,
        applications.select("application_id", "queue"),
        ["application_id"],
        "left",
    )
