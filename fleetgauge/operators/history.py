"""Workload history: applications, attempts and containers, each built from a start and a finish record."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetgauge.plans.joins import null_safe_join

PHASES = ("start", "finish")
# Columns in each level's start record, in addition to ``start_ms``.
START_COLUMNS = {
    "application": (
        "app_name",
        "app_type",
        "user_name",
        "queue",
        "tags",
        "view_acl",
        "submit_ms",
    ),
    "attempt": ("host", "rpc_port", "master_container_id"),
    "container": ("node_id", "memory_mb", "vcores", "priority"),
}
FINISH_COLUMNS = ("finish_ms", "state", "exit_status", "diagnostics", "tracking_url")
LEVELS = tuple(START_COLUMNS)
# Ancestor id columns for each level, with the direct parent last.
ANCESTORS = {
    "application": (),
    "attempt": ("application_id",),
    "container": ("application_id", "attempt_id"),
}
# Each level's child level, and the column that identifies where an item ran.
CHILDREN = {"application": "attempt", "attempt": "container"}
LOCATIONS = {"application": "queue", "attempt": "host", "container": "node_id"}

UNAVAILABLE = "N/A"


def rejection_reason() -> Column:
    """Return the reason a history record is invalid, or null if it is valid."""
    unknown_level = F.when(~F.col("level").isin(*LEVELS), "unknown_level")
    return unknown_level.when(~F.col("phase").isin(*PHASES), "unknown_phase")


def merge_lifecycle(history: DataFrame, level: str) -> DataFrame:
    """Merge the latest start and finish records into one row per ``<level>_id``.

    If either record is missing, its columns are null. ``filed_under`` lists the distinct application ids that the
    two records reference, the start record's first. Each column is aggregated separately so that column pruning
    limits the scan to the columns the caller uses.
    """
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}, not {level!r}")

    def latest(phase: str, name: str) -> Column:
        return F.max_by(name, F.when(F.col("phase") == phase, F.col("seq")))

    has_start, has_finish = (F.bool_or(F.col("phase") == phase) for phase in PHASES)
    columns = {
        **{
            name: F.when(has_start, latest("start", name)).otherwise(
                latest("finish", name)
            )
            for name in ANCESTORS[level]
        },
        "has_start": has_start,
        "has_finish": has_finish,
        **{name: latest("start", name) for name in ("start_ms", *START_COLUMNS[level])},
        **{name: latest("finish", name) for name in FINISH_COLUMNS},
        "n_records": F.count("*"),
        "filed_under": F.array_distinct(
            F.array_compact(
                F.array(*[latest(phase, "application_id") for phase in PHASES])
            )
        ),
    }
    if level != "container":
        columns["final_status"] = F.coalesce(
            latest("finish", "final_status"), F.lit("UNDEFINED")
        )
    if ANCESTORS[level]:
        columns["parent_id"] = F.coalesce(
            *[latest(phase, ANCESTORS[level][-1]) for phase in PHASES]
        )
    if level == "attempt":
        columns["attempt_no"] = F.greatest(
            latest("start", "attempt_no"), latest("finish", "attempt_no")
        )
    records = history.where((F.col("level") == level) & F.col("phase").isin(*PHASES))
    merged = records.groupBy("record_id").agg(
        *[value.alias(name) for name, value in columns.items()]
    )
    return merged.withColumnRenamed("record_id", f"{level}_id")


def attempt_details(attempts: DataFrame) -> DataFrame:
    """Return each attempt's location and outcome. The port is -1 if the start record is missing."""
    port = F.when(F.col("has_start"), F.col("rpc_port")).otherwise(-1).alias("rpc_port")
    outcome_cols = ["tracking_url", "diagnostics", "state"]
    return attempts.select(
        "attempt_id",
        "application_id",
        "host",
        port,
        "master_container_id",
        *outcome_cols,
    )


def look_up_items(
    ids: DataFrame, level: str, items: DataFrame, children: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct ``asked_id`` with ``relation`` ``self`` or ``missing``, plus one per ``child``."""

    def to_result_rows(
        df: DataFrame, item_level: str, lookup_col: str, relation: str
    ) -> DataFrame:
        return df.select(
            F.col(lookup_col).alias("asked_id"),
            F.lit(relation).alias("relation"),
            F.col(f"{item_level}_id").alias("record_id"),
            F.col(LOCATIONS[item_level]).alias("location"),
            *["start_ms", "finish_ms", "state", "diagnostics"],
        )

    requested_ids = ids.toDF("asked_id").dropna().distinct()
    result = requested_ids.join(
        to_result_rows(items, level, f"{level}_id", "self"), "asked_id", "left"
    )
    result = result.withColumn("record_id", F.col("asked_id")).fillna(
        {"relation": "missing"}
    )
    if children is not None:
        child_rows = to_result_rows(
            children, CHILDREN[level], "parent_id", "child"
        ).dropna(subset="asked_id")
        result = result.unionByName(
            null_safe_join(child_rows, requested_ids, ["asked_id"], "left_semi")
        )
    return result.select(F.lit(level).alias("asked_level"), "*")


def _group_by_application(df: DataFrame) -> GroupedData:
    """Group attempts or containers by every application that their start or finish record references."""
    return df.withColumn("application_id", F.explode("filed_under")).groupBy(
        "application_id"
    )


def with_latest_attempt(applications: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add the id, host, port and tracking URL of each application's highest-numbered attempt."""
    defaults = {"host": UNAVAILABLE, "rpc_port": -1, "tracking_url": UNAVAILABLE}
    latest = _group_by_application(attempts).agg(
        F.max(F.struct("attempt_no", "attempt_id", *defaults)).alias("latest")
    )
    attempt = F.col("latest")
    columns = {
        name: F.when(attempt.isNull(), default).otherwise(attempt[name])
        for name, default in defaults.items()
    }
    joined = applications.join(latest, "application_id", "left")
    return joined.withColumns({"attempt_id": attempt["attempt_id"], **columns}).drop(
        "latest"
    )


def master_containers(attempts: DataFrame, containers: DataFrame) -> DataFrame:
    """Join each attempt to its master container, dropping attempts whose master is unknown."""
    container_cols = ["node_id", "memory_mb", "start_ms", "finish_ms", "exit_status"]
    masters = containers.select(
        F.col("container_id").alias("master_container_id"), *container_cols
    )
    attempts_with_master = attempts.where(
        F.col("master_container_id").isNotNull()
    ).select(
        "attempt_id",
        "application_id",
        "host",
        F.col("state").alias("attempt_state"),
        "master_container_id",
    )
    return null_safe_join(attempts_with_master, masters, ["master_container_id"])


def with_log_url(
    containers: DataFrame, applications: DataFrame, base_url: str
) -> DataFrame:
    """Add each container's ``user_name`` and aggregated ``log_url``. The URL is null if any segment is missing."""
    with_user = null_safe_join(
        containers,
        applications.select("application_id", "user_name"),
        ["application_id"],
        "left",
    )
    segments = [
        F.concat(F.lit("/"), F.nullif(F.col(name), F.lit("")))
        for name in ("node_id", "container_id", "container_id", "user_name")
    ]
    return with_user.withColumn(
        "log_url", F.concat(F.lit(f"{base_url}/applicationhistory/logs"), *segments)
    )


def triage_failures(
    applications: DataFrame,
    attempts: DataFrame,
    containers: DataFrame,
    errors: DataFrame,
) -> DataFrame:
    """Summarize the attempts, failed containers and container log errors of each failed application.

    ``errors`` contains log events with a ``container_id``. Inputs are aggregated to one row per container or
    application before they are joined.
    """
    container_errors = errors.groupBy("container_id").agg(
        F.count("*").alias("n_errors"),
        F.min(F.struct("ts_ms", "path", "line_no", "message")).alias("first_error"),
    )
    is_failed = (F.col("exit_status") != 0) & (
        F.element_at("filed_under", -1) == F.col("application_id")
    )
    finish_order = F.struct(F.col("finish_ms").isNull(), "finish_ms", "container_id")
    failure_stats = _group_by_application(
        containers.join(container_errors, "container_id", "left")
    ).agg(
        F.count_if(is_failed).alias("n_failed_containers"),
        F.min(F.when(is_failed, finish_order))["container_id"].alias(
            "first_failed_container"
        ),
        F.sum("n_errors").alias("n_errors"),
        F.min("first_error")["ts_ms"].alias("first_error_ms"),
        F.min("first_error")["message"].alias("first_error"),
    )
    return (
        applications.where(F.col("final_status") == "FAILED")
        .select("application_id")
        .join(
            _group_by_application(attempts).agg(F.count("*").alias("n_attempts")),
            "application_id",
            "left",
        )
        .join(failure_stats, "application_id", "left")
        .fillna(0, ["n_attempts", "n_failed_containers", "n_errors"])
    )
