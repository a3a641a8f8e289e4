"""Application search, counts and retention."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import path_prefixes
from fleetgauge.functions.numbers import sum_or_zero
from fleetgauge.functions.times import MINUTE_MS, format_timestamp, format_duration
from fleetgauge.plans.picking import validate_limit, top
from fleetgauge.plans.ranking import with_global_position

STATES = (
    "NEW",
    "NEW_SAVING",
    "SUBMITTED",
    "ACCEPTED",
    "RUNNING",
    "FINISHED",
    "FAILED",
    "KILLED",
)
ANY_TYPE = "*"
AGE_BOUNDARIES_MINUTES = (60, 300, 1440)
MAX_FINISHED = 10_000
SCOPES = ("all", "own", "viewable")

# Both bounds are inclusive; None means unbounded.
TimeRange = tuple[int | None, int | None]


def with_current_state(applications: DataFrame) -> DataFrame:
    """Set ``state`` to ``RUNNING`` for applications without a finish record."""
    return applications.withColumn(
        "state", F.when(F.col("has_finish"), F.col("state")).otherwise("RUNNING")
    )


@dataclass(frozen=True)
class ApplicationSearch:
    """Search filters, combined with AND. Empty filters are ignored.

    States and types are case-insensitive, and an application needs to match only one of the tags.
    """

    states: Sequence[str] = ()
    final_status: str | None = None
    users: Sequence[str] = ()
    queues: Sequence[str] = ()
    types: Sequence[str] = ()
    tags: Sequence[str] = ()
    started: TimeRange = (None, None)
    finished: TimeRange = (None, None)
    limit: int | None = None

    def __post_init__(self) -> None:
        if self.limit is not None:
            validate_limit(self.limit)
        for begin, end in (self.started, self.finished):
            if begin is not None and end is not None and begin > end:
                raise ValueError(f"the time range from {begin} to {end} is reversed")

    def condition(self) -> Column:
        value_filters = [
            (F.lower("state"), [state.lower() for state in self.states]),
            (F.lower("app_type"), [app_type.lower() for app_type in self.types]),
            (F.col("final_status"), [self.final_status] if self.final_status else []),
            (F.col("user_name"), self.users),
            (F.col("queue"), self.queues),
        ]
        predicates = [
            column.isin(*allowed) for column, allowed in value_filters if allowed
        ]
        if self.tags:
            predicates.append(F.arrays_overlap("tags", F.lit(list(self.tags))))
        for name, (begin, end) in (
            ("start_ms", self.started),
            ("finish_ms", self.finished),
        ):
            if begin is not None:
                predicates.append(F.col(name) >= begin)
            if end is not None:
                predicates.append(F.col(name) <= end)
        return reduce(and_, predicates, F.lit(True))


def select_applications(
    applications: DataFrame, search: ApplicationSearch
) -> DataFrame:
    """Return all applications that match the search filters, ignoring the limit."""
    return with_current_state(applications).where(search.condition())


def list_applications(
    applications: DataFrame, search: ApplicationSearch, columns: Sequence[str]
) -> DataFrame:
    """Return matches up to the search limit, with their 1-based ``position`` by id, the id and ``columns``."""
    matches = select_applications(applications, search).select(
        "application_id", *columns
    )
    if search.limit is None:
        ranked = with_global_position(matches, ["application_id"]).rows.withColumn(
            "position", F.col("position") + 1
        )
    else:
        ranked = top(matches, ["application_id"], search.limit)
    return ranked.select(F.col("position").cast("bigint"), *matches.columns)


def _matches_acl(reader: str, groups: Sequence[str]) -> Column:
    """Check whether ``view_acl`` grants the reader access. The ACL format is ``*`` or ``user,user group,group``."""

    def parse_acl_field(index: int) -> Column:
        return F.transform(
            F.split(F.get(F.split("view_acl", " ", 2), index), ","),
            lambda name: F.trim(name),
        )

    in_group = F.arrays_overlap(
        parse_acl_field(1), F.lit(list(groups)).cast("array<string>")
    )
    return (
        (F.trim("view_acl") == "*")
        | F.array_contains(parse_acl_field(0), reader)
        | in_group
    )


def visible_applications(
    applications: DataFrame,
    groups_by_reader: Mapping[str, Sequence[str]],
    admins: Sequence[str],
    scope: str = "viewable",
) -> DataFrame:
    """Return one row per reader and application in scope, with the ``reason`` access is granted.

    The reason is the first match among ``owner``, ``admin`` and ``list`` (the ACL). In scope ``all`` it may be null.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, not {scope!r}")

    def evaluate_access(reader: str, groups: Sequence[str]) -> Column:
        reason = (
            F.when(F.col("user_name") == reader, "owner")
            .when(F.lit(reader in admins), "admin")
            .when(_matches_acl(reader, groups), "list")
        )
        return F.struct(F.lit(reader).alias("reader"), reason.alias("reason"))

    with_access = applications.select(
        "*",
        F.inline(
            F.array(*[evaluate_access(*entry) for entry in groups_by_reader.items()])
        ),
    )
    scope_filters = {
        "all": F.lit(True),
        "own": F.col("reason") == "owner",
        "viewable": F.col("reason").isNotNull(),
    }
    return with_access.where(scope_filters[scope])


def count_by_state_and_type(
    applications: DataFrame,
    states: Sequence[str] = STATES,
    types: Sequence[str] | None = None,
) -> DataFrame:
    """Count applications per state and lowercased type, including zero counts.

    Without ``types``, every type in the data is listed, along with ``*`` for the total across all types.
    """
    states = [state.upper() for state in states]
    per_type = (
        with_current_state(applications)
        .groupBy(F.lower("app_type").alias("app_type"))
        .agg(*[F.count_if(F.upper("state") == state).alias(state) for state in states])
    )

    def sum_for_type(app_type: str) -> DataFrame:
        type_counts = (
            per_type
            if app_type == ANY_TYPE
            else per_type.where(F.col("app_type") == app_type)
        )
        return type_counts.agg(
            F.lit(app_type).alias("app_type"),
            *[sum_or_zero(state).alias(state) for state in states],
        )

    if types:
        count_dfs = [
            sum_for_type(app_type)
            for app_type in {app_type.lower() for app_type in types}
        ]
    else:
        count_dfs = [
            per_type.where(F.col("app_type") != ANY_TYPE),
            sum_for_type(ANY_TYPE),
        ]
    counts = reduce(DataFrame.unionByName, count_dfs).unpivot(
        "app_type", states, "state", "n_applications"
    )
    return counts.select("state", "app_type", "n_applications")


def with_durations(applications: DataFrame, now_ms: int) -> DataFrame:
    """Return the elapsed time (up to ``now_ms`` if unfinished) and formatted elapsed, start and finish times."""
    start = F.col("start_ms")
    finish = F.col("finish_ms")
    elapsed = (
        F.when(finish > 0, finish - start)
        .when(start > 0, now_ms - start)
        .when(start.isNotNull(), 0)
    )
    return applications.withColumn("elapsed_ms", elapsed).select(
        "application_id",
        "elapsed_ms",
        format_duration("elapsed_ms").alias("elapsed_text"),
        format_timestamp(start).alias("start_text"),
        format_timestamp(finish).alias("finish_text"),
    )


def age_histogram(
    applications: DataFrame,
    now_ms: int,
    boundaries: Sequence[int] = AGE_BOUNDARIES_MINUTES,
) -> DataFrame:
    """Count running applications per queue and age bucket, rolled up to ancestor queues.

    Buckets start at 0 and at each of the ``boundaries``, in minutes.
    """
    bucket_starts = sorted({0, *boundaries})
    age_ms = F.when(~F.col("has_finish"), now_ms - F.col("start_ms"))
    bucket_cases = [
        F.when(age_ms >= start * MINUTE_MS, start) for start in reversed(bucket_starts)
    ]
    bucket = F.coalesce(*bucket_cases, F.when(age_ms < 0, 0))
    queue_counts = (
        applications.where(F.col("queue").isNotNull())
        .groupBy("queue", bucket.alias("bucket"))
        .count()
    )
    buckets = [
        F.struct(
            F.lit(start).alias("from_minutes"),
            sum_or_zero(F.when(F.col("bucket") == start, F.col("count"))).alias(
                "n_running"
            ),
        )
        for start in bucket_starts
    ]
    with_ancestors = queue_counts.withColumn(
        "queue", F.explode(path_prefixes("queue", "."))
    )
    return (
        with_ancestors.groupBy("queue")
        .agg(F.array(*buckets).alias("buckets"))
        .select("queue", F.inline("buckets"))
    )


def with_retention_status(
    applications: DataFrame, max_finished: int = MAX_FINISHED
) -> DataFrame:
    """Rank finished applications by ``recency``. Flag the latest ``max_finished`` and all unfinished as ``kept``."""
    latest_first = [
        F.desc("has_finish"),
        F.desc_nulls_last("finish_ms"),
        F.desc("application_id"),
    ]
    ranked = with_global_position(
        applications.select("application_id", "finish_ms", "has_finish"), latest_first
    ).rows
    recency = F.when(F.col("has_finish"), F.col("position") + 1)
    is_retained = ~F.col("has_finish") | (recency <= max_finished)
    return ranked.select(
        "application_id",
        "finish_ms",
        recency.alias("recency"),
        is_retained.alias("kept"),
    )
