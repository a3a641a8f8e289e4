"""Parsers for log files, given as rows with the file's bytes in ``content``.

Every parser preserves the other input columns and numbers each file's lines from 1. Unparseable lines are also
returned, with a reject ``reason`` and the raw text in ``line``. None of the parsers shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import bind_once
from fleetgauge.functions.exact_json import as_text, require_type
from fleetgauge.functions.json_text import parse_json_object, with_parsed_json
from fleetgauge.functions.numbers import parse_integer
from fleetgauge.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from fleetgauge.plans.staging import with_non_inlined_column

TEXT_LOG_TYPES = ("daemon", "syslog")
JSON_LOG_TYPE = "daemon_json"
COUNTED_LEVELS = ("FATAL", "ERROR", "WARN", "INFO")

# yyyy-MM-dd HH:mm:ss,SSS LEVEL logger: message
_LINE_PREFIX_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3} [A-Z]+ [^ ]+: "
)
_JSON_STRING_FIELDS = ("name", "message", "thread", "exceptionclass")
_JSON_EVENT_SCHEMA = """
    time: bigint, level: {level}, stack: {stack}, name: string, message: string, thread: string,
    exceptionclass: string"""

# Output column name -> log key, for audit lines and application summary lines.
AUDIT_KEYS = {
    "user_name": "USER",
    "ip": "IP",
    "operation": "OPERATION",
    "target": "TARGET",
    "result": "RESULT",
    "description": "DESCRIPTION",
    "permissions": "PERMISSIONS",
    "application_id": "APPID",
    "attempt_id": "APPATTEMPTID",
    "container_id": "CONTAINERID",
}
SUMMARY_KEYS = {
    "application_id": "appId",
    "app_name": "name",
    "user_name": "user",
    "queue": "queue",
    "state": "state",
    "tracking_url": "trackingUrl",
    "master_host": "appMasterHost",
    "start_ms": "startTime",
    "finish_ms": "finishTime",
    "final_status": "finalStatus",
}


def _split_lines() -> Column:
    return F.split(F.make_valid_utf8(F.col("content").cast("string")), r"\r\n|\r|\n")


def _explode_numbered_lines(files: DataFrame) -> DataFrame:
    lines = files.select(
        "*", F.posexplode(_split_lines()).alias("line_no", "line")
    ).drop("content")
    return lines.where(F.col("line") != "").withColumn(
        "line_no", F.col("line_no").cast("bigint") + 1
    )


def _parse_line_timestamp(line: Column) -> Column:
    """Parse the line's UTC timestamp to epoch milliseconds, or return null if it has no valid log prefix."""
    time_ms = F.unix_date(line.substr(1, 10).try_cast("date")).cast("bigint") * DAY_MS
    for start, width, unit_ms in (
        (12, 2, HOUR_MS),
        (15, 2, MINUTE_MS),
        (18, 2, SECOND_MS),
        (21, 3, 1),
    ):
        time_ms += line.substr(start, width).try_cast("int") * unit_ms
    return F.when(line.rlike(_LINE_PREFIX_PATTERN), time_ms)


def _with_prefix_fields(lines: DataFrame) -> DataFrame:
    tokens = F.split("line", " ", 5)
    logger = F.get(tokens, 3)
    return with_non_inlined_column(
        lines, "ts_ms", _parse_line_timestamp(F.col("line"))
    ).withColumns(
        {
            "level": F.get(tokens, 2),
            "logger": F.left(logger, F.length(logger) - 1),
            "message": F.get(tokens, 4),
        }
    )


def _with_reject_reason(lines: DataFrame, reason: Column) -> DataFrame:
    return lines.withColumn("reason", reason).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )


def _group_multiline_entries(lines: Column) -> Column:
    """Group each line that has a log prefix with its continuation lines, which become its stack trace.

    Lines before the first prefixed line each form a separate entry.
    """
    n_lines = F.array_size(lines)

    def split_at(starts: Column) -> Column:
        def build_entry(start: Column, i: Column) -> Column:
            stack_lines = F.slice(
                lines, start + 2, F.coalesce(F.get(starts, i + 1), n_lines) - start - 1
            )
            line_no = (start + 1).cast("bigint")
            return F.struct(
                line_no.alias("line_no"),
                lines[start].alias("line"),
                F.array_remove(stack_lines, "").alias("stack"),
            )

        return F.transform(starts, build_entry)

    def split_with_preamble(event_starts: Column) -> Column:
        preamble = F.sequence(F.lit(0), F.coalesce(F.get(event_starts, 0), n_lines - 1))
        return bind_once(F.array_union(preamble, event_starts), split_at)

    event_starts = F.transform(
        lines,
        lambda line, index: F.when(_parse_line_timestamp(line).isNotNull(), index),
    )
    return bind_once(F.array_compact(event_starts), split_with_preamble)


def parse_text_events(files: DataFrame, with_stacks: bool = True) -> DataFrame:
    """Parse plain-text logs into events. If ``with_stacks`` is false, stack trace lines are returned as unparsed."""
    if with_stacks:
        lines = (
            files.select(
                "*", F.inline(bind_once(_split_lines(), _group_multiline_entries))
            )
            .drop("content")
            .where(F.col("line") != "")
        )
    else:
        lines = _explode_numbered_lines(files)
    return _with_reject_reason(
        _with_prefix_fields(lines), F.when(F.col("ts_ms").isNull(), "no_line_head")
    )


def _parse_event_in_spark(event: Column) -> Column:
    level = F.when(
        F.schema_of_variant(event["level"]) == "STRING", event["level"].cast("string")
    )
    stack = F.try_variant_get(event["stack"], "$", "array<string>")
    return F.when(
        event.isNotNull(),
        F.struct(
            event["time"], level, stack, *[event[name] for name in _JSON_STRING_FIELDS]
        ),
    )


def _parse_event_in_python(event: dict) -> tuple:
    level = as_text(event["level"]) if isinstance(event.get("level"), str) else None
    stack = (
        list(map(as_text, event["stack"]))
        if isinstance(event.get("stack"), list)
        else None
    )
    return (
        require_type(event.get("time"), int),
        level,
        stack,
        *[as_text(event.get(name)) for name in _JSON_STRING_FIELDS],
    )


def parse_json_events(files: DataFrame) -> DataFrame:
    """Parse JSON Lines logs into events. A valid event has an integer time and a string level."""
    event = F.col("event")
    event_schema = _JSON_EVENT_SCHEMA.format(level="string", stack="array<string>")
    fast_path = bind_once(
        parse_json_object(
            "line", _JSON_EVENT_SCHEMA.format(level="variant", stack="variant")
        ),
        _parse_event_in_spark,
    )
    parsed = with_parsed_json(
        _explode_numbered_lines(files),
        "event",
        "line",
        f"struct<{event_schema}>",
        fast_path,
        _parse_event_in_python,
    )
    events = parsed.withColumns(
        {
            "ts_ms": event["time"],
            "level": event["level"],
            "logger": event["name"],
            "message": event["message"],
            "thread": event["thread"],
            "exception_class": event["exceptionclass"],
            "stack": event["stack"],
        }
    )
    reason = F.when(event.isNull(), "bad_json").when(F.col("ts_ms").isNull(), "no_time")
    return _with_reject_reason(
        events, reason.when(F.col("level").isNull(), "no_level")
    ).drop("event")


def log_events(files: DataFrame, with_stacks: bool = True) -> DataFrame:
    """Parse all daemon and container logs into events, choosing the text or JSON parser by ``log_type``."""
    log_type = F.col("log_type")
    text_events = parse_text_events(
        files.where(log_type.isin(*TEXT_LOG_TYPES)), with_stacks
    )
    return text_events.unionByName(
        parse_json_events(files.where(log_type == JSON_LOG_TYPE)),
        allowMissingColumns=True,
    )


def level_counts(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count fatal, error, warning and info events per group; other levels are ignored."""
    level = F.col("level")
    valid_events = events.where(F.col("reason").isNull() & level.isin(*COUNTED_LEVELS))
    counts = [
        F.count_if(level == name).alias(f"n_{name.lower()}") for name in COUNTED_LEVELS
    ]
    return valid_events.groupBy(*group_cols).agg(*counts)


def audit_entries(files: DataFrame) -> DataFrame:
    """Parse audit log lines of tab-separated ``KEY=value`` pairs. A duplicate key keeps its last value."""
    padded_message = F.concat(F.lit("\t"), "message")

    def extract_value(key: str) -> Column:
        after_last_key = F.substring_index(padded_message, f"\t{key}=", -1)
        return F.when(
            padded_message.contains(f"\t{key}="),
            F.substring_index(after_last_key, "\t", 1),
        )

    entries = _with_prefix_fields(_explode_numbered_lines(files)).withColumns(
        {name: extract_value(key) for name, key in AUDIT_KEYS.items()}
    )
    reason = (
        F.when(F.col("ts_ms").isNull(), "no_line_head")
        .when(
            F.concat("user_name", "operation", "target", "result").isNull(),
            "missing_key",
        )
        .when(~F.col("result").isin("SUCCESS", "FAILURE"), "bad_result")
    )
    return _with_reject_reason(entries, reason).drop("level", "logger", "message")


def _unescape(text: Column) -> Column:
    """Decode backslash escapes. Splitting on escaped backslashes first stops them from escaping the next character."""

    def unescape_part(part: Column) -> Column:
        with_newlines = F.replace(
            F.replace(part, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r")
        )
        return F.regexp_replace(with_newlines, r"(?s)\\(.)", "$1")

    return F.when(
        text.contains("\\"),
        F.array_join(F.transform(F.split(text, r"\\\\"), unescape_part), "\\"),
    ).otherwise(text)


def application_summaries(files: DataFrame) -> DataFrame:
    """Parse summaries of finished applications from comma-separated ``key=value`` pairs with backslash escapes."""
    pair_pattern = F.lit(r"(?s)((?:[^\\,=]++|\\.?)*+)((?:[^\\,]++|\\.?)*+),?")
    keys, suffixes = (
        F.regexp_extract_all("message", pair_pattern, group) for group in (1, 2)
    )
    pairs = F.zip_with(
        keys,
        suffixes,
        lambda key, suffix: F.struct(
            F.when(suffix != "", _unescape(key)).alias("key"), suffix.alias("rest")
        ),
    )

    def get_last_value(key: Column) -> Column:
        suffix = F.get("pairs", (F.array_position("pairs.key", key) - 1).cast("int"))[
            "rest"
        ]
        return bind_once(F.substr(suffix, F.lit(2)), _unescape)

    lines = with_non_inlined_column(
        _with_prefix_fields(_explode_numbered_lines(files)), "pairs", F.reverse(pairs)
    )
    lines = with_non_inlined_column(
        lines, "values", F.transform(F.lit(list(SUMMARY_KEYS.values())), get_last_value)
    )
    columns = {name: F.col("values")[index] for index, name in enumerate(SUMMARY_KEYS)}
    columns.update(
        {name: parse_integer(columns[name]) for name in ("start_ms", "finish_ms")}
    )
    reason = (
        F.when(F.col("ts_ms").isNull(), "no_line_head")
        .when(F.exists("values", F.isnull), "missing_key")
        .when(F.col("start_ms").isNull() | F.col("finish_ms").isNull(), "bad_time")
    )
    return _with_reject_reason(lines.withColumns(columns), reason).drop(
        "level", "logger", "message", "pairs", "values"
    )
