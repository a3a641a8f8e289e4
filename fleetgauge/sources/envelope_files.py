"""Read and write metric envelopes of any size as files, one envelope per line.

Neither an envelope nor a series is ever held in memory as a single value. A *fragment* is the JSON for one time span
of one series and can be encoded by any task. The adjacent fragments determine whether it opens or closes its element
and envelope. Fragments are written in order and separated by tabs, which JSON treats as whitespace and which never
occur inside a fragment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import integer_divide
from fleetgauge.functions.times import HOUR_MS, period_start
from fleetgauge.plans.running import NearestNonNull, RunningSum, running
from fleetgauge.schemas import SERIES_KEYS
from fleetgauge.sources.metric_json import CLOSING, OPENING, build_element_labels

MAX_FILE_BYTES = 1 << 30


def write_envelopes(
    points: DataFrame,
    group_cols: Sequence[str],
    path: str,
    span_ms: int = HOUR_MS,
    file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write one envelope per ``group_cols`` group, with one element per series. Samples must be unique.

    An envelope with at most ``file_bytes`` of samples is written to a single file. A larger one may continue in the
    following files, in name order, so that multiple tasks can write it.
    """
    samples = F.to_json(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("ts_ms", "value"))))
    )
    spans = points.groupBy(
        *dict.fromkeys([*group_cols, *SERIES_KEYS]),
        period_start("ts_ms", span_ms).alias("span"),
    )
    fragments = spans.agg(
        F.min("ts_ms").alias("start_ms"), F.btrim(samples, F.lit("{}")).alias("samples")
    )
    series = F.col("series")
    prev_series = F.col("before")
    next_series = F.col("after")
    windowed = running(
        fragments.withColumn("series", F.struct(*SERIES_KEYS)),
        group_cols,
        ["series", "span"],
        before=NearestNonNull(series, inclusive=False),
        after=NearestNonNull(series, inclusive=False, backward=True),
        n_bytes=RunningSum(F.length("samples")),
    )

    labels = F.to_json(F.struct(*build_element_labels()), {"ignoreNullFields": "true"})
    text = F.concat_ws(
        "",
        F.when(prev_series.isNull(), f"\n{OPENING}").otherwise(","),
        F.when(
            ~prev_series.eqNullSafe(series),
            F.regexp_replace(labels, r"\}\z", ',"metrics":{'),
        ),
        "samples",
        F.when(~next_series.eqNullSafe(series), "}}"),
        F.when(next_series.isNull(), CLOSING),
    )
    parts = windowed.select(
        *group_cols,
        integer_divide(F.col("n_bytes") - 1, file_bytes).alias("part"),
        "n_bytes",
        text.alias("text"),
    )
    sorted_parts = parts.repartitionByRange(*group_cols, "part").sortWithinPartitions(
        *group_cols, "n_bytes"
    )
    sorted_parts.select("text").write.option("maxRecordsPerFile", 0).text(
        path, lineSep="\t"
    )


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_envelopes`, returning each fragment as a standalone envelope in ``body``."""
    text = F.regexp_replace("value", r'\A(?:,|\n\{"metrics":\[)', "")
    tail = F.substring_index(text, "{", -1)
    fragments = spark.read.text(path, lineSep="\t").select(
        F.regexp_extract("_metadata.file_name", r"\d+", 0).cast("int").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.nullif(F.left(text, F.length(text) - F.length(tail)), F.lit("")).alias(
            "head"
        ),
        F.btrim(tail, F.lit("}]")).alias("samples"),
    )
    forward_filled = running(
        fragments, [], ["line"], F.struct("file", "split"), head=NearestNonNull("head")
    )
    return forward_filled.select(
        F.concat(F.lit(OPENING), "head", "samples", F.lit("}}" + CLOSING)).alias("body")
    )
