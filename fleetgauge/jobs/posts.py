"""Convert JSON envelope files into posts, the input to the metric and entity loaders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.plans.ranking import with_global_position
from fleetgauge.plans.staging import materialize
from fleetgauge.sources.files import FileTree, is_data_file
from fleetgauge.sources.table import Table

ENDPOINTS = ("metrics", "entities")


def collect_posts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    endpoint: str,
    one_per_line: bool = False,
    received_ms: int | None = None,
    caller: str | None = None,
    first_post_id: int = 1,
) -> Table:
    """Write ``collector_posts`` with one post per data file under ``input_dir``, or one per non-empty line.

    ``received_ms`` defaults to the file's modification time. Ids are assigned in order of modification time, path and
    line number.
    """
    if endpoint not in ENDPOINTS:
        raise ValueError(f"endpoint must be one of {ENDPOINTS}, not {endpoint!r}")
    text = F.make_valid_utf8(F.col("content").cast("string"))
    bodies = (
        F.array_remove(F.split(text, r"\r?\n"), "") if one_per_line else F.array(text)
    )
    files = FileTree(spark, input_dir).read(is_data_file())
    raw_posts = materialize(
        files.select("modified_ms", "path", F.posexplode(bodies).alias("line", "body"))
    )
    numbered = with_global_position(
        raw_posts, ["modified_ms", "path", "line"]
    ).rows.withColumn("endpoint", F.lit(endpoint))
    return Table(spark, f"{output_dir}/collector_posts").replace(
        _build_post_records(numbered, first_post_id, received_ms, caller)
    )


def load_envelope_files(spark: SparkSession, input_dir: str, output_dir: str) -> Table:
    """Append one post to ``collector_posts`` for each new file in the ``metrics`` and ``entities`` directories.

    Every file is loaded regardless of name, size or content, with its bytes as the body and its modification time as
    ``received_ms``. Ids continue from the previous load, ordered by that time and then path. Each path is loaded once.
    """
    posts = Table(spark, f"{output_dir}/collector_posts", keys=["path"])
    endpoint = F.regexp_extract("path", r"\A/([^/]*)/", 1)
    tree = FileTree(spark, input_dir)
    new_files = posts.unseen(tree.files.where(endpoint.isin(*ENDPOINTS)))
    # Skip reading files modified before the oldest new file.
    (since_ms,) = new_files.agg(F.min("modified_ms")).first()
    recent_files = tree.read(
        endpoint.isin(*ENDPOINTS) & (F.col("modified_ms") >= F.lit(since_ms))
    )
    raw_posts = posts.unseen(recent_files).select(
        "modified_ms", "path", F.col("content").cast("string").alias("body")
    )
    numbered = with_global_position(materialize(raw_posts), ["modified_ms", "path"])
    first_id = posts.notes().get("next_id", 1)
    new_posts = _build_post_records(
        numbered.rows.withColumn("endpoint", endpoint), first_id
    )
    return posts.append(new_posts, notes={"next_id": first_id + numbered.n_rows})


def _build_post_records(
    numbered: DataFrame,
    first_id: int,
    received_ms: int | None = None,
    caller: str | None = None,
) -> DataFrame:
    return numbered.select(
        (F.col("position") + first_id).alias("post_id"),
        F.coalesce(F.lit(received_ms), "modified_ms").alias("received_ms"),
        F.lit(caller).cast("string").alias("caller"),
        "endpoint",
        "body",
        "path",
    )
