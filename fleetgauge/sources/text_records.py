"""Read delimited records from text files using Spark's text source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import bind_once
from fleetgauge.functions.pieces import CHUNK_BYTES
from fleetgauge.sources.files import FileTree

_LINE_END_PATTERN = "\r\n|\r|\n"


def read_records(
    spark: SparkSession,
    root: str,
    glob: str,
    delimiter: str | None = None,
    whole_file_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read ``(path, record)`` rows from the files under ``root`` that match ``glob``; ``*`` does not match ``/``.

    Files are decompressed based on their extension and split on ``delimiter``, or on any line ending by default.
    Invalid UTF-8 bytes become U+FFFD, and a byte order mark (BOM) is kept as part of the first record.

    Files larger than ``whole_file_bytes`` are read record by record, and split across tasks if the codec is
    splittable. That reader strips the BOM and cannot locate a self-overlapping delimiter such as ``aa`` within a
    repeated run. In those two cases large files are also read whole, and must fit in a single column value.
    """
    if delimiter == "":
        raise ValueError("a delimiter cannot be empty")
    file_tree, matches_glob = FileTree.around(spark, root, glob)
    is_self_overlapping = any(
        delimiter.endswith(delimiter[:n]) for n in range(1, len(delimiter or ""))
    )
    use_record_reader = (F.col("n_bytes") > whole_file_bytes) & F.lit(
        not is_self_overlapping
    )
    use_record_reader &= ~file_tree.has_byte_order_mark(
        matches_glob & use_record_reader
    )

    delimiter_pattern = (
        _LINE_END_PATTERN
        if delimiter is None
        else "".join(f"\\x{{{ord(character):x}}}" for character in delimiter)
    )
    text = F.make_valid_utf8("value")
    record_array = bind_once(
        F.split(text, delimiter_pattern),
        lambda parts: F.slice(parts, 1, F.size(parts) - _count_trailing_empty(parts)),
    )
    records_df = file_tree.read_text(
        matches_glob & ~use_record_reader, wholetext=True
    ).select("path", F.explode(record_array).alias("record"))
    if not file_tree.paths(matches_glob & use_record_reader):
        return records_df
    options = {} if delimiter is None else {"lineSep": delimiter}
    return records_df.union(
        file_tree.read_text(matches_glob & use_record_reader, **options).select(
            "path", text
        )
    )


def profile_records(records_df: DataFrame) -> DataFrame:
    """Return each file's record count, empty record count, and total and maximum record length in characters."""
    length = F.length("record").cast("bigint")
    return records_df.groupBy("path").agg(
        F.count("*").alias("n_records"),
        F.count_if(length == 0).alias("n_empty"),
        F.sum(length).alias("n_chars"),
        F.max(length).alias("max_chars"),
    )


def _count_trailing_empty(parts: Column) -> Column:
    return (F.element_at(parts, -1) == "").cast("int")
