"""Binary data of any length stored as chunks. Each chunk is a row with ``content`` and its ``byte_offset``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import bind_once

CHUNK_BYTES = 4 << 20


def split_chunks(chunks_df: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split chunks at every offset that is a multiple of ``piece_bytes``. Empty chunks are preserved."""
    if piece_bytes < 1:
        raise ValueError(f"a piece must have at least one byte, not {piece_bytes}")
    offset = F.col("byte_offset").cast("bigint")
    chunk_size = F.lit(piece_bytes).cast("bigint")

    def split_content(content: Column) -> Column:
        end = offset + F.length(content)

        def build_chunk(boundary: Column) -> Column:
            chunk_start = F.greatest(boundary, offset)
            chunk_end = F.least(boundary + chunk_size, end)
            chunk_content = content.substr(
                (chunk_start - offset + 1).cast("int"),
                (chunk_end - chunk_start).cast("int"),
            )
            return F.struct(
                chunk_start.alias("byte_offset"), chunk_content.alias("content")
            )

        return F.transform(
            F.sequence(
                offset - offset % chunk_size, F.greatest(end - 1, offset), chunk_size
            ),
            build_chunk,
        )

    passthrough_cols = [
        name for name in chunks_df.columns if name not in ("byte_offset", "content")
    ]
    return chunks_df.select(
        *passthrough_cols, F.inline(bind_once(F.col("content"), split_content))
    )


def concat_chunks() -> Column:
    """Return an aggregate expression that concatenates a group's chunks in offset order."""
    # Casting between binary and string reinterprets the bytes without decoding them.
    sorted_chunks = F.sort_array(
        F.collect_list(
            F.struct("byte_offset", F.col("content").cast("string").alias("content"))
        )
    )
    return F.array_join(sorted_chunks["content"], "").cast("binary").alias("content")
