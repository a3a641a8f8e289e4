"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

A *count* is a row of ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for one document. A *delta* has the same
keys and signed ``n_docs`` and ``n_tokens``. Totals are sums of deltas, so an update's cost scales with the size of
the change and no text is recounted. Null is a valid grouping key, and a null count is treated as zero.
"""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import (
    WHITE_SPACE,
    compact_small_output,
    stage,
    text_or_empty,
)
from fleetgauge.sources.filesystem import FileSystemClient

KEYS = ("source", "lang", "tokenizer")
_TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
_MARKER = "_committed"


def word_count() -> Column:
    """Count the words in a document's text, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+"))


def count_tokens(docs: DataFrame, counters: Mapping[str, Column]) -> DataFrame:
    """Return a count with ``doc_id`` per row and tokenizer version. See ``word_count`` and ``bpe.token_count``."""
    counts = [
        F.struct(
            F.lit(version).alias("tokenizer"), count.cast("long").alias("n_tokens")
        )
        for version, count in counters.items()
    ]
    return docs.select("doc_id", "source", "lang", F.inline(F.array(*counts)))


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents. Rows are not deduplicated."""
    return _to_signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose count, source or language has changed."""
    return delete_deltas(before).unionByName(insert_deltas(after))


class TokenRollup:
    """Persisted token totals. Each writer keeps its own subtotals, so writers never block or overwrite each other.

    A commit writes a snapshot of the writer's subtotals to a new directory, which becomes visible once its commit
    marker exists. If two attempts at the same batch both commit, their snapshots are equivalent and only one is read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._storage = FileSystemClient(spark, path)

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per key. Deletes without matching inserts can make them negative."""
        return _sum_deltas(self._read(self._shares("*").values()))

    def next_batch(self, writer: str) -> int:
        """Return the batch number the writer should resume from. Each writer numbers its batches from 0."""
        return max(
            (
                int(snapshot_dir.split("/")[-2]) + 1
                for snapshot_dir in self._shares(_writer_dir_name(writer)).values()
            ),
            default=0,
        )

    def commit(self, deltas: DataFrame, writer: str, batch: int) -> bool:
        """Add the deltas to the totals idempotently. Return False if the batch was already committed.

        Skipping a batch number raises ``ValueError``, since the skipped batch would later be mistaken for a replay.
        """
        if not 0 <= batch <= (expected := self.next_batch(writer)):
            raise ValueError(f"{writer} sent batch {batch}, but {expected} is next")
        if batch < expected:
            return False
        previous_totals = self._read(
            self._shares(_writer_dir_name(writer), f"{batch - 1:012d}").values()
        )
        snapshot_dir = (
            f"{self._path}/{_writer_dir_name(writer)}/{batch:012d}/{uuid.uuid4().hex}"
        )
        compact_small_output(
            _sum_deltas(previous_totals.unionByName(stage(_sum_deltas(deltas))))
        ).write.parquet(snapshot_dir)
        self._storage.publish_text(f"{snapshot_dir}/{_MARKER}", "")
        return True

    def _shares(self, writers: str, batch_glob: str = "*") -> dict[str, str]:
        """Map each matching writer to the directory of its latest committed batch that matches ``batch_glob``."""
        markers = sorted(
            self._storage.glob(f"{self._path}/{writers}/{batch_glob}/*/{_MARKER}")
        )
        return {
            marker.split("/")[-4]: marker.removesuffix(f"/{_MARKER}")
            for marker in markers
        }

    def _read(self, snapshot_dirs: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(_TOTALS).parquet(*snapshot_dirs)


def _writer_dir_name(writer: str) -> str:
    return f"writer-{writer.encode().hex()}"


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *KEYS,
        F.lit(sign).cast("long").alias("n_docs"),
        (F.col("n_tokens") * sign).alias("n_tokens"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = [F.sum(F.zeroifnull(name)).alias(name) for name in ("n_docs", "n_tokens")]
    return deltas.groupBy(*KEYS).agg(*sums).where("n_docs != 0 OR n_tokens != 0")
