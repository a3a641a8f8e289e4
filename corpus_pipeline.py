"""Pipeline that turns raw documents into a shuffled, tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns. The ``fleetgauge.llm`` conventions for nulls, duplicate rows, column name
collisions and empty tables apply to all stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.bpe import encode_texts
from fleetgauge.llm.bpe_vocabulary import load_vocabulary
from fleetgauge.llm.corpus import (
    PassthroughColumns,
    document_key,
    compact_small_output,
    ensure_min_parallelism,
    read_documents,
    stage,
    text_or_empty,
)
from fleetgauge.llm.exact_dedup import drop_copies
from fleetgauge.llm.language_id import (
    LanguageModel,
    fit_language_model,
    filter_identified,
)
from fleetgauge.llm.mixing import mix_sources, temperature_weights
from fleetgauge.llm.queries import MIXING_TEMPERATURE
from fleetgauge.llm.simhash_dedup import drop_near_duplicates
from fleetgauge.session import build_session, scratch_scope


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and fill in null ``lang`` values.

    If ``model`` is not given, one is fitted on the labelled documents. If there are no labelled documents, only
    those with no letters are dropped.
    """
    return filter_identified(docs, model or fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return compact_small_output(drop_copies(docs))


def drop_simhash_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return compact_small_output(drop_near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones and shuffle. Upsampled copies keep the original document ID."""
    passthrough = PassthroughColumns(docs)
    mixed_df = mix_sources(
        docs.select(*passthrough.hidden, "doc_id", "text", "source"),
        temperature_weights(MIXING_TEMPERATURE),
    )
    return compact_small_output(mixed_df.select(passthrough.restored))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``round_trips`` is true if decoding restores the text."""
    encoded_df = encode_texts(docs, load_vocabulary(), decode=True)
    return encoded_df.withColumn(
        "round_trips", F.col("decoded_text") == text_or_empty()
    ).drop("text", "decoded_text")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_simhash_copies),
    ("mix_sources", mix),
    ("bpe_encode_decode", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    language_model: LanguageModel | None = None,
    dropped_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    If ``dropped_dir`` is set, documents that a stage removes entirely are written to its ``reason=<stage>`` partition.
    """
    docs = ensure_min_parallelism(read_documents(spark, sf_dir))
    for stage_name, stage_fn in STAGES:
        stage_kwargs = (
            {"model": language_model} if stage_fn is identify_language else {}
        )
        input_df = docs
        docs = stage(stage_fn(spark, docs, sf_dir, **stage_kwargs))
        if dropped_dir and stage_fn is not tokenize:
            _get_dropped_rows(input_df, docs).write.parquet(
                f"{dropped_dir}/reason={stage_name}"
            )
    return docs


def _get_dropped_rows(input_df: DataFrame, output_df: DataFrame) -> DataFrame:
    passthrough = PassthroughColumns(input_df)
    join_key = document_key().alias("key")
    return (
        input_df.select(*passthrough.hidden, join_key)
        .join(output_df.select(join_key).distinct(), "key", "left_anti")
        .select(passthrough.restored)
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the tokens")
    parser.add_argument(
        "--labelled-dir",
        help="learn the languages from the documents in this folder instead",
    )
    parser.add_argument(
        "--dropped-dir", help="a new folder for the documents that each stage drops"
    )
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        model = (
            fit_language_model(read_documents(spark, args.labelled_dir))
            if args.labelled_dir
            else None
        )
        run(spark, args.input_dir, model, args.dropped_dir).write.parquet(
            args.output_dir
        )


if __name__ == "__main__":
    main()
