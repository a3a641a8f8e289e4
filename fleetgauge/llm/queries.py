"""Predefined reports on documents and their embeddings. Each is a function of ``(spark, data_dir)``.

Reports return hashes instead of texts and token lists, so that two runs or two corpora are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.bit_votes import to_hex
from fleetgauge.llm.bpe import encode_texts
from fleetgauge.llm.bpe_vocabulary import load_vocabulary
from fleetgauge.llm.class_lm import fit_class_model, score_documents
from fleetgauge.llm.corpus import (
    compact_small_output,
    in_fold,
    ensure_min_parallelism,
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
    stage,
    text_bytes,
)
from fleetgauge.llm.exact_dedup import label_copies
from fleetgauge.llm.importance import fit_importance, rank_sample, score_importance
from fleetgauge.llm.language_id import fit_language_model, identify_languages
from fleetgauge.llm.mixing import mix_sources, temperature_weights
from fleetgauge.llm.quality import fit_quality_model, score_quality
from fleetgauge.llm.simhash_dedup import label_near_duplicates
from fleetgauge.llm.substring_dedup import remove_duplicate_substrings
from fleetgauge.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)

MIXING_TEMPERATURE = 2.0
WHITENED_COMPONENTS = 16
# Embeddings are quantized to an integer grid far from zero, where a naive covariance computation loses precision.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
SAMPLE_PERCENT = 10


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the one retained from its group of exact duplicates, ignoring whitespace."""
    return compact_small_output(label_copies(read_documents(spark, data_dir)))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its SimHash of four-word shingles and its cluster at Hamming distance four or less."""
    clusters = label_near_duplicates(
        ensure_min_parallelism(read_documents(spark, data_dir))
    )
    return compact_small_output(
        clusters.withColumn("fingerprint", to_hex("fingerprint"))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    docs = ensure_min_parallelism(read_documents(spark, data_dir))
    return encode_texts(docs, load_vocabulary(), packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a hash of the remainder."""
    n_bytes = F.length(text_bytes()).cast("long")
    report = remove_duplicate_substrings(
        ensure_min_parallelism(read_documents(spark, data_dir)).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    return compact_small_output(report)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% marked ``held_out``."""
    docs = ensure_min_parallelism(read_documents(spark, data_dir)).withColumn(
        "held_out", in_fold(4, 2)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def tempered_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at the same total size, weighting each source by the square root of its size."""
    return mix_sources(
        read_documents(spark, data_dir), temperature_weights(MIXING_TEMPERATURE)
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a class bigram model trained without the 20% marked ``held_out``."""
    docs = ensure_min_parallelism(read_documents(spark, data_dir)).select(
        "doc_id", in_fold(5, 1).alias("held_out"), "text"
    )
    model = fit_class_model(docs.where("NOT held_out"))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    report = score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
    return compact_small_output(report)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with rules trained without the labels of the 20% marked ``held_out``."""
    docs = ensure_min_parallelism(read_documents(spark, data_dir)).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "text"
    )
    model = fit_quality_model(docs, read_labels(spark, data_dir).where(~in_fold(5, 0)))
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid embedding along the leading components, fitted on the ``n`` distinct quantized points.

    ``deviation`` is the exact squared distance from their mean, times ``n`` squared, or null if it overflows a long.
    Values too large for the grid are clamped to its upper bound.
    """
    max_step = 2**63 - 1 - GRID_ORIGIN
    quantized = F.transform(
        "embedding",
        lambda x: F.least(F.floor(x.cast("double") * GRID_STEPS), F.lit(max_step)),
    )
    valid_embeddings = read_embeddings(spark, data_dir).where(
        is_valid_vector("embedding")
    )
    points = valid_embeddings.select(
        "vec_id", F.transform(quantized, lambda step: step + GRID_ORIGIN).alias("point")
    )
    distinct_points = stage(points.select("point").distinct())
    model = fit_whitening(distinct_points, "point", WHITENED_COMPONENTS)
    error = identity_error(
        stage(whiten(distinct_points, model, "point").select("whitened"))
    )

    has_model_dim = F.size("point") == len(model.moments.origin)
    deviation = _scaled_deviation(
        distinct_points.where(has_model_dim), "point", model.moments.n
    )
    whitened = whiten(points.where(has_model_dim), model, "point").select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.moments.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _scaled_deviation(train_df: DataFrame, point_col: str, n: int) -> Column:
    """Sum ``(n * x - S) ** 2`` over a point's dimensions, where ``S`` is that dimension's sum over the ``n`` training points."""
    sums = (
        train_df.select(F.posexplode(point_col))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(38, 0)")))
    )
    # Decompose S as n * quotient + remainder, so intermediate values overflow only if the result does.
    divmods = [divmod(int(total), n) for _, total in sorted(sums.collect())]
    quotients, remainders = (
        F.lit([pair[i] for pair in divmods]).cast("array<long>") for i in (0, 1)
    )
    diffs = F.transform(
        point_col,
        lambda x, i: F.try_subtract(
            F.try_multiply(F.try_subtract(x, quotients[i]), F.lit(n)), remainders[i]
        ),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts, and rank those in the 10% importance sample."""
    docs = ensure_min_parallelism(read_documents(spark, data_dir)).select(
        "doc_id", "text"
    )
    scored = score_importance(
        docs, fit_importance(docs, read_benchmark(spark, data_dir))
    ).drop("text")
    return rank_sample(scored, SAMPLE_PERCENT).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
