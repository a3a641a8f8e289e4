"""Importance resampling: select documents so that a corpus matches a target distribution (Xie et al., 2023).

The corpus and the target are both represented by hashed word n-gram counts. Per-bucket log probability ratios are
stored in a fixed-size array, so documents can be scored without a join. Adding Gumbel noise and taking the top scores
samples without replacement. Logarithms are stored as fixed-point integers (thousandths), so results do not depend on
summation order.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import bind_once
from fleetgauge.functions.numbers import integer_divide
from fleetgauge.llm.corpus import PassthroughColumns, document_key, stage, text_or_empty
from fleetgauge.llm.cutoffs import QUANTILE_ACCURACY, get_row_at_rank
from fleetgauge.plans.ranking import with_global_position

N_BUCKETS = 10_000
MIN_WORDS = 20
SEED = 2024
_FIXED_POINT_SCALE = 1000
# Matches sequences of ASCII letters, digits and non-ASCII characters. Assumes A-Z are already lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SCORE_COLUMNS = ("n_words", "n_features", "weight", "score")


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined word n-grams of length 1 to ``longest_run``, hashed into ``n_buckets`` buckets with CRC-32."""

    longest_run: int = 1
    n_buckets: int = N_BUCKETS

    def __post_init__(self):
        if min(self.longest_run, self.n_buckets) < 1:
            raise ValueError(
                "features need runs of at least one word and at least one bucket"
            )

    def runs(self, words: Column) -> Column:
        def ngrams_of_length(tokens: Column, length: int) -> Column:
            starts = F.slice(
                tokens, 1, F.greatest(F.size(tokens) - length + 1, F.lit(0))
            )
            return F.transform(
                starts, lambda _, i: F.array_join(F.slice(tokens, i + 1, length), " ")
            )

        lengths = range(2, self.longest_run + 1)
        return (
            bind_once(
                words,
                lambda tokens: F.concat(
                    tokens, *[ngrams_of_length(tokens, n) for n in lengths]
                ),
            )
            if lengths
            else words
        )

    def bucket(self, run: Column) -> Column:
        return (F.crc32(run) % self.n_buckets).cast("int")


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log importance weights, stored in ``gains`` as ``floor(1000 * ln(p_target / p_corpus))``."""

    features: HashedNgramFeatures
    gains: Sequence[int]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ImportanceModel":
        fields = json.loads(text)
        return cls(HashedNgramFeatures(**fields["features"]), tuple(fields["gains"]))


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> ImportanceModel:
    """Fit a model on the n-gram counts of ``text`` in both tables, with add-one smoothing. Either table may be empty."""
    gain = F.floor(_FIXED_POINT_SCALE * F.col("log_ratio")).alias("gain")
    gains = (
        _compute_bucket_log_ratios(docs, target, features)
        .select("bucket", gain)
        .toArrow()
    )
    return ImportanceModel(features, tuple(gains.sort_by("bucket")["gain"].to_pylist()))


def kl_divergence(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> float:
    """Return the Kullback-Leibler divergence ``KL(target || docs)`` of the bucket distributions, in nats.

    Features are counted as in :func:`fit_importance`, so identical texts give 0. Effective resampling lowers the
    divergence, but add-one smoothing masks this when a table has far fewer features than buckets.
    """
    return (
        _compute_bucket_log_ratios(docs, target, features)
        .agg(F.sum(F.col("target_share") * F.col("log_ratio")))
        .first()[0]
    )


def _compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, features: HashedNgramFeatures
) -> DataFrame:
    """Return each bucket's ``target_share`` and the ``log_ratio`` of that share to its corpus share.

    Counts are partially aggregated, so each task shuffles at most one row per bucket regardless of word skew.
    """

    def count_by_bucket(texts_df: DataFrame, count_col: str) -> DataFrame:
        ngrams = texts_df.select(
            F.explode_outer(features.runs(_extract_words())).alias("run")
        ).dropna()
        return ngrams.groupBy(features.bucket(F.col("run")).alias("bucket")).agg(
            F.count("*").alias(count_col)
        )

    all_buckets = docs.sparkSession.range(features.n_buckets, numPartitions=1).toDF(
        "bucket"
    )
    counts = all_buckets.withColumns({"in_corpus": F.lit(1), "in_target": F.lit(1)})
    for texts_df, count_col in ((docs, "in_corpus"), (target, "in_target")):
        counts = counts.unionByName(
            count_by_bucket(texts_df, count_col), allowMissingColumns=True
        )
    sums = [
        F.sum(count_col).alias(count_col) for count_col in ("in_corpus", "in_target")
    ]
    smoothed = stage(counts.groupBy("bucket").agg(*sums))
    corpus_size, target_size = map(float, smoothed.agg(*sums).first())
    ratio = F.col("in_target") * corpus_size / (F.col("in_corpus") * target_size)
    share = F.col("in_target") / target_size
    return smoothed.select(
        "bucket", share.alias("target_share"), F.ln(ratio).alias("log_ratio")
    )


def score_importance(
    docs: DataFrame, model: ImportanceModel, seed: int = SEED
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` (floored mean feature gain) and ``score`` (weight plus Gumbel noise).

    A text with no words has weight 0. The noise depends only on the seed and the document id; a null id is treated
    as an empty string.
    """
    passthrough = PassthroughColumns(docs, _SCORE_COLUMNS)
    features = model.features
    # The optimizer constant-folds this into one literal; an array of literals would add a plan node per element.
    gains = F.split(F.lit(",".join(map(str, model.gains))), ",").cast("array<long>")

    def aggregate_features(words: Column, ngrams: Column) -> Column:
        total = F.aggregate(
            ngrams,
            F.lit(0).cast("long"),
            lambda acc, run: acc + gains[features.bucket(run)],
        )
        sizes = F.size(words).cast("long").alias("n_words"), F.size(ngrams).cast(
            "long"
        ).alias("n_features")
        return F.struct(*sizes, total.alias("total"))

    stats = bind_once(
        _extract_words(),
        lambda words: bind_once(
            features.runs(words), lambda ngrams: aggregate_features(words, ngrams)
        ),
    )
    stats_df = docs.select(
        *passthrough.hidden,
        _gumbel_noise(seed).alias("noise"),
        F.inline_outer(F.array(stats)),
    )
    total = F.col("total")
    divisor = F.greatest("n_features", F.lit(1))
    weight = integer_divide(total - F.pmod(total, divisor), divisor)
    score = weight + F.col("noise")
    return stats_df.select(
        *passthrough.restored,
        "n_words",
        "n_features",
        weight.alias("weight"),
        score.alias("score"),
    )


def rank_sample(
    scored: DataFrame,
    percent: float,
    min_words: int = MIN_WORDS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Add a 1-based ``rank`` to the output of :func:`score_importance`; it is null for rows outside the sample.

    Samples ``percent`` percent (rounded down) of the rows with at least ``min_words`` words, ordered by score
    descending, then id ascending. Rows tied on both get consecutive ranks, and the cutoff may fall between them.
    All columns are staged and the sampled rows are sorted in full, so drop the text first if it is not needed.
    """
    passthrough = PassthroughColumns(scored, ["rank"])
    tiebreakers = ["no_id", "id", "row_no"]
    staged_df = stage(
        scored.select(
            *passthrough.hidden,
            "score",
            (F.col("n_words") >= min_words).alias("eligible"),
            F.col("doc_id").isNull().alias("no_id"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    is_sampled = F.col("eligible") & _build_cutoff_filter(
        staged_df.where("eligible"), tiebreakers, percent, accuracy
    )
    sampled_df = with_global_position(
        staged_df.where(is_sampled), [F.desc("score"), *tiebreakers]
    ).rows
    ranked_df = sampled_df.select(
        *passthrough.restored, (F.col("position") + 1).alias("rank")
    )
    return ranked_df.union(
        staged_df.where(~is_sampled).select(
            *passthrough.restored, F.lit(None).cast("long")
        )
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: float,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the documents that :func:`rank_sample` selects, with only their input columns.

    The text is never shuffled or staged: one scan finds the cutoff and a second applies it. All duplicates of the
    cutoff row (same id and text) are kept.
    """
    passthrough = PassthroughColumns(docs)
    tiebreakers = ["no_id", "id", "text_hash"]
    key = document_key()
    tiebreaker_exprs = dict(
        zip(
            tiebreakers,
            [key["no_id"], F.coalesce(key["doc_id"], F.lit(0)), key["text_hash"]],
        )
    )
    scored = score_importance(
        docs.select(*passthrough.hidden, "doc_id", "text"), model, seed
    )
    eligible = scored.where(F.col("n_words") >= min_words).withColumns(tiebreaker_exprs)
    is_sampled = _build_cutoff_filter(
        stage(eligible.select("score", *tiebreakers)),
        tiebreakers,
        percent,
        QUANTILE_ACCURACY,
    )
    return eligible.where(is_sampled).select(passthrough.restored)


def _build_cutoff_filter(
    eligible: DataFrame, tiebreakers: Sequence[str], percent: float, accuracy: int
) -> Column:
    if not 0 <= percent <= 100:
        raise ValueError(f"a percentage must be from 0 to 100, not {percent}")
    n_rows = eligible.count()
    sample_size = Fraction(str(percent)) * n_rows // 100
    if not sample_size:
        return F.lit(False)
    score = F.col("score")
    cutoff_row = get_row_at_rank(
        eligible, "score", tiebreakers, sample_size, n_rows, accuracy
    )
    cutoff_key = F.struct(
        *[
            F.lit(cutoff_row[name]).cast(eligible.schema[name].dataType).alias(name)
            for name in tiebreakers
        ]
    )
    return (score > cutoff_row["score"]) | (
        (score == cutoff_row["score"]) & (F.struct(*tiebreakers) <= cutoff_key)
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))
