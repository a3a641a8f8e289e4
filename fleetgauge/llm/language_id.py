"""Language identification using error-correcting output codes.

Each language has a codeword of +1 and -1 bits. Each bit partitions the languages into two classes and has a binary
naive Bayes classifier over hashed byte n-grams. A text is assigned the language whose codeword is closest to the
classifier margins under loss-weighted decoding (Escalera et al., 2010): each bit's exponential loss is weighted by its
measured accuracy for that language. This makes predictions robust to a few misclassified bits.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import make_elementwise_udf, with_computed_fields
from fleetgauge.llm.corpus import PassthroughColumns, stage

UNDETERMINED = "und"
MIN_SCORE = 0.1

_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 17
_NGRAM_BATCH_SIZE = 1 << 14
# Lowercases A-Z and replaces non-letter ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Added to an n-gram's frequency in both classes to bound the influence of any single n-gram.
_SMOOTHING = 1e-6
_MAX_MARGIN = 2.0
_MAX_EXHAUSTIVE_LANGUAGES = 6
# Budget of pairwise codeword comparisons when choosing a code. With very many languages, random codes perform alike.
_MAX_COMPARISONS = 10**7
# Each buffered language costs a task 1 MiB of counters.
_MAX_BUFFERED_LANGUAGES = 128


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``codewords`` and ``reliability`` have one row per language, and ``weights`` has one per n-gram bucket. All have
    one column per bit. ``scales`` holds the typical magnitude of each bit's margin.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    scales: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """Return the lowest-loss language (ties broken by name) and its relative loss gap to the runner-up."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        scaled_margins = np.clip(margins / self.scales, -_MAX_MARGIN, _MAX_MARGIN)
        losses = (
            (self.reliability * np.exp(-self.codewords * scaled_margins))
            .sum(axis=1)
            .round(9)
        )
        best, runner_up = np.argsort(losses, kind="stable")[:2]
        return self.languages[best], float(1 - losses[best] / losses[runner_up])


def make_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or the best separated of several balanced random codes for many."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = [
            split
            for split in product((1, -1), repeat=n_languages)
            if -1 in split and split[0] == 1
        ]
        return np.array(splits, np.int64).reshape(len(splits), n_languages).T
    balanced_code = np.resize([1, -1], (n_languages, 1)).repeat(
        math.ceil(8 * math.log2(n_languages)), axis=1
    )
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced_code, axis=0)
        for _ in range(min(100, _MAX_COMPARISONS // n_languages**2))
    )
    return min(
        candidates,
        key=_max_codeword_similarity,
        default=rng.permuted(balanced_code, axis=0),
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    One pass counts n-grams and a second evaluates the classifiers. Only the model is collected to the driver. Any
    number of languages is supported: classifier size is logarithmic in that number and independent of corpus size.
    """
    labelled = (
        docs.where(F.col("lang").isNotNull())
        .select("lang", _text_bytes_if_has_letter().alias("text"))
        .dropna()
    )
    counts = labelled.mapInArrow(_count_ngrams, "lang string, bucket long, n long")
    counts = stage(counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    totals = dict(counts.groupBy("lang").sum("n").collect())
    languages = sorted(totals)
    codewords = make_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codewords,
            np.zeros((1 << _BUCKET_BITS, 0)),
            np.ones(0),
            codewords,
        )

    weights = _fit_bit_classifiers(
        counts, {language: totals[language] for language in languages}, codewords
    )
    mean_margins, positive_rates = _compute_margin_statistics(
        labelled, weights, languages
    )
    accuracy = np.where(codewords > 0, positive_rates, 1 - positive_rates) + _SMOOTHING
    scales = np.abs(mean_margins).mean(axis=0) + _SMOOTHING
    return LanguageModel(
        languages,
        codewords,
        weights,
        scales,
        accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and an ``ambiguous`` flag for scores below ``min_score``.

    Only the text is used. The prediction is ``und`` with score 0 if the text is null or has no letters, or if the
    model has no languages. A single-language model predicts that language with score 1 for all other texts.
    """

    def predict(text: bytes | None) -> tuple[str, float, bool]:
        can_predict = text is not None and model.languages
        language, score = (
            model.decode(_compute_margins(model.weights, text))
            if can_predict
            else (UNDETERMINED, 0.0)
        )
        return language, score, not can_predict or score < min_score

    return with_computed_fields(
        docs,
        _text_bytes_if_has_letter(),
        lambda: predict,
        "lang_pred string, score double, ambiguous boolean",
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop undetermined and ambiguous documents, and fill null ``lang`` values with the prediction.

    A model with no languages cannot assess ambiguity, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return docs.where(_text_bytes_if_has_letter().isNotNull())
    passthrough = PassthroughColumns(docs)
    identified = identify_languages(
        docs.select(*passthrough.hidden, "text"), model, min_score
    ).where("NOT ambiguous")
    return identified.withColumn(
        passthrough.aliases["lang"],
        F.coalesce(passthrough.aliases["lang"], "lang_pred"),
    ).select(passthrough.restored)


def _text_bytes_if_has_letter() -> Column:
    return F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))


def _iter_ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the normalized text's byte n-grams in bounded batches."""
    padded = b" %b   " % b" ".join(text.translate(_NORMALIZATION_TABLE).split())
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    masks = np.array([[(1 << 8 * size) - 1] for size in _NGRAM_SIZES], np.uint32)
    for start in range(0, len(windows), _NGRAM_BATCH_SIZE):
        ngrams = windows[start : start + _NGRAM_BATCH_SIZE].copy() & masks
        yield (ngrams.ravel() * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS).astype(np.intp)


def _max_codeword_similarity(code: np.ndarray) -> float:
    """Return the largest dot product (matching minus differing bits) between any two codewords."""
    similarity = code.astype(np.float32) @ code.astype(np.float32).T
    np.fill_diagonal(similarity, -np.inf)
    return similarity.max()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per language and bucket, flushing the least recently used language on buffer overflow."""

    def flush(language: str) -> pa.RecordBatch:
        bucket_counts = counts.pop(language)
        nonzero = np.flatnonzero(bucket_counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": bucket_counts[nonzero],
            }
        )

    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for buckets in _iter_ngram_buckets(text.as_py()):
                np.add.at(counts[language], buckets, 1)
            counts[language] = counts.pop(language)
            if len(counts) > _MAX_BUFFERED_LANGUAGES:
                yield flush(next(iter(counts)))
    yield from map(flush, list(counts))


def _fit_bit_classifiers(
    counts: DataFrame, totals: dict[str, int], codewords: np.ndarray
) -> np.ndarray:
    """Return the two classes' log frequency ratio per bucket and bit. Languages in a class are weighted equally."""
    class_masks = np.hstack([codewords > 0, codewords < 0])
    factors = (
        class_masks / class_masks.sum(axis=0) / np.array(list(totals.values()))[:, None]
    )
    language_factors = pa.table({"lang": list(totals), "factors": list(factors)})
    joined = counts.join(counts.sparkSession.createDataFrame(language_factors), "lang")
    n_bits = codewords.shape[1]
    frequencies = [
        F.sum(F.col("n") * F.col("factors")[class_idx]) + _SMOOTHING
        for class_idx in range(2 * n_bits)
    ]
    log_ratios = [
        F.log(frequencies[bit] / frequencies[n_bits + bit]).cast("float")
        for bit in range(n_bits)
    ]
    table = joined.groupBy("bucket").agg(F.array(*log_ratios).alias("ratios")).toArrow()
    weights = np.zeros((1 << _BUCKET_BITS, n_bits), np.float32)
    weights[table["bucket"].to_numpy()] = (
        table["ratios"].combine_chunks().flatten().to_numpy().reshape(-1, n_bits)
    )
    return weights


def _compute_margins(weights: np.ndarray, text: bytes) -> np.ndarray:
    """Return each bit classifier's margin: the mean weight of the text's n-grams."""
    total, n_ngrams = np.zeros(weights.shape[1]), 0
    for buckets in _iter_ngram_buckets(text):
        total += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
        n_ngrams += len(buckets)
    return total / n_ngrams


def _compute_margin_statistics(
    labelled: DataFrame, weights: np.ndarray, languages: list[str]
) -> np.ndarray:
    """Return the mean margin and the fraction of texts with a positive margin, per language and bit."""
    margins = make_elementwise_udf(
        lambda: partial(_compute_margins, weights), "array<double>"
    )(F.col("text"))
    bit_margins = labelled.select(
        "lang", F.posexplode_outer(margins).alias("bit", "margin")
    )
    summary = bit_margins.groupBy("lang", "bit").agg(
        F.avg("margin"), F.avg((F.col("margin") > 0).cast("int"))
    )
    statistics = np.zeros((2, len(languages), weights.shape[1]))
    language_index = dict(zip(languages, count()))
    for language, bit, *values in summary.collect():
        statistics[:, language_index[language], bit] = values
    return statistics
