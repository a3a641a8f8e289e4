"""Score documents with a class-based bigram model (Brown et al., 1992).

A token's probability is the transition probability from the previous token's class to its class, times its emission
probability within that class. Emissions use additive smoothing, with one unseen word reserved per rare-word group.
Transitions are smoothed towards the overall class frequencies. As a result, every text has a finite score.

The vocabulary grows with the corpus, so it stays in a DataFrame. Tasks hold only the most frequent words and a bounded
number of class assignments. All other tokens get their exact counts, clustering units and classes from a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import iter_bounded_slices
from fleetgauge.llm.corpus import (
    SMALL_ARROW_BATCH_CONF,
    PassthroughColumns,
    stage,
    text_or_empty,
)
from fleetgauge.llm.lexicon import (
    END,
    Lexicon,
    TokenStream,
    hash_suffix_groups,
    pack,
    lag_tokens,
    unpack,
)
from fleetgauge.llm.word_classes import Layout, cluster_units
from fleetgauge.plans.joins import null_safe_join
from fleetgauge.session import session_settings

_SCORE_COLUMNS = ["n_tokens", "n_known", "base_score", "score", "perplexity"]
# Longer words are excluded from the lexicon so that its size in bytes is bounded too.
_MAX_LEXICON_WORD_BYTES = 64
_RARE_TOKENS_SCHEMA = "rare array<struct<at: int, word: string>>"


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``vocabulary`` has the count ``n`` and ``rank`` of every ``word``, covering ``n_tokens`` tokens and ``n_types``
    distinct words. ``classes`` maps each unit in the head of the clustering to its class; tail words have a
    ``word_class`` in the vocabulary instead. ``transitions`` holds the class-to-class transition probabilities, and
    ``masses`` the smoothed token count of each class.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    smoothing: float
    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    masses: np.ndarray


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    min_count: int = 2,
    rare_groups: int = 2048,
    sweeps: int = 5,
    smoothing: float = 0.5,
    lexicon_words: int = 200_000,
    head_words: int = 4_000_000,
) -> ClassModel:
    """Count all unigrams and bigrams in ``docs`` and cluster the words with the exchange algorithm.

    Every word with at least ``min_count`` occurrences is clustered individually on its own bigrams, with no limit on
    their number. Rarer words (by default, those seen once) are hashed by suffix into ``rare_groups`` groups that are
    each clustered as one unit and also determine the classes of unseen words.

    ``lexicon_words`` limits the words sent to tasks and does not affect the scores. ``head_words`` limits the class
    assignments sent to tasks, at one byte each. Words beyond that limit are clustered the same way, with their classes
    stored in a DataFrame. A model fitted on an empty corpus can still score any text, treating all tokens as unknown.
    """
    if n_classes < 2 or rare_groups < 1 or smoothing <= 0 or head_words < 0:
        raise ValueError(
            "the model needs two classes, one group of rare words, some smoothing and no negative bound"
        )
    texts = docs.select(text_or_empty().alias("text"))
    word_counts = texts.mapInArrow(_count_words, "word string, n long")
    vocabulary = _rank_vocabulary(
        stage(word_counts.groupBy("word").agg(F.sum("n").alias("n")))
    )
    has_own_unit = (F.col("n") >= min_count) & (F.col("word") != END)
    totals = F.zeroifnull(F.sum("n")), F.count("*"), F.count_if(has_own_unit) + 1
    n_tokens, n_types, n_word_units = vocabulary.agg(*totals).first()
    n_head = min(n_word_units, head_words + 1)
    rank = F.col("rank")
    lexicon = _build_lexicon(
        vocabulary, min(lexicon_words, head_words), n_head, rare_groups
    )
    # Rare-word groups are high-frequency units, so they are numbered before the tail words.
    unit = F.when(rank < n_head, rank).otherwise(rank + rare_groups)
    word_units = vocabulary.where(rank < n_word_units).select(
        "word", "n", unit.alias("unit")
    )
    group_units = _count_rare_groups(
        vocabulary.where(rank >= n_word_units), n_head, rare_groups
    )
    layout = Layout.of(
        word_units.select("unit", "n").union(group_units.drop("n_words")),
        lexicon.n_units,
        n_word_units - n_head,
    )
    with session_settings(docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        corpus = _encode_units(texts, word_units, lexicon)
        classes, tail, bigram_counts = cluster_units(
            corpus, _decode_units, layout, n_classes, sweeps
        )

    masses = bigram_counts.sum(axis=1)
    np.add.at(masses, classes, smoothing)
    for unit, n_words in group_units.select("unit", "n_words").collect():
        masses[classes[unit]] += smoothing * n_words
    if tail:
        for word_class, n_words in tail.classes.groupBy("word_class").count().collect():
            masses[word_class] += smoothing * n_words
        tail_classes = tail.classes.select(
            (F.col("unit") - rare_groups).alias("rank"), "word_class"
        )
        vocabulary = stage(
            vocabulary.join(tail_classes, "rank", "left").select(
                *vocabulary.columns, "word_class"
            )
        )
    else:
        vocabulary = vocabulary.withColumn("word_class", F.lit(None).cast("long"))
    smoothed = bigram_counts + n_classes * masses / masses.sum()
    transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
    return ClassModel(
        vocabulary, n_tokens, n_types, smoothing, lexicon, classes, transitions, masses
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Replace each document's text with score columns. A null or empty text counts as a single end token.

    ``n_tokens`` counts all tokens and ``n_known`` those seen in training. ``score`` is the model's log10 probability of
    the text, and ``perplexity`` is the corresponding per-token perplexity. ``base_score`` is the log10 probability
    under a smoothed unigram model, a baseline that shows how much the classes explain.
    """
    passthrough = PassthroughColumns(docs, ["text", *_SCORE_COLUMNS])
    partial_scores = _compute_partial_scores(
        model.lexicon, model.classes, model.smoothing
    )
    # Materialize so that row numbers stay stable across task retries.
    scored = stage(
        docs.select(
            *passthrough.hidden,
            partial_scores.alias("sums"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )

    rare_tokens = null_safe_join(
        scored.select("row_no", F.inline("sums.rare")), model.vocabulary, ["word"]
    )
    log_count_gain = F.log10(F.col("n") / model.smoothing + 1)
    in_head = F.col("rank") < model.lexicon.n_single
    slot = F.when(in_head, F.col("rank")).otherwise(
        len(model.classes) + F.col("word_class")
    )
    class_override = F.when(slot.isNotNull(), F.struct("at", slot.alias("slot")))
    corrections = rare_tokens.groupBy("row_no").agg(
        F.count("*").alias("n_found"),
        F.sum(log_count_gain).alias("gain"),
        F.collect_list(class_override).alias("singles"),
    )

    log_counts = F.col("sums.log_counts") + F.zeroifnull("gain")
    n_tokens = F.col("sums.n_tokens")
    score = log_counts + F.col("log_classes")
    total_mass = model.n_tokens + model.smoothing * (model.n_types + 1)
    class_log_prob = _class_log_probability(
        model.classes, model.transitions, model.masses
    )
    joined = scored.join(corrections, "row_no", "left").withColumn(
        "log_classes", class_log_prob
    )
    return joined.select(
        *passthrough.restored,
        n_tokens.alias("n_tokens"),
        (F.col("sums.n_known") + F.zeroifnull("n_found")).alias("n_known"),
        (log_counts - n_tokens * math.log10(total_mass)).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _iter_token_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenStream]:
    return map(TokenStream.of, iter_bounded_slices(batch["text"] for batch in batches))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for stream in _iter_token_streams(batches):
        yield pa.record_batch({"word": stream.words, "n": np.bincount(stream.codes)})


def _rank_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` to each word: the end token first, then by descending count, then by word."""
    ordered = vocabulary.orderBy(F.col("word") != END, F.desc("n"), "word")
    numbered = stage(
        ordered.withColumns(
            {"range_no": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered.groupBy("range_no").agg(F.min("id"), F.count("*")).collect()
    )
    offsets, n_before = {}, 0
    for partition_id, first_id, n_words in partition_stats:
        offsets[partition_id], n_before = n_before - first_id, n_before + n_words
    offset_lookup = F.lit(
        np.array(
            [
                offsets.get(partition_id, 0)
                for partition_id in range(max(offsets, default=0) + 1)
            ],
            np.int64,
        )
    )
    return numbered.select(
        "word", "n", (F.col("id") + offset_lookup[F.col("range_no")]).alias("rank")
    )


def _build_lexicon(
    vocabulary: DataFrame, max_words: int, n_head: int, rare_groups: int
) -> Lexicon:
    eligible = vocabulary.where(
        F.octet_length("word").between(1, _MAX_LEXICON_WORD_BYTES)
    )
    frequent = eligible.where(F.col("rank") <= max_words).toArrow()
    n_end_tokens = (
        vocabulary.where(F.col("word") == END).agg(F.zeroifnull(F.sum("n"))).first()[0]
    )
    words = pa.array([END, *frequent["word"].to_pylist()])
    counts = np.append(n_end_tokens, frequent["n"].to_numpy())
    ranks = np.append(0, frequent["rank"].to_numpy())
    return Lexicon(words, counts, ranks, n_head, rare_groups)


def _count_rare_groups(
    rare_words: DataFrame, first_unit: int, rare_groups: int
) -> DataFrame:
    """Count the tokens (``n``) and distinct words (``n_words``) in each rare-word group, keyed by ``unit``."""

    @F.arrow_udf("long")
    def assign_unit(words: pa.Array) -> pa.Array:
        return pa.array(first_unit + hash_suffix_groups(words, rare_groups))

    by_unit = rare_words.groupBy(assign_unit("word").alias("unit"))
    return stage(by_unit.agg(F.sum("n").alias("n"), F.count("*").alias("n_words")))


def _build_rare_token_lists(
    offsets: np.ndarray, positions: np.ndarray, words: pa.Array
) -> pa.Array:
    entries = pa.StructArray.from_arrays(
        [pa.array(positions, pa.int32()), words], ["at", "word"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def _encode_units(
    texts: DataFrame, word_units: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Encode each chunk of texts as a row for ``_decode_units``. A join supplies units for words not in the lexicon."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream in _iter_token_streams(batches):
            lexicon_indices = lexicon.places(stream.words)
            units = lexicon.units(stream.words, lexicon_indices)
            rare_positions = np.flatnonzero(lexicon_indices < 0)
            rare_words = _build_rare_token_lists(
                np.array([0, len(rare_positions)]),
                rare_positions,
                stream.words.take(rare_positions),
            )
            yield pa.record_batch(
                {
                    "codes": [pack(stream.codes)],
                    "units": [pack(units)],
                    "rare": rare_words,
                }
            )

    chunks = texts.mapInArrow(
        encode, f"codes binary, units binary, {_RARE_TOKENS_SCHEMA}"
    )
    chunks = stage(chunks.withColumn("run_no", F.monotonically_increasing_id()))
    matched_words = null_safe_join(
        chunks.select("run_no", F.inline("rare")), word_units, ["word"]
    )
    unit_overrides = matched_words.groupBy("run_no").agg(
        F.collect_list(F.struct("at", "unit")).alias("singles")
    )
    joined = chunks.join(stage(unit_overrides).hint("merge"), "run_no", "left")
    return joined.select(
        F.xxhash64("run_no").alias("name"), "codes", "units", "singles"
    )


def _decode_units(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for chunk_id, codes, packed_units, overrides in zip(*batch.columns):
            units = unpack(packed_units.as_py())
            if overrides.is_valid:
                positions, override_units = (
                    column.to_numpy() for column in overrides.values.flatten()
                )
                units[positions] = override_units
            yield chunk_id.as_py(), units[unpack(codes.as_py())]


def _compute_partial_scores(
    lexicon: Lexicon, classes: np.ndarray, smoothing: float
) -> Column:
    """Compute each text's partial sums and token classes from the lexicon alone.

    Tokens missing from the lexicon are listed in ``rare`` and count as unseen until the vocabulary join.
    """

    @F.arrow_udf(
        f"n_tokens long, n_known long, log_counts double, classes binary, {_RARE_TOKENS_SCHEMA}"
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for stream in map(TokenStream.of, iter_bounded_slices(batches)):
            lexicon_indices = lexicon.places(stream.words)
            counts = np.where(lexicon_indices >= 0, lexicon.counts[lexicon_indices], 0)
            is_rare = (lexicon_indices < 0)[stream.codes]
            token_classes = classes[lexicon.units(stream.words, lexicon_indices)][
                stream.codes
            ]
            starts, n_rare = np.cumsum(
                stream.lengths
            ) - stream.lengths, stream.sum_per_text(is_rare)
            rare_positions = np.flatnonzero(is_rare) - np.repeat(starts, n_rare)
            columns = {
                "n_tokens": stream.lengths,
                "n_known": stream.sum_per_text((counts > 0)[stream.codes]),
                "log_counts": stream.sum_per_text(
                    np.log10(counts + smoothing)[stream.codes]
                ),
                "classes": [
                    text_classes.tobytes()
                    for text_classes in np.split(token_classes, starts[1:])
                ],
                "rare": _build_rare_token_lists(
                    np.append(0, np.cumsum(n_rare)),
                    rare_positions,
                    stream.words.take(stream.codes[is_rare]),
                ),
            }
            yield pa.record_batch(columns).to_struct_array()

    return score_batches(text_or_empty())


def _class_log_probability(
    classes: np.ndarray, transitions: np.ndarray, masses: np.ndarray
) -> Column:
    """Compute the class term of a text's score, after applying the class overrides in the joined ``singles`` column.

    For a head word, an override's ``slot`` is its unit. Slots beyond the head units map directly to classes.
    """
    classes = np.append(classes, np.arange(len(masses)).astype(classes.dtype))
    log_weights = np.log10(
        np.divide(transitions, masses, out=np.ones_like(transitions), where=masses > 0)
    )

    @F.arrow_udf("double")
    def sum_log_weights(packed_classes: pa.Array, overrides: pa.Array) -> pa.Array:
        classes_per_text = packed_classes.to_pylist()
        starts = np.cumsum([0, *map(len, classes_per_text)])[:-1] // classes.itemsize
        token_classes = np.frombuffer(bytearray().join(classes_per_text), classes.dtype)
        positions, slots = (
            column.to_numpy() for column in overrides.flatten().flatten()
        )
        token_classes[
            np.repeat(starts, overrides.value_lengths().fill_null(0).to_numpy())
            + positions
        ] = classes[slots]
        return pa.array(
            np.add.reduceat(
                log_weights[lag_tokens(token_classes), token_classes], starts
            )
        )

    return sum_log_weights("sums.classes", "singles")
