"""Language-agnostic document statistics for separating prose from low-quality text, as native column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import bind_once
from fleetgauge.llm.corpus import WHITE_SPACE

STATISTIC_NAMES = (
    "n_chars",
    "n_words",
    "n_lines",
    "mean_word_length",
    "longest_word",
    "words_per_line",
    "letter_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "ended_line_share",
)
# Common sentence punctuation. Any other character that is not a letter, digit or whitespace counts as a symbol.
_PUNCTUATION = r""".,;:?!'"()\-。、，；：？！"""
_SENTENCE_TERMINATORS = [".", "?", "!", '"', "。", "？", "！"]
# Words up to this length are a language-agnostic proxy for stop words.
_SHORT_WORD_LENGTH = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of doubles with the ``STATISTIC_NAMES`` fields for a non-null text. Ratios of 0 / 0 are 0."""
    parsed_text = F.struct(
        F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0).alias("words"),
        F.regexp_extract_all(text, F.lit(r"[^\r\n]+"), 0).alias("lines"),
        F.regexp_replace(text, r"[\p{L}\p{M}]+", "").alias("non_letters"),
        F.length(text).alias("n_chars"),
        _count_chars(r"\p{Lu}", text).alias("n_upper"),
    )
    return bind_once(
        parsed_text,
        lambda parsed: bind_once(
            F.transform(parsed["words"], F.length),
            lambda lengths: _build_statistics_struct(parsed, lengths),
        ),
    )


def _build_statistics_struct(parsed: Column, word_lengths: Column) -> Column:
    words = parsed["words"]
    lines = parsed["lines"]
    non_letters = parsed["non_letters"]
    n_chars = parsed["n_chars"]
    n_words = F.size(words)
    n_lines = F.size(lines)
    n_letters = n_chars - F.length(non_letters)
    bigram_hashes = F.transform(
        words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))
    )
    terminated_lines = F.filter(
        lines, lambda line: F.right(F.rtrim(line), F.lit(1)).isin(_SENTENCE_TERMINATORS)
    )
    stats = {
        "n_chars": n_chars,
        "n_words": n_words,
        "n_lines": n_lines,
        "mean_word_length": _safe_ratio(
            F.aggregate(word_lengths, F.lit(0), lambda acc, n: acc + n), n_words
        ),
        "longest_word": F.coalesce(F.array_max(word_lengths), F.lit(0)),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "letter_share": _safe_ratio(n_letters, n_chars),
        "upper_share": _safe_ratio(parsed["n_upper"], n_letters),
        "digit_share": _safe_ratio(_count_chars(r"\p{N}", non_letters), n_chars),
        "punctuation_share": _safe_ratio(
            _count_chars(_PUNCTUATION, non_letters), n_chars
        ),
        "symbol_share": _safe_ratio(
            _count_chars(rf"^\p{{N}}{_PUNCTUATION}{WHITE_SPACE}", non_letters), n_chars
        ),
        "short_word_share": _safe_ratio(
            F.size(F.filter(word_lengths, lambda n: n <= _SHORT_WORD_LENGTH)), n_words
        ),
        "repeated_word_share": _safe_ratio(
            n_words - F.size(F.array_distinct(words)), n_words
        ),
        "repeated_pair_share": _safe_ratio(
            n_words - F.size(F.array_distinct(bigram_hashes)), n_words
        ),
        "repeated_line_share": _safe_ratio(
            n_lines - F.size(F.array_distinct(lines)), n_lines
        ),
        "ended_line_share": _safe_ratio(F.size(terminated_lines), n_lines),
    }
    return F.struct(
        *[stats[name].cast("double").alias(name) for name in STATISTIC_NAMES]
    )


def _count_chars(char_class: str, text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))
