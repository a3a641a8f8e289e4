"""Tokenization for the class-based language model, and the bounded vocabulary subset that tasks hold in memory."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""
_SUFFIX_CHARS = 3


@dataclass(frozen=True)
class TokenStream:
    """The concatenated, dictionary-encoded tokens of a batch of texts.

    ``codes`` index into the distinct ``words``, and ``lengths`` holds the token count of each text.
    """

    words: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TokenStream":
        """Lowercase A-Z, split on ASCII whitespace, and append an ``END`` token to each text."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        n_words = np.bincount(
            tokens.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(texts),
        )
        codes = np.insert(
            encoded.indices.to_numpy(), np.cumsum(n_words), len(encoded.dictionary)
        )
        return cls(
            pa.concat_arrays([encoded.dictionary, pa.array([END], texts.type)]),
            codes,
            n_words + 1,
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def lag_tokens(token_values: np.ndarray) -> np.ndarray:
    """Return the previous token's value at each position. A text's first token is preceded by ``END``."""
    return np.roll(token_values, 1)


def pack(values: np.ndarray) -> bytes:
    """Serialize non-negative integers as a width byte followed by byte planes, a layout that compresses well."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    return (
        bytes([width])
        + values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    )


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    return (
        np.stack(list(planes), axis=1).view(f"<u{len(planes)}").ravel().astype(np.int64)
    )


@dataclass(frozen=True)
class Lexicon:
    """The ``END`` token followed by the most frequent ``words``, with their ``counts`` and vocabulary ``ranks``.

    Each of the top ``n_single`` vocabulary words is its own clustering unit, whether or not it is in the lexicon.
    Unseen words and words below the minimum count are hashed by suffix into one of ``n_groups`` shared units.
    """

    words: pa.Array
    counts: np.ndarray
    ranks: np.ndarray
    n_single: int
    n_groups: int

    @property
    def n_units(self) -> int:
        return self.n_single + self.n_groups

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if it is missing."""
        return pc.index_in(words, self.words.cast(words.type)).fill_null(-1).to_numpy()

    def units(self, words: pa.Array, indices: np.ndarray) -> np.ndarray:
        """Return each word's clustering unit.

        A word missing from the lexicon falls back to its suffix group, even if it has its own unit in the full
        vocabulary.
        """
        ranks = self.ranks[indices]
        groups = hash_suffix_groups(words, self.n_groups)
        return np.where(
            (indices >= 0) & (ranks < self.n_single), ranks, self.n_single + groups
        )


def hash_suffix_groups(words: pa.Array, n_groups: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
    groups = [
        xxh64_intdigest(suffix.encode()) % n_groups
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(groups, np.int64)[suffixes.indices.to_numpy()]
