"""Streaming encoder and decoder for byte-level BPE. Both accept chunks of any size and keep bounded state.

Token IDs are exchanged in *packed* form: as little-endian unsigned 32-bit integers.
"""

import codecs
import re
import sys
from itertools import pairwise, repeat

import numpy as np

from fleetgauge.llm.bpe_vocabulary import Vocabulary

PACKED_DTYPE = np.dtype("<u4")
_CHUNK_SIZE = 1 << 16
_NO_MERGE = sys.maxsize
_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHED_PIECE_CHARS = 32
# Characters to hold back while a piece's end is ambiguous: the last character of a whitespace run joins the next piece.
_LOOKAHEAD_CHARS = 2


class Encoder:
    """Incrementally encodes text to token IDs, emitting each token as soon as further input cannot change it.

    The encoder buffers a possible special token prefix, the end of the incomplete piece and, for a long piece, the
    bytes within the vocabulary's lookahead. With ``specials=False``, special token strings are encoded as plain text.
    """

    def __init__(self, vocabulary: Vocabulary, specials: bool = True):
        self._merger = _BpeMerger(vocabulary)
        self._basic = re.compile(vocabulary.basic_pattern)
        self._full = re.compile(vocabulary.full_pattern)
        self._beyond_basic = re.compile("[\U00010000-\U0010ffff]")
        self._specials = {
            name: _pack_token(token)
            for name, token in vocabulary.specials.items()
            if specials
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)))
        self._special_lookahead = max(map(len, longest_first), default=1) - 1
        self._unsplit = ""
        self._open = ""
        self._unmerged = b""

    @property
    def backlog(self) -> int:
        """The number of buffered input bytes not yet emitted as tokens."""
        return len((self._open + self._unsplit).encode()) + len(self._unmerged)

    def encode(self, text: str) -> bytes:
        starts = range(0, len(text), _CHUNK_SIZE)
        return b"".join(
            self.feed(text[start : start + _CHUNK_SIZE], final=start == starts[-1])
            for start in starts
        )

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume a chunk and return the tokens that are now stable. A ``final`` chunk flushes and resets the state."""
        text, pos, tokens = self._unsplit + chunk, 0, []
        stable_end = len(text) if final else len(text) - self._special_lookahead
        while (
            self._specials
            and (match := self._special.search(text, pos))
            and match.start() < stable_end
        ):
            tokens += (
                self._feed_ordinary(text[pos : match.start()], True),
                self._specials[match[0]],
            )
            pos = match.end()
        stable_end = max(stable_end, pos)
        self._unsplit = text[stable_end:]
        return b"".join([*tokens, self._feed_ordinary(text[pos:stable_end], final)])

    def _feed_ordinary(self, chunk: str, final: bool) -> bytes:
        text, head, tail = self._open + chunk, b"", b""
        pieces = (
            self._basic
            if text.isascii() or not self._beyond_basic.search(text)
            else self._full
        ).findall(text)
        self._open = pieces.pop() if pieces and not final else ""
        # An apostrophe followed by one letter may be the start of a contraction such as 'll.
        if len(self._open) == 1 and pieces[-1:] == ["'"]:
            self._open = pieces.pop() + self._open
        if self._unmerged and pieces:
            head, self._unmerged = self._merger.advance(
                self._unmerged + pieces.pop(0).encode(), closed=True
            )
        if len(self._open) > _MAX_CACHED_PIECE_CHARS:
            stable_prefix, self._open = (
                self._open[:-_LOOKAHEAD_CHARS],
                self._open[-_LOOKAHEAD_CHARS:],
            )
            tail, self._unmerged = self._merger.advance(
                self._unmerged + stable_prefix.encode(), closed=False
            )
        return head + b"".join(map(self._merger.__getitem__, pieces)) + tail


class _BpeMerger(dict):
    """Applies BPE merges and acts as a bounded cache from complete pieces to their packed tokens."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._merges = vocabulary.merges
        self._lookahead = vocabulary.lookahead
        self._packed = list(map(_pack_token, vocabulary.symbol_ids))
        self._widths = [
            len(vocabulary.spellings[token]) for token in vocabulary.symbol_ids
        ]
        # The window is long enough that its first token is always stable.
        self._window = self._lookahead + max(self._widths)

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > _MAX_CACHED_PIECE_CHARS:
            return self.advance(piece.encode(), closed=True)[0]
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        tokens = self[piece] = b"".join(
            map(self._packed.__getitem__, self._symbols(piece.encode()))
        )
        return tokens

    def advance(self, piece: bytes, closed: bool) -> tuple[bytes, bytes]:
        """Merge a piece using a sliding window. Return the stable tokens and remaining bytes (empty if ``closed``)."""
        tokens, pos, end = [], 0, 0
        while end < len(piece):
            end = min(pos + self._window, len(piece))
            stable_end = end if closed and end == len(piece) else end - self._lookahead
            for symbol in self._symbols(piece[pos:end]):
                if pos + self._widths[symbol] > stable_end:
                    break
                pos += self._widths[symbol]
                tokens.append(self._packed[symbol])
        return b"".join(tokens), piece[pos:]

    def _symbols(self, data: bytes) -> list[int]:
        symbols, get_merge = list(data), self._merges.get
        candidates = list(map(get_merge, pairwise(data), repeat(_NO_MERGE)))
        while candidates and (best := min(candidates)) != _NO_MERGE:
            index = candidates.index(best)
            symbols[index] = best
            del symbols[index + 1], candidates[index]
            if index:
                candidates[index - 1] = get_merge((symbols[index - 1], best), _NO_MERGE)
            if index < len(candidates):
                candidates[index] = get_merge((best, symbols[index + 1]), _NO_MERGE)
        return symbols


class Decoder:
    """Incrementally decodes token IDs to text, buffering at most three bytes of an incomplete UTF-8 character.

    Invalid UTF-8 is replaced with U+FFFD, and unknown IDs are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = vocabulary.spellings
        self._unfinished = b""

    def decode(self, ids: np.ndarray) -> str:
        chunks = [
            self.feed(ids[start : start + _CHUNK_SIZE].tolist())
            for start in range(0, len(ids), _CHUNK_SIZE)
        ]
        return "".join(chunks) + self.feed([], final=True)

    def feed(self, ids: list[int], final: bool = False) -> str:
        """Consume token IDs and return the characters they complete."""
        data = self._unfinished + b"".join(map(self._spellings.get, ids, repeat(b"")))
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text


def _pack_token(token: int) -> bytes:
    return token.to_bytes(PACKED_DTYPE.itemsize, "little")
