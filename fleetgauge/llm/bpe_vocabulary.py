"""Load a byte-level BPE vocabulary from a tokenizers library file and compute the lookahead its merges require."""

import hashlib
import json
import os
import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from pathlib import Path

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Byte-level pre-tokenizer regex that splits text into pieces; L, N and S stand for letters, numbers and whitespace.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. A *symbol* is a byte value or 256 plus a merge rank, so lower symbols merge first."""

    version: str
    merges: dict[tuple[int, int], int]
    symbol_ids: list[int]
    spellings: dict[int, bytes]
    specials: dict[str, int]
    lookahead: int
    # The pre-tokenizer pattern for the Basic Multilingual Plane only (much faster) and for all of Unicode.
    basic_pattern: str
    full_pattern: str

    def with_specials(self, *names: str) -> "Vocabulary":
        """Return a copy with any missing special tokens added under the next available IDs."""
        missing = [name for name in names if name not in self.specials]
        added = {
            name: token_id
            for token_id, name in enumerate(missing, max(self.spellings) + 1)
        }
        token_bytes = self.spellings | {
            token_id: name.encode() for name, token_id in added.items()
        }
        return replace(self, specials=self.specials | added, spellings=token_bytes)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, by default ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.

    The tables are serialized with the job, so executors do not need the file. Raises ``ValueError`` if the tokenizer
    is not plain byte-level BPE, or if a merge does not create a new token from previously defined ones.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    content = file.read_bytes()
    tokenizer = json.loads(content)
    if not _is_plain_byte_level_bpe(tokenizer):
        raise ValueError(f"{file.name} is not a plain byte-level BPE tokenizer")
    token_to_id = tokenizer["model"]["vocab"]
    merge_rules = [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in tokenizer["model"]["merges"]
    ]
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(code): byte for code, byte in enumerate(non_printable, 256)}

    symbols, merges = dict(char_to_byte), {}
    for left, right in merge_rules:
        if left not in symbols or right not in symbols or left + right in symbols:
            raise ValueError(f"the merge of {left!r} and {right!r} is out of order")
        merges[symbols[left], symbols[right]] = symbols[left + right] = len(symbols)

    specials = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    token_bytes = {
        token_id: (
            bytes(map(char_to_byte.get, name))
            if char_to_byte.keys() >= set(name)
            else name.encode()
        )
        for name, token_id in (token_to_id | specials).items()
    }
    return Vocabulary(
        version=f"{file.stem}-{hashlib.sha256(content).hexdigest()[:8]}",
        merges=merges,
        symbol_ids=[token_to_id[name] for name in sorted(symbols, key=symbols.get)],
        spellings=token_bytes,
        specials=specials,
        lookahead=compute_lookahead_bytes(merge_rules),
        basic_pattern=_build_pretokenizer_pattern(0xFFFF),
        full_pattern=_build_pretokenizer_pattern(sys.maxunicode),
    )


def compute_lookahead_bytes(merge_rules: Sequence[Sequence[str]]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    Apply the rules in order to a text and to an extension of it. Both have the same tokens to the left of some
    boundary, initially the end of the text. A rule ``u v`` can shift the boundary left, by the length of ``u``, only
    if ``v`` is just right of it in one of the two; afterwards ``u`` or ``uv`` is in that position. ``max_shift`` is
    the furthest the boundary can have moved when a given token is in that position, so its maximum is the longest
    chain of such rules (cf. Berglund and van der Merwe, 2023).
    """
    max_shift: dict[str, int] = {}
    for left, right in merge_rules:
        max_shift[left] = max_shift[left + right] = max(
            max_shift.get(left, 0), max_shift.get(right, 0) + len(left)
        )
    return max(max_shift.values(), default=0)


def _is_plain_byte_level_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    options += [
        token[option]
        for token in tokenizer["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(options)
    )


@cache
def _build_pretokenizer_pattern(last_code: int) -> str:
    """Expand the character classes using the tokenizers library, since Python's Unicode version may differ."""
    alphabet = "".join(
        "?" if 0xD800 <= code < 0xE000 else chr(code) for code in range(last_code + 1)
    )
    char_ranges = {}
    for name, char_class in _CHAR_CLASSES.items():
        runs = Split(Regex(f"[^{char_class}]+"), "removed").pre_tokenize_str(alphabet)
        char_ranges[name] = "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)
    return _PRETOKENIZER_TEMPLATE.format(**char_ranges)
