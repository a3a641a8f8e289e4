"""Python JSON parsing with no depth or precision limits, and canonical serialization for storing free-form values."""

import json
import re
import sys
from dataclasses import dataclass
from decimal import Decimal
from json.encoder import encode_basestring
from json.scanner import py_make_scanner

_NUMBER = re.compile(r"(-?)(\d+)(?:\.(\d+))?(?:[eE]([-+]?\d+))?")
# A short literal can expand to more zeros than fit in a row, so exponent notation is kept above this limit.
_MAX_PADDING_ZEROS = 100_000


@dataclass(frozen=True)
class Number:
    """The original literal of a JSON number that is not a 64-bit integer."""

    text: str


def parse_json_strict(text: str) -> object:
    """Parse exactly one JSON value or raise ``ValueError``. Duplicate keys keep their last value."""
    # ``parse_constant=int`` rejects NaN and Infinity, which are not valid JSON.
    decoder = json.JSONDecoder(
        parse_int=_integer, parse_float=Number, parse_constant=int
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        # The pure-Python scanner does not use the C stack, so the recursion limit can scale with the input length.
        decoder.scan_once, original_limit = (
            py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
    sys.setrecursionlimit(min(original_limit + 2 * len(text), 2**31 - 1))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def require_type(value: object, expected_type: type, default: object = None) -> object:
    """Return ``value`` if its type is exactly ``expected_type``, or ``default`` if null; else raise ``ValueError``."""
    if value is None:
        return default
    if type(value) is not expected_type:
        raise ValueError(f"expected {expected_type.__name__}")
    # Lone surrogates are valid in JSON but not in UTF-8, so keep them escaped.
    return (
        value.encode(errors="backslashreplace").decode()
        if expected_type is str and not value.isascii()
        else value
    )


def as_text(value: object) -> str | None:
    """Pass strings and nulls through, and serialize any other value as JSON."""
    if isinstance(value, Number):
        return value.text
    return require_type(
        value if value is None or isinstance(value, str) else canonical_json(value), str
    )


def canonical_json(value: object) -> str:
    """Serialize so that equal JSON values give identical text: no whitespace, sorted keys, and ``1.0`` as ``1``."""
    parts, stack = [], [(iter([("", value)]), "")]
    while stack:
        members, closing_bracket = stack[-1]
        prefix, member = next(members, (None, None))
        if prefix is None:
            parts.append(closing_bracket)
            stack.pop()
        elif isinstance(member, dict):
            keys = enumerate(sorted(member))
            entries = [
                ("," * bool(i) + encode_basestring(key) + ":", member[key])
                for i, key in keys
            ]
            parts.append(prefix + "{")
            stack.append((iter(entries), "}"))
        elif isinstance(member, list | tuple):
            parts.append(prefix + "[")
            stack.append(
                (iter([("," * bool(i), item) for i, item in enumerate(member)]), "]")
            )
        else:
            parts.append(prefix + _serialize_scalar(member))
    return "".join(parts)


def _integer(text: str) -> int | Number:
    return (
        int(text) if len(text) <= 20 and -(2**63) <= int(text) < 2**63 else Number(text)
    )


def _serialize_scalar(value: object) -> str:
    if value is None or isinstance(value, bool | str):
        return json.dumps(value, ensure_ascii=False)
    sign, integer_part, fraction, exponent = _NUMBER.fullmatch(
        value.text if isinstance(value, Number) else str(value)
    ).groups("")
    digits = (integer_part + fraction).strip("0")
    if not digits:
        return "0"
    # The magnitude is ``digits * 10**scale``. Convert via ``Decimal`` to bypass the digit limit of ``int``.
    scale = (
        int(Decimal(exponent or 0))
        + len(integer_part)
        - len((integer_part + fraction).rstrip("0"))
    )
    if max(scale, -scale - len(digits)) > _MAX_PADDING_ZEROS:
        return f"{sign}{digits}e{Decimal(scale):f}"
    if scale >= 0:
        return sign + digits + "0" * scale
    padded = digits.rjust(1 - scale, "0")
    return f"{sign}{padded[:scale]}.{padded[scale:]}"
