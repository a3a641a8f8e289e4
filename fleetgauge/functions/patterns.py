"""Include/exclude filters for names and tags, using globs or regular expressions."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import to_column

# A glob token is a character class, an escaped character or a single character.
_GLOB_TOKEN = re.compile(
    r"\[(?P<negated>!?+)(?P<members>(?:\\.|[^\]\\])+)\]|\\(?P<escaped>.)|.", re.DOTALL
)


def _escape_regex_char(character: str) -> str:
    return character if character.isalnum() else f"\\x{{{ord(character):x}}}"


def glob_to_regex(glob: str, within: str = ".") -> str:
    """Convert a glob to a regex. Supports ``*``, ``?``, ``[a-c]``, ``[!a-c]``, ``{a,b}`` and backslash escapes.

    All other characters are literal. ``within`` is the character class that ``*`` and ``?`` match.
    """
    regex_parts = []
    brace_depth = 0
    wildcards = {"*": f"{within}*", "?": within, "{": "(?:", "}": ")"}
    for token in _GLOB_TOKEN.finditer(glob):
        text = token[0]
        brace_depth += (text == "{") - (text == "}")
        if text in ("[", "\\") or brace_depth < 0:
            raise ValueError(f"unexpected {text!r} at {token.start()} in glob {glob!r}")
        if token["members"]:
            members = re.findall(r"\\.|.", token["members"], re.DOTALL)
            char_class = "".join(
                "-" if member == "-" else _escape_regex_char(member[-1])
                for member in members
            )
            regex_parts.append(
                f"[^{char_class}]" if token["negated"] else f"[{char_class}]"
            )
        elif text == "," and brace_depth:
            regex_parts.append("|")
        else:
            regex_parts.append(wildcards.get(text) or _escape_regex_char(text[-1]))
    if brace_depth:
        raise ValueError(f"unclosed brace in glob {glob!r}")
    return "(?s)" + "".join(regex_parts)


def matches(text: Column | str, pattern: str, syntax: str = "glob") -> Column:
    """Check whether the entire string matches the pattern; false for null. Fails fast on a malformed pattern."""
    if syntax not in ("glob", "regex"):
        raise ValueError(f"syntax must be 'glob' or 'regex', not {syntax!r}")
    regex = glob_to_regex(pattern) if syntax == "glob" else pattern
    try:
        getattr(SparkSession.active()._jvm, "java.util.regex.Pattern").compile(regex)
    except IllegalArgumentException as error:
        raise ValueError(f"malformed pattern {pattern!r}") from error
    text = to_column(text)
    return text.isNotNull() & text.rlike(rf"\A(?:{regex})\z")


def _passes(included: Column | None, excluded: Column | None) -> Column:
    """Combine matches; include takes precedence. A value matching neither is rejected only by include-only filters."""
    if excluded is None:
        return F.lit(True) if included is None else included
    return ~excluded if included is None else included | ~excluded


@dataclass(frozen=True)
class NameFilter:
    """Filter names by an optional include pattern and an optional exclude pattern."""

    include: str | None = None
    exclude: str | None = None
    syntax: str = "glob"

    def accepts(self, name: Column | str) -> Column:
        def match_name(pattern: str | None) -> Column | None:
            return matches(name, pattern, self.syntax) if pattern else None

        return _passes(match_name(self.include), match_name(self.exclude))


@dataclass(frozen=True)
class TagFilter:
    """Filter tag values by include and exclude patterns, keyed by tag name. A rule applies if any tag matches."""

    include: Mapping[str, str] = field(default_factory=dict)
    exclude: Mapping[str, str] = field(default_factory=dict)
    syntax: str = "glob"

    def accepts(self, tags: Column | str) -> Column:
        def match_tag(tag: Column, patterns: Mapping[str, str]) -> Column:
            conditions = [
                (tag["name"] == name) & matches(tag["value"], pattern, self.syntax)
                for name, pattern in patterns.items()
            ]
            return reduce(or_, conditions)

        def match_any_tag(patterns: Mapping[str, str]) -> Column | None:
            return (
                F.exists(tags, lambda tag: match_tag(tag, patterns))
                if patterns
                else None
            )

        return _passes(match_any_tag(self.include), match_any_tag(self.exclude))
