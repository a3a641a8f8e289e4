"""Chat template: each turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.

Every special token starts with ``<|``. Escaping inserts an extra backslash between those two characters, so a role
or text cannot inject a turn. Unescaping removes that backslash.
"""

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ESCAPED_TEXT_PATTERN = r"[^<]*(?:<(?!\|)[^<]*)*"
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n({_ESCAPED_TEXT_PATTERN}){re.escape(TURN_END)}\n"
)


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_role_line(role: str) -> str:
    """Percent-encode the role and append a newline. Standard roles are unchanged, and any role stays on one line."""
    return quote(role) + "\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
