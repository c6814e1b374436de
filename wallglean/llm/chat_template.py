r"""Chat template rendering and parsing, with round-trip validation of each rendered turn.

    conversation := turn*
    turn         := "### " role ": " text "</turn>" newline

Roles and texts must not contain an unescaped "### " or "</turn>", and roles must not contain an unescaped ": ". A
marker is escaped with a backslash before its last character, as in "</turn\>", and two backslashes represent one. Any
other backslash is literal, so most code and formulas are rendered unchanged.
"""

from __future__ import annotations

import re
from typing import NamedTuple

OPEN, SEPARATOR, CLOSE = "### ", ": ", "</turn>"

_ESCAPED = re.compile(r"\\([\\ >])")
_ROLE_TOKEN = re.compile("|".join([_ESCAPED.pattern, OPEN, CLOSE, SEPARATOR]))
_TEXT_TOKEN = re.compile("|".join([_ESCAPED.pattern, OPEN, CLOSE]))


class Turn(NamedTuple):
    """A parsed turn. `[start, end)` is the code point range of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


class TemplateError(ValueError):
    """Raised when a text does not conform to the chat template."""


def unescape(escaped: str) -> str:
    """Resolve the escape sequences in a rendered role or text."""
    return _ESCAPED.sub(r"\1", escaped)


def parse(rendered: str) -> list[Turn]:
    """Parse all turns in a single left-to-right pass."""
    turns, position = [], 0
    while position < len(rendered):
        role_start = _consume_marker(rendered, position, OPEN)
        role_end = _find_next_marker(rendered, role_start, _ROLE_TOKEN)
        start = _consume_marker(rendered, role_end, SEPARATOR)
        end = _find_next_marker(rendered, start, _TEXT_TOKEN)
        position = _consume_marker(rendered, end, f"{CLOSE}\n")
        turns.append(
            Turn(
                unescape(rendered[role_start:role_end]),
                unescape(rendered[start:end]),
                start,
                end,
            )
        )
    return turns


def _consume_marker(rendered: str, position: int, marker: str) -> int:
    if not rendered.startswith(marker, position):
        raise TemplateError(f"expected {marker!r} at position {position}")
    return position + len(marker)


def _find_next_marker(rendered: str, position: int, pattern: re.Pattern) -> int:
    return next(
        (
            match.start()
            for match in pattern.finditer(rendered, position)
            if not match[1]
        ),
        len(rendered),
    )


def render(role: str, text: str) -> tuple[str, bool]:
    """Return the rendered turn and whether it needed escaping.

    Tries increasing escape levels until the turn round-trips through the parser: no escaping, markers only, then both
    markers and backslashes.
    """
    for level in range(3):
        escaped_role = _escape(role, level, OPEN, CLOSE, SEPARATOR)
        rendered = f"{OPEN}{escaped_role}{SEPARATOR}{_escape(text, level, OPEN, CLOSE)}{CLOSE}\n"
        if _round_trips(rendered, role, text):
            return rendered, level > 0
    raise TemplateError(f"a turn of {role!r} cannot be read back")


def _escape(content: str, level: int, *markers: str) -> str:
    if level >= 2:
        content = content.replace("\\", "\\\\")
    if level >= 1:
        for marker in markers:
            content = content.replace(marker, f"{marker[:-1]}\\{marker[-1]}")
    return content


def _round_trips(rendered: str, role: str, text: str) -> bool:
    try:
        return [(turn.role, turn.text) for turn in parse(rendered)] == [(role, text)]
    except TemplateError:
        return False
