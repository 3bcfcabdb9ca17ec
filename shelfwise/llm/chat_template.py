"""Chat template markers, and escaping that prevents message text from injecting them.

Escaping inserts a backslash after the first character of a control string, even if backslashes
are already present there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

BEGIN = "<s>"
TURN_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Other roles use the generic format [ROLE]name[SAYS]text[/ROLE].
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"
PLACEHOLDERS = {"image": "[IMAGE:", "audio": "[AUDIO:", "document": "[DOCUMENT:"}

_DELIMITERS = (BEGIN, *sum(TURN_MARKERS.values(), ()), ROLE, SAYS, END_ROLE)
CONTROL_STRINGS = (*_DELIMITERS, *PLACEHOLDERS.values())

_ROLE_BY_MARKER = {opening: role for role, (opening, _) in TURN_MARKERS.items()}
_DELIMITER_PATTERN = re.compile("(" + "|".join(map(re.escape, _DELIMITERS)) + ")")
_CONTROL_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(string[0])}\\*{re.escape(string[1:])}"
        for string in CONTROL_STRINGS
    )
)


def escape(text: str) -> str:
    return _CONTROL_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _CONTROL_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn, leaving placeholders in the content."""
    chunks = _DELIMITER_PATTERN.split(formatted)
    role = ""
    for marker, content in zip(chunks[1::2], chunks[2::2]):
        if marker == ROLE:
            role = unescape(content)
        elif marker == SAYS or marker in _ROLE_BY_MARKER:
            yield _ROLE_BY_MARKER.get(marker, role), unescape(content)
