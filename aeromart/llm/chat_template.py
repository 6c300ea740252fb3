"""Chat template that formats each turn as ``### role: text</turn>`` followed by a line feed.

Control strings inside a role or text are backslash-escaped, so content cannot open or close a
turn or inject a special token, and always round-trips exactly.
"""

import re

END_OF_TURN = "</turn>\n"

_ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\e", "<|": "\\s"}
_ESCAPED_ROLE_COLON = "\\c"
_UNESCAPES = {escaped: plain for plain, escaped in _ESCAPES.items()} | {
    _ESCAPED_ROLE_COLON: ":"
}
_TURN_PATTERN = re.compile(f"### ([^:]*): (.*?){END_OF_TURN}", re.DOTALL)


def header(role: str) -> str:
    """Return the turn header for the given role."""
    return f"### {escape(role).replace(':', _ESCAPED_ROLE_COLON)}: "


def escape(text: str) -> str:
    """Escape all control strings in the text."""
    for plain, escaped in _ESCAPES.items():
        text = text.replace(plain, escaped)
    return text


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"\\.", lambda match: _UNESCAPES[match[0]], text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted_text)
    ]
