"""The chat template: each turn is formatted as `<s>`, the role, a newline, the text and `</s>`.

Both delimiters are control tokens. In roles and texts, the first character of any control string is escaped as a
numeric character reference, which prevents turn injection and lets any text round-trip.
"""

from __future__ import annotations

import re

from outskirts.llm.piece_model import SPACE_MARK

TURN_START, TURN_END = "<s>", "</s>"

# The role whose messages contribute to the training loss.
TRAINED_ROLE = "assistant"

# Strings to escape: this template's delimiters, those of other common templates, the marker that the tokenizer
# decodes as a space, and the character reference prefix itself.
CONTROL_STRINGS = (
    TURN_START,
    TURN_END,
    "<unk>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    SPACE_MARK,
    "&#",
)

_CONTROL = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_REFERENCE = re.compile(r"&#([0-9]+);")


def escape(text: str) -> str:
    """Escape all control strings in `text`."""
    return _CONTROL.sub(lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", text)


def unescape(escaped: str) -> str:
    """Restore the original text from the output of `escape`."""
    return _REFERENCE.sub(lambda match: chr(int(match[1])), escaped)


def role_header(role: str) -> str:
    """Return the escaped role line that goes between a turn's start token and its text."""
    return escape(role).replace("\n", "&#10;") + "\n"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    turns = (
        turn.removeprefix(TURN_START).partition("\n")
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, _, text in turns]
