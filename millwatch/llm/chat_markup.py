"""The built-in chat template: ``<|im_start|>role``, a newline, the text and ``<|im_end|>``.

Text is escaped to prevent marker injection. Wherever ``<`` and ``|`` are separated by zero or more
backslashes, an extra backslash is inserted, which `unescape` removes. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>"

_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)
_UNESCAPED = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")


def render(turns: Sequence[tuple[str, str]]) -> str:
    """Render ``(role, text)`` turns as chat markup."""
    return "".join(
        [f"{START}{quote(role)}\n{escape(text)}{END}\n" for role, text in turns]
    )


def parse(markup: str) -> list[tuple[str, str]]:
    """Parse the output of `render` back into ``(role, text)`` turns."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(markup)]


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no ``<|``."""
    return _UNESCAPED.sub(r"<\\", text) if "<" in text else text


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return _ESCAPED.sub("<", text)
