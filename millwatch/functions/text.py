"""Text expressions."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, translate, when

# Matches ASCII whitespace and separator control characters, plus Unicode space, line and paragraph
# separators. No-break spaces are excluded.
WHITESPACE = r"[\t-\r\x1c-\x20\u1680\u2000-\u2006\u2008-\u200a\u2028\u2029\u205f\u3000]"


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or all whitespace. Never returns null."""
    # Fast path: nearly all names start with a printable ASCII character and can skip the regex.
    return text.isNull() | (
        ~text.between("!", "~") & text.rlike(rf"\A{WHITESPACE}*+\z")
    )


def is_blank_argument(text: str | None) -> bool:
    """Check whether a job argument is blank, using the same rules as `is_blank`."""
    return text is None or re.fullmatch(f"{WHITESPACE}*", text) is not None


def or_default(text: Column, default: str) -> Column:
    """Replace blank ``text`` with ``default``."""
    return when(is_blank(text), default).otherwise(text)


def ascii_upper(text: Column) -> Column:
    """Uppercase a-z only, so non-ASCII letters cannot be case-mapped into a protocol keyword."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def format_decimal(number: Column) -> Column:
    """Format with up to two decimals, no exponent, grouping or trailing zeros: 0, 30000, 101.5."""
    return call_function("format_number", number, lit("0.##"))
