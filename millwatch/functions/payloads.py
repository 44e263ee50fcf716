"""Strict parsing and lenient type coercion for JSON payloads.

Devices send fields of any JSON type, so `from_json` has to read them all as strings. On its own it
then cannot distinguish ``true`` from ``"true"`` or ``{}`` from ``"{}"``, and it ignores trailing
content after the first value. (Variants preserve types, but reject duplicate keys and lose the sign
of -0.0.) Two small rewrites work around this without leaving the JVM:

* every string in the payload, field names included, is marked with a leading space;
* a sentinel is appended to the payload. It is unmarked, so the payload cannot forge it, and the
  parser only reaches it after accepting the entire payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    substr,
    trim,
    when,
)

from millwatch.functions.text import is_blank

_STRING_MARKER = " "
_JSON_WHITESPACE = " \t\n\r"
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_NUMBER = (
    r"\A\s*+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity)\s*+\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def decode_and_mark_strings(payload: Column) -> Column:
    """Decode the payload as UTF-8, replacing invalid bytes, and mark each JSON string."""
    text = make_valid_utf8(payload.cast("string"))
    has_escapes = payload.cast("string").contains("\\")
    opening_quotes_marked = regexp_replace(
        text, _STRING_LITERAL, f'"{_STRING_MARKER}$1'
    )
    # Without escapes, every quote can be marked: after a closing quote the marker is whitespace.
    all_quotes_marked = replace(text, lit('"'), lit(f'"{_STRING_MARKER}'))
    marked = when(has_escapes, opening_quotes_marked).otherwise(all_quotes_marked)
    return trim(marked, lit(_JSON_WHITESPACE))


def parse_object(text: Column, names: Sequence[str]) -> Column:
    """Parse the fields in ``names`` from the output of `decode_and_mark_strings`.

    Pass the resulting struct to `is_well_formed` and `field`.
    """
    unclosed = when(
        text.startswith("{") & text.endswith("}"), left(text, length(text) - 1)
    )
    schema = (
        "".join(f"`{_STRING_MARKER}{name}` STRING, " for name in names)
        + "end BOOLEAN, corrupt STRING"
    )
    return from_json(
        concat(unclosed, lit(',"end":true}')), schema, _STRICT_JSON_OPTIONS
    )


def is_well_formed(text: Column, parsed: Column) -> Column:
    """Check whether the payload is blank or exactly one strictly valid JSON value.

    ``text`` comes from `decode_and_mark_strings` and ``parsed`` from `parse_object`.
    """
    is_valid_object = parsed["corrupt"].isNull() & parsed["end"].isNotNull()
    # Reparse the few remaining payloads as the first element of a two-element array.
    wrapped = concat(lit('{"items":['), text, lit(',"end"]}'))
    reparsed = from_json(
        wrapped, "items ARRAY<STRING>, corrupt STRING", _STRICT_JSON_OPTIONS
    )
    is_single_value = reparsed["corrupt"].isNull() & get(
        reparsed["items"], 1
    ).eqNullSafe("end")
    return when(is_valid_object, True).otherwise(is_blank(text) | is_single_value)


def field(parsed: Column, name: str) -> Column:
    """Return a top-level field for the ``as_`` functions, or null if it is missing or null.

    For duplicate keys, the last occurrence is used.
    """
    return parsed[f"{_STRING_MARKER}{name}"]


def as_text(value: Column) -> Column:
    """Coerce a field to a string, removing the marker. Objects and arrays become empty strings."""
    is_container = value.startswith("{") | value.startswith("[")
    return (
        when(value.startswith(_STRING_MARKER), substr(value, lit(2))).when(
            is_container, ""
        )
        # The parser returns a quoted "Infinity" for numbers that overflow a double.
        .otherwise(replace(value, lit('"')))
    )


def as_numeral(value: Column) -> Column:
    """Coerce a field to a numeric string, with "1" for true and "0" for other non-numeric input."""
    text = as_text(value)
    starts_with_digit = value.between("0", ":")
    return (
        when(starts_with_digit, value)
        .when(value == "true", "1")
        .when(text.rlike(_NUMBER), text)
        .otherwise("0")
    )


def integer_part(value: Column) -> Column:
    """Truncate a numeric string to a long, returning null on overflow or non-numeric input."""
    magnitude = F.abs(value.try_cast("double"))
    truncated = when(magnitude < 1, 0).when(
        magnitude < 1e19, value.try_cast("decimal(38, 18)").try_cast("long")
    )
    # A failed cast throws internally, which is slow, so only cast digit-only strings directly.
    return when(value.rlike(r"\A\d{1,18}\z"), value.try_cast("long")).otherwise(
        truncated
    )
