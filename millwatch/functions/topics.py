"""MQTT topics and topic filters.

Both consist of levels separated by ``/``, and empty levels are significant. In a filter, ``+``
matches one level and a trailing ``#`` matches zero or more. A filter that starts with a wildcard
does not match reserved broker topics, which start with ``$``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import split

# Wildcards must occupy a whole level. "+" is allowed at any level and "#" only at the last.
_VALID_FILTER_PATTERN = r"(?:(?:\+|[^/+#]*)/)*+(?:\+|#|[^/+#]*)"


def levels(topic: Column) -> Column:
    """Split a topic or filter into an array of levels."""
    return split(topic, "/")


def is_valid_filter(topic_filter: Column) -> Column:
    """Check that a filter is non-empty and its wildcards occupy whole levels."""
    return (topic_filter != "") & topic_filter.rlike(rf"\A{_VALID_FILTER_PATTERN}\z")


def check_filter(topic_filter: str) -> None:
    """Raise ValueError unless ``topic_filter`` is valid."""
    if not topic_filter or not re.fullmatch(_VALID_FILTER_PATTERN, topic_filter):
        raise ValueError(f"invalid topic filter: {topic_filter!r}")


def matches(topic: Column, topic_filter: str) -> Column:
    """Check whether ``topic`` matches a constant topic filter."""
    check_filter(topic_filter)
    pattern = re.escape(topic_filter).replace(r"\+", "[^/]*+")
    pattern = pattern.replace(r"/\#", "(?:/.*)?").replace(r"\#", ".*")
    not_reserved = r"(?!\$)" if topic_filter[0] in "+#" else ""
    return topic.rlike(rf"(?s)\A{not_reserved}{pattern}\z")
