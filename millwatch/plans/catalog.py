"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from millwatch.plans import (
    analysis,
    detection,
    fleet,
    history,
    ingestion,
    learning,
    replays,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (ingestion, detection, fleet, history, analysis, learning, replays)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
