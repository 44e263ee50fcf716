"""Factory for the two alert stores, which share the same write and query interface."""

from __future__ import annotations

from pyspark.sql import SparkSession

from millwatch.sources.committed import COMMIT_COLUMN
from millwatch.sources.folders import Folder
from millwatch.sources.history import AlertHistory, StreamedHistory
from millwatch.sources.live_store import DEFAULT_CAPACITY, LiveAlerts

BOUNDED, HISTORY = KINDS = ("bounded", "history")

AlertStore = LiveAlerts | AlertHistory


def open_store(
    spark: SparkSession,
    path: str,
    kind: str | None = None,
    writer: str = "batch",
    capacity: int = DEFAULT_CAPACITY,
    merge_after: int | None = None,
) -> AlertStore:
    """Open the store at ``path``. If ``kind`` is given, the store must be empty or of that kind.

    'bounded' retains the latest ``capacity`` alerts, and 'history' retains all. With
    ``merge_after``, a history store is compacted each time this writer has made that many appends.
    """
    if kind not in (*KINDS, None):
        raise ValueError(f"an alert store is {BOUNDED!r} or {HISTORY!r}, not {kind!r}")
    folder = Folder(spark, path)
    for detected_kind, pattern in [
        (HISTORY, "writer=*"),
        (BOUNDED, f"{COMMIT_COLUMN}=*"),
    ]:
        if folder.has_any(pattern):
            if kind not in (detected_kind, None):
                raise ValueError(
                    f"{path} holds a {detected_kind} store, not a {kind} one"
                )
            kind = detected_kind
    if kind == BOUNDED:
        return LiveAlerts(spark, path, capacity, writer)
    if merge_after is None:
        return AlertHistory(spark, path, writer)
    return StreamedHistory(spark, path, writer, merge_after=merge_after)
