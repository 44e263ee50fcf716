"""Expressions on epoch milliseconds.

Device clocks can report any 64-bit value, so these expressions use integer arithmetic, which
avoids timestamp overflow and is independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, format_string, lit, pmod, when

from millwatch.functions.numbers import floor_div

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

Instant = Column | int
"""Epoch milliseconds, given as an integer or as a column such as a scalar subquery."""

_EPOCH = date(1970, 1, 1)


def to_instant(value: Instant) -> Column:
    """Convert ``value`` to a BIGINT column."""
    return lit(value).cast("long")


def floor_to(ts: Column, interval: int) -> Column:
    """Round ``ts`` down to a multiple of ``interval``."""
    return ts - pmod(ts, lit(interval))


def is_older_than(ts: Column, age: Column | int, now: Instant) -> Column:
    """Check whether ``ts`` is strictly more than ``age`` before ``now``."""
    return ts < to_instant(now) - age


def has_lasted(start: np.ndarray, end: np.ndarray, duration_ms: int) -> np.ndarray:
    """Check element-wise whether at least ``duration_ms`` elapsed. Requires ``end >= start``."""
    return (end - start).view(np.uint64) >= duration_ms


def utc_date(ts: Column) -> Column:
    """Return the UTC date of ``ts``, or null outside the years 1 to 9999."""
    epoch_day = floor_div(ts, DAY)
    in_range = epoch_day.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return when(in_range, date_from_unix_date(epoch_day.cast("int")))


def time_of_day(ts: Column) -> Column:
    """Format ``ts`` as HH:mm:ss in UTC."""
    millis = pmod(ts, lit(DAY))
    return format_string(
        "%02d:%02d:%02d",
        floor_div(millis, HOUR),
        floor_div(millis % HOUR, MINUTE),
        floor_div(millis % MINUTE, SECOND),
    )
