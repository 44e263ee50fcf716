"""Window functions over a whole group that can be computed slice by slice.

Pass them to `millwatch.primitives.slices.Slices.scan`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps. An unsliced group needs only the first.

    Attributes:
        within: computes the local result over the ordered rows of one slice.
        summary: aggregates a slice to a single value, given the rows' sort key.
        across: computes the value a slice inherits from the group's ordered slice summaries.
        combine: merges the inherited value with the local result.
        backwards: whether rows and slices are processed in reverse order.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def row_number() -> Scan:
    """Compute the 1-based row number within the group, as a BIGINT."""
    return running_sum(lit(1))


def running_sum(value: Column) -> Scan:
    """Compute the cumulative sum of a non-null ``value``, including the current row."""
    return _running_scan(
        F.sum, value, lambda inherited, local: zeroifnull(inherited) + local
    )


def running_max(value: Column) -> Scan:
    """Compute the maximum non-null ``value`` up to and including the current row."""
    return _running_scan(F.max, value, greatest)


def remaining_min(value: Column) -> Scan:
    """Compute the minimum non-null ``value`` from the current row to the end of the group."""
    return replace(_running_scan(F.min, value, least), backwards=True)


def running_last(value: Column) -> Scan:
    """Forward-fill with the last non-null ``value`` up to and including the current row."""
    return Scan(
        within=lambda window: last(value, True).over(
            window.rowsBetween(*_RUNNING_FRAME)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=_coalesce_local,
    )


def lag(value: Column) -> Scan:
    """Get a non-null ``value`` from the previous row, or null on the group's first row."""
    return Scan(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda summary, window: F.lag(summary).over(window),
        combine=_coalesce_local,
    )


def lead(value: Column) -> Scan:
    """Get a non-null ``value`` from the next row, or null on the group's last row."""
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
        combine=_coalesce_local,
    )


def group_size() -> Scan:
    """Count the rows in the group."""
    return group_sum(lit(1))


def group_sum(value: Column) -> Scan:
    """Compute the sum of ``value`` over the whole group."""
    return _group_scan(F.sum, value)


def group_max(value: Column) -> Scan:
    """Compute the maximum non-null ``value`` over the whole group."""
    return _group_scan(F.max, value)


def _running_scan(aggregate: Callable, value: Column, combine: Callable) -> Scan:
    return Scan(
        within=lambda window: aggregate(value).over(
            window.rowsBetween(*_RUNNING_FRAME)
        ),
        summary=lambda sort_key: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine,
    )


def _group_scan(aggregate: Callable, value: Column) -> Scan:
    return Scan(
        within=lambda window: aggregate(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda sort_key: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=coalesce,
    )


def _coalesce_local(inherited: Column, local: Column) -> Column:
    return coalesce(local, inherited)
