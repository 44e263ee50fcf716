"""Queries that return the alert history in descending timestamp order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    bitwise_not,
    col,
    concat,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    row_number,
    sequence,
)

from millwatch.functions.text import ascii_upper, is_blank_argument, or_default
from millwatch.primitives import scans
from millwatch.primitives.joins import prefilter
from millwatch.primitives.slices import in_slices
from millwatch.schemas import ALERT_COLUMNS
from millwatch.workspace import materialize

# Default and maximum number of alerts returned per request.
DEFAULT_LIMIT, MAX_LIMIT = 50, 500

# Leading sort keys for alerts with the same timestamp; the remaining columns follow.
FEED_TIEBREAKERS = ("device_id", "metric", "pattern", "trigger_value")

_DOUBLE_COLUMNS = ("trigger_value", "threshold", "window_mean")
_SCOPE_COLUMNS = ("device_scope", "severity_scope")
_WILDCARD = ""


def get_feed_sort_order(ties: Sequence[str] = FEED_TIEBREAKERS) -> list[Column]:
    """Return the feed sort order. It uses all columns, since a sweep's alerts share one ts."""
    return [desc("ts"), *map(asc, _tie_breaker_columns(ties))]


def clamp_page_size(limit: int | None) -> int:
    """Clamp ``limit`` to between 1 and 500, defaulting to 50."""
    return DEFAULT_LIMIT if limit is None else min(max(limit, 1), MAX_LIMIT)


def matching(
    alerts: DataFrame, device_id: str | None = None, severity: str | None = None
) -> DataFrame:
    """Filter alerts by device and case-insensitive severity. Blank filters are ignored."""
    if not is_blank_argument(device_id):
        alerts = alerts.filter(col("device_id") == device_id)
    if not is_blank_argument(severity):
        alerts = alerts.filter(
            ascii_upper(col("severity")) == ascii_upper(lit(severity))
        )
    return alerts


def newest(
    alerts: DataFrame,
    count: int,
    per: Sequence[str] = (),
    ties: Sequence[str] = FEED_TIEBREAKERS,
) -> DataFrame:
    """Return the latest ``count`` alerts, overall or ``per`` key, with a leading ``position``.

    Each task keeps only its local top ``count`` rows before the shuffle.
    """
    if not per:
        alerts = alerts.orderBy(*get_feed_sort_order(ties)).limit(count)
    position = row_number().over(
        Window.partitionBy(*per).orderBy(*get_feed_sort_order(ties))
    )
    ranked = alerts.select(position.alias("position"), *ALERT_COLUMNS)
    return ranked.filter(col("position") <= count)


def get_recent_alerts(
    alerts: DataFrame,
    device_id: str | None = None,
    severity: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return a page of the latest `matching` alerts, up to ``limit`` (1 to 500, default 50)."""
    return newest(matching(alerts, device_id, severity), clamp_page_size(limit))


def get_latest_pages(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the current `get_recent_alerts` page for each request, ignoring ``request_ts``.

    Alerts are scanned once and filtered to the requested feeds. Each task keeps the latest 500
    per feed before the shuffle. The join key includes the position, which spreads a hot feed
    across many tasks.
    """
    scoped_requests = _normalize_requests(requests)
    scoped_alerts = prefilter(_explode_scopes(alerts), scoped_requests, _SCOPE_COLUMNS)
    position = row_number().over(
        Window.partitionBy(*_SCOPE_COLUMNS).orderBy(*get_feed_sort_order())
    )
    feeds = scoped_alerts.withColumn("position", position).filter(
        col("position") <= MAX_LIMIT
    )
    page_positions = scoped_requests.select(
        "request_id", *_SCOPE_COLUMNS, _explode_page_positions()
    )
    return _join_page_alerts(page_positions, feeds, "position")


def get_pages_as_of_request(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the `get_recent_alerts` page for each request as of its ``request_ts``.

    Each alert fans out to four feeds (with and without each filter), and only requested feeds are
    kept. Requests are unioned and sorted with their feed, where a running count of alerts gives
    each page's offset. Each request then joins on just the ranks in its page, so it is never
    compared with alerts that it does not return.
    """
    scoped_requests = _normalize_requests(requests).select(
        "request_id",
        expr("request_ts AS ts"),
        *_SCOPE_COLUMNS,
        "limit",
        lit(False).alias("is_alert"),
    )
    scoped_alerts = prefilter(
        _fan_out_to_feeds(alerts), scoped_requests, _SCOPE_COLUMNS
    )
    timeline = scoped_alerts.unionByName(scoped_requests, allowMissingColumns=True)
    timeline = timeline.withColumn("age", bitwise_not("ts"))
    rank = col("rank")
    sort_keys = [
        "age",
        "is_alert",
        "request_id",
        *_tie_breaker_columns(FEED_TIEBREAKERS),
        "signs",
        "copy",
    ]
    ranked = (
        in_slices(timeline, _SCOPE_COLUMNS, sort_keys)
        .scan(rank=scans.running_sum(col("is_alert").cast("int")))
        .scan(wanted_through=scans.running_max(rank + col("limit")))
    )
    pruned = materialize(ranked.rows.filter(rank <= col("wanted_through")))
    page_positions = (
        pruned.filter(~col("is_alert"))
        .withColumn("position", _explode_page_positions())
        .select(
            "request_id",
            "position",
            *_SCOPE_COLUMNS,
            (rank + col("position")).alias("rank"),
        )
    )
    feeds = pruned.filter("is_alert").select(*_SCOPE_COLUMNS, "rank", *ALERT_COLUMNS)
    return _join_page_alerts(page_positions, feeds, "rank")


def _join_page_alerts(
    page_positions: DataFrame, feeds: DataFrame, rank_column: str
) -> DataFrame:
    """Join each page position to its alert on the feed scope and ``rank_column``."""
    # Spark estimates the size of exploded rows from their source table, so it would broadcast the
    # pages of a small requests table even though they have up to 500 times as many rows.
    joined = page_positions.hint("merge").join(feeds, [*_SCOPE_COLUMNS, rank_column])
    return joined.select("request_id", "position", *ALERT_COLUMNS)


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Add the feed scope columns and a ``limit`` clamped as in `clamp_page_size`."""
    return requests.withColumns(
        {
            "device_scope": or_default(col("device_id"), _WILDCARD),
            "severity_scope": ascii_upper(or_default(col("severity"), _WILDCARD)),
            "limit": expr(
                f"least(greatest(nvl(max_rows, {DEFAULT_LIMIT}), 1), {MAX_LIMIT})"
            ),
        }
    )


def _explode_page_positions() -> Column:
    return explode(sequence(lit(1), "limit")).alias("position")


def _explode_scopes(alerts: DataFrame) -> DataFrame:
    """Explode each alert into one row per matching scope, with and without each filter."""
    for scope, value in zip(
        _SCOPE_COLUMNS, (col("device_id"), ascii_upper(col("severity")))
    ):
        alerts = alerts.withColumn(
            scope, explode(array_distinct(array(value, lit(_WILDCARD))))
        )
    return alerts


def _tie_breaker_columns(leading: Sequence[str]) -> list[str]:
    return [*leading, *(name for name in ALERT_COLUMNS if name not in (*leading, "ts"))]


def _fan_out_to_feeds(alerts: DataFrame) -> DataFrame:
    """Number duplicate alerts, capped at the maximum page size, then apply `_explode_scopes`."""
    copy_numbers = sequence(lit(1), least("count", lit(MAX_LIMIT)))
    # Grouping normalizes -0.0 to 0.0, so group by sign too and keep the originals as aggregates.
    signs = concat(*((F.pow(name, -1) < 0).cast("string") for name in _DOUBLE_COLUMNS))
    originals = (first(name).alias(f"original_{name}") for name in _DOUBLE_COLUMNS)
    distinct = alerts.groupBy(*ALERT_COLUMNS, signs.alias("signs"))
    distinct = distinct.agg(F.count("*").alias("count"), *originals)
    return (
        materialize(
            distinct.withColumns(
                {name: col(f"original_{name}") for name in _DOUBLE_COLUMNS}
            )
        )
        .select(*ALERT_COLUMNS, "signs", explode(copy_numbers).alias("copy"))
        .withColumn("is_alert", lit(True))
        .transform(_explode_scopes)
    )
