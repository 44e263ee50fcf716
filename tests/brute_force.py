"""Brute-force Python reference implementations of logic that SQL cannot express."""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable
from decimal import Decimal
from itertools import accumulate

import pyarrow.parquet as pq

from millwatch.plans.dataset import table_path
from millwatch.schemas import READING_COLUMNS
from millwatch.settings import DetectorSettings
from tests.checking import run_reference_sql, to_tuples

Reading = namedtuple("Reading", READING_COLUMNS)


def records(data_dir: str, table_name: str) -> list:
    table = pq.read_table(table_path(data_dir, table_name))
    record_cls = namedtuple("Record", table.column_names)
    return [record_cls(*row) for row in to_tuples(table)]


def clean_readings(data_dir: str) -> list[Reading]:
    return [
        Reading(*row)
        for row in to_tuples(run_reference_sql("normalize_readings", data_dir))
    ]


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def series_in_event_time(data_dir: str) -> dict[tuple, list[Reading]]:
    readings = sorted(clean_readings(data_dir), key=lambda r: (r.ts, r.seq))
    return group_by(readings, lambda r: (r.device_id, r.metric))


def firings(
    readings: list[Reading], settings: DetectorSettings
) -> list[tuple[int, str]]:
    """Return the seq and pattern of each OVERHEAT, FLATLINE and SPIKE alert."""
    alerts = []
    for series in group_by(
        sorted(readings), lambda r: (r.device_id, r.metric)
    ).values():
        values = [r.value for r in series]
        running_max_ts = list(accumulate((r.ts for r in series), max))
        for i, reading in enumerate(series):
            history = values[i::-1]
            overheat_run = _count_leading_true(
                value > settings.overheat_threshold for value in history
            )
            flatline_run = _count_leading_true(
                repr(value) == repr(reading.value) for value in history
            )
            window_start = running_max_ts[i] - settings.window_millis
            window = history[
                : _count_leading_true(
                    ts >= window_start for ts in running_max_ts[i::-1]
                )
            ]
            mean = statistics.fmean(window)
            stddev = math.sqrt(
                statistics.fmean((value - mean) ** 2 for value in window)
            )
            can_spike = len(window) >= 5 and stddev > 1e-9 and len(set(window)) > 1
            conditions = {
                "OVERHEAT": overheat_run == settings.overheat_consecutive,
                "FLATLINE": flatline_run == settings.flatline_consecutive + 1,
                "SPIKE": can_spike
                and (history[0] - mean) / stddev >= settings.spike_std_devs - 1e-9,
            }
            alerts += [
                (reading.seq, pattern)
                for pattern, is_met in conditions.items()
                if is_met
            ]
    return alerts


def detect_dropouts(
    readings: list[Reading], now: int, settings: DetectorSettings
) -> list[tuple]:
    """Return the device, metric, site and sweep time of each DROPOUT alert."""
    dropouts = []
    period = settings.dropout_sweep_millis
    for key, series in group_by(readings, lambda r: (r.device_id, r.metric)).items():
        for sweep_ts in range(
            min(r.arrival_ts for r in series) // period * period, now + 1, period
        ):
            latest = max((r for r in series if r.arrival_ts <= sweep_ts), default=None)
            if latest and sweep_ts - latest.ts > settings.dropout_millis:
                dropouts.append((*key, latest.site, sweep_ts))
    return dropouts


def is_blank(text: str) -> bool:
    return all(c.isspace() and c not in "\x85\xa0\u2007\u202f" for c in text)


def decode(message, any_depth: bool = False) -> Reading | str:
    """Decode a message into a reading, or return the rejection reason."""
    levels = message.topic.split("/")
    if len(levels) != 4 and not any_depth or levels[0] != "telemetry":
        return "topic"
    levels += [""] * 3
    text = message.payload.decode("utf-8", "replace")
    try:
        fields = {} if is_blank(text) else json.loads(text, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(fields, dict):
        fields = {}
    value = float(_to_decimal(fields.get("value")))
    ts = _to_decimal(fields.get("ts"))
    if not math.isfinite(value):
        return "non_finite"
    return Reading(
        message.seq,
        _resolve_name(fields.get("deviceId"), levels[2], "unknown"),
        _resolve_name(fields.get("site"), levels[1], "default"),
        _resolve_name(fields.get("metric"), levels[3], "value"),
        value,
        int(ts) if ts.is_finite() and 1 <= ts < 2**63 else message.arrival_ts,
        message.arrival_ts,
    )


def _to_decimal(field: object) -> Decimal:
    numeric_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity"
    if isinstance(field, str):
        return Decimal(field if re.fullmatch(numeric_pattern, field.strip()) else 0)
    return Decimal(field if isinstance(field, (int, float)) else 0)


def _resolve_name(field: object, topic_level: str, default: str) -> str:
    if isinstance(field, (dict, list)):
        return default
    text = (
        topic_level
        if field is None
        else field if isinstance(field, str) else json.dumps(field)
    )
    return default if is_blank(text) else text


def _count_leading_true(conditions: Iterable[bool]) -> int:
    count = 0
    for condition in conditions:
        if not condition:
            break
        count += 1
    return count
