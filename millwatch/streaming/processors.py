"""Per-series stateful processors for trailing windows, pattern detection and timer-based dropout sweeps.

Each processor extends the previous one. A micro-batch only accesses the state of series that have
new readings or an expired timer. Processors only emit `EVENTS_SCHEMA` rows; downstream DataFrame
code derives alert records, statistics and totals from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from millwatch.functions import moments
from millwatch.functions.numbers import EPSILON
from millwatch.operators.rules import SPIKE_MIN_READINGS
from millwatch.schemas import DROPOUT, FLATLINE, OVERHEAT, SERIES_KEYS, SPIKE
from millwatch.settings import LONG_MAX, DetectorSettings
from millwatch.sources.tables import empty_table
from millwatch.streaming.inheritance import read_inherited_state
from millwatch.streaming.keyed import (
    PLACEHOLDER_KEY,
    SeriesChunk,
    last_completed_batch_id,
    read_state,
    unpack,
)
from millwatch.streaming.open_window import OPEN_WINDOW_SCHEMA, OpenWindow

Clock = Callable[[int], int]
"""Maps a micro-batch's wall-clock start time to service time. Runs on executors."""

# An event's kind is either a pattern that fired ``amount`` times, or READINGS_RECEIVED with ``amount``
# as the reading count. A DROPOUT event covers consecutive sweeps, the first of them at ``ts``.
EVENTS_SCHEMA = (
    "device_id STRING, metric STRING, kind STRING, amount BIGINT, site STRING, seq BIGINT, "
    f"ts BIGINT, value DOUBLE, window {moments.TYPE}, arrival_ts BIGINT, is_new BOOLEAN"
)
READINGS_RECEIVED = "heard"

_SERIES_STATE_SCHEMA = (
    "readings BIGINT, first_arrival BIGINT, last_arrival BIGINT, site STRING, last_ts BIGINT, "
    "window_count BIGINT, window_mean DOUBLE, window_m2 DOUBLE, window_min DOUBLE, "
    "window_max DOUBLE, last_value DOUBLE, breach_run BIGINT, repeat_run BIGINT, alerts BIGINT, "
    "next_sweep BIGINT, last_dropout BIGINT, timer BIGINT, feed_seen BIGINT, clock_seen BIGINT, "
    "last_seq BIGINT"
)
_FULL_STATE_SCHEMA = (
    f"device_id STRING, metric STRING, {_SERIES_STATE_SCHEMA}, {OPEN_WINDOW_SCHEMA}"
)


@dataclass
class _SeriesState:
    """Per-series state, excluding the open window. Sweep n is scheduled at n times the sweep period."""

    readings: int = 0
    first_arrival: int = LONG_MAX
    last_arrival: int = -LONG_MAX
    site: str | None = None
    last_ts: int | None = None
    window_count: int = 0
    window_mean: float | None = None
    window_m2: float | None = None
    window_min: float | None = None
    window_max: float | None = None
    last_value: float | None = None
    breach_run: int = 0
    repeat_run: int = 0
    alerts: int = 0
    next_sweep: int = -LONG_MAX
    last_dropout: int | None = None
    timer: int | None = None
    feed_seen: int | None = None
    clock_seen: int | None = None
    last_seq: int = -LONG_MAX


def wall_clock(wall_time: int) -> int:
    """Return ``wall_time`` unchanged. This is the `Clock` for a service that runs in real time."""
    return wall_time


def read_series_state(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Read one state row per series as of ``batch_id``, including the `PLACEHOLDER_KEY` series."""
    if batch_id < 0:
        return read_full_state(spark, checkpoint, batch_id).drop("clocks", "parts")
    return read_state(spark, checkpoint, batch_id, stateVarName="series").select(
        "key.*", "value.*"
    )


def read_full_state(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Join `read_series_state` with the open windows. Before the first batch, return any inherited state."""
    if batch_id < 0:
        inherited = read_inherited_state(spark, checkpoint, _FULL_STATE_SCHEMA)
        return (
            empty_table(spark, _FULL_STATE_SCHEMA) if inherited is None else inherited
        )
    windows = read_state(spark, checkpoint, batch_id, stateVarName="window").select(
        "key.*", "value.*"
    )
    return read_series_state(spark, checkpoint, batch_id).join(
        windows, list(SERIES_KEYS), "left"
    )


def read_initial_state(spark: SparkSession, checkpoint: str) -> GroupedData | None:
    """Return the inherited state grouped by series, or None if there is none or a batch has committed."""
    if last_completed_batch_id(spark, checkpoint) >= 0:
        return None
    inherited = read_inherited_state(spark, checkpoint, _FULL_STATE_SCHEMA)
    return None if inherited is None else inherited.groupBy(*SERIES_KEYS)


class WindowProcessor(StatefulProcessor):
    """Maintains each series' trailing window and emits its summary in `READINGS_RECEIVED` events."""

    _TIME_MODE = "None"

    def __init__(self, settings: DetectorSettings) -> None:
        self._settings = settings

    def events(
        self,
        grouped_series: GroupedData,
        output_mode: str = "append",
        initial: GroupedData | None = None,
    ) -> DataFrame:
        """Transform the output of `millwatch.streaming.keyed.group_by_series` into an `EVENTS_SCHEMA` stream."""
        return grouped_series.transformWithState(
            self, EVENTS_SCHEMA, output_mode, self._TIME_MODE, initial
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        """Declare the state variables. Timers only need the small ``series`` variable."""
        self._handle = handle
        self._series = handle.getValueState("series", _SERIES_STATE_SCHEMA)
        self._window = handle.getValueState("window", OPEN_WINDOW_SCHEMA)

    def handleInitialState(
        self, key: tuple, initialState: Row, timerValues: TimerValues
    ) -> None:
        """Restore a series from a previous detector's state. Timers are not migrated, so it gets a new one."""
        inherited = initialState.asDict()
        state = _SeriesState()
        vars(state).update(
            {
                name: inherited[name]
                for name in vars(state)
                if inherited[name] is not None
            }
        )
        state.timer = state.feed_seen = None
        if key[0] != PLACEHOLDER_KEY:
            self._window.update((inherited["clocks"], inherited["parts"]))
            # Time has not advanced before the first batch, so this sets the timer without firing alerts.
            self._catch_up(state, timerValues)
        self._save(key, state, [])

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        """Process a series' readings for one micro-batch, one chunk at a time."""
        state = _SeriesState(*self._series.get() or ())
        is_valid_key = key[0] != PLACEHOLDER_KEY
        stored_window = self._window.get() if is_valid_key else None
        window = (
            OpenWindow.from_stored(*stored_window) if stored_window else OpenWindow()
        )
        received_event = {
            "kind": READINGS_RECEIVED,
            "amount": 0,
            "is_new": not state.readings,
        }
        first_sweep, alerts = state.next_sweep, []
        for chunk in unpack(rows):
            samples = chunk.samples
            received_event["amount"] += len(samples)
            state.first_arrival = min(
                state.first_arrival, int(samples["arrival_ts"].min())
            )
            state.last_arrival = max(
                state.last_arrival, int(samples["arrival_ts"].max())
            )
            state.last_seq = max(state.last_seq, int(samples["seq"][-1]))
            if is_valid_key:
                window = window.extended(samples["ts"], samples["value"])
                with np.errstate(all="ignore"):
                    alerts += self._evaluate(state, chunk, window, first_sweep)
                    window = window.still_open(self._settings.window_millis)
                state.site, state.last_ts = chunk.sites[-1], int(samples["ts"][-1])
        state.readings += received_event["amount"]
        received_event["arrival_ts"] = state.last_arrival
        if is_valid_key:
            with np.errstate(all="ignore"):
                summary = dict(zip(moments.FIELDS, window.summary()))
            self._window.update(window.stored())
            vars(state).update(
                {f"window_{name}": value for name, value in summary.items()}
            )
            received_event.update(site=state.site, ts=state.last_ts, window=summary)
            alerts += self._catch_up(state, timerValues)
        return self._save(key, state, alerts, received_event)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        """Check a series for dropouts when its timer expires."""
        state = _SeriesState(*self._series.get())
        state.timer = None
        return self._save(key, state, self._catch_up(state, timerValues))

    def _evaluate(
        self,
        state: _SeriesState,
        chunk: SeriesChunk,
        window: OpenWindow,
        first_sweep: int,
    ) -> list[dict]:
        """Return the alerts triggered by ``chunk``, given the series' ``state`` before that chunk.

        ``first_sweep`` is the series' first pending sweep at the start of the micro-batch.
        """
        return []

    def _catch_up(self, state: _SeriesState, timer_values: TimerValues) -> list[dict]:
        """Return the alerts triggered by the time elapsed since the series' last reading."""
        return []

    def _save(
        self, key: tuple, state: _SeriesState, alerts: list[dict], *extra_events: dict
    ) -> Iterator[Row]:
        state.alerts += sum(alert["amount"] for alert in alerts)
        self._series.update(tuple(vars(state).values()))
        return (
            Row(**dict(zip(SERIES_KEYS, key)), **event)
            for event in [*alerts, *extra_events]
        )


class PatternProcessor(WindowProcessor):
    """Adds OVERHEAT, FLATLINE and SPIKE detection, following the rules in `millwatch.operators.rules`."""

    def _evaluate(
        self,
        state: _SeriesState,
        chunk: SeriesChunk,
        window: OpenWindow,
        first_sweep: int,
    ) -> list[dict]:
        samples, sites, _ = chunk
        settings = self._settings
        values = samples["value"]
        # Compare bits to distinguish 0.0 from -0.0. A missing last value is NaN, which matches no reading.
        bits = np.append(np.array(state.last_value, float), values).view(np.int64)
        breach_runs = _run_lengths(
            values > settings.overheat_threshold, state.breach_run
        )
        repeat_runs = _run_lengths(bits[1:] == bits[:-1], state.repeat_run)
        state.breach_run, state.repeat_run = int(breach_runs[-1]), int(repeat_runs[-1])
        state.last_value = float(values[-1])

        count, mean, m2 = window.trailing(len(values), settings.window_millis)
        stddev = np.sqrt(m2 / count)
        has_valid_stats = (
            (count >= SPIKE_MIN_READINGS) & (stddev > EPSILON) & np.isfinite(stddev)
        )
        alert_masks = {
            OVERHEAT: breach_runs == settings.overheat_consecutive,
            FLATLINE: repeat_runs == settings.flatline_consecutive,
            SPIKE: has_valid_stats
            & ((values - mean) / stddev >= settings.spike_std_devs - EPSILON),
        }
        return [
            {
                "kind": pattern,
                "amount": 1,
                "site": sites[idx],
                "window": {"count": int(count[idx]), "mean": mean[idx], "m2": m2[idx]},
                **dict(zip(samples.dtype.names, samples[idx].item())),
            }
            for pattern, mask in alert_masks.items()
            for idx in np.flatnonzero(mask)
        ]


class SweepProcessor(PatternProcessor):
    """Adds DROPOUT detection, using periodic sweeps driven by the feed's arrival times.

    Gaps that end within a micro-batch are detected from its readings. To detect a gap after the last
    reading, each series sets a timer for the first sweep at which it would be overdue. Timers follow
    the watermark, so arrival times must be after the Unix epoch.
    """

    _TIME_MODE = "EventTime"

    def __init__(
        self, settings: DetectorSettings, complete_through: Callable[[int], int]
    ) -> None:
        super().__init__(settings)
        self._complete_through = complete_through
        self._period = settings.dropout_sweep_millis

    def _evaluate(
        self,
        state: _SeriesState,
        chunk: SeriesChunk,
        window: OpenWindow,
        first_sweep: int,
    ) -> list[dict]:
        samples, sites, next_arrival = chunk
        arrivals = np.append(samples["arrival_ts"], next_arrival)
        # A reading counts as the latest from the first sweep it is visible to until any later one is visible.
        sweeps = np.maximum(-(-arrivals // self._period), first_sweep)
        arrival_sweeps = sweeps[:-1]
        suffix_min_sweeps = np.minimum.accumulate(sweeps[::-1])[:0:-1]
        dropouts = (
            self._sweep(state, int(suffix_min_sweeps[0]) - 1) if state.site else []
        )
        dropout_starts = np.maximum(arrival_sweeps, self._overdue_from(samples["ts"]))[
            :-1
        ]
        for idx in np.flatnonzero(dropout_starts < suffix_min_sweeps[1:]):
            dropouts += self._silence(
                state,
                sites[idx],
                int(dropout_starts[idx]),
                int(suffix_min_sweeps[idx + 1]) - 1,
            )
        state.next_sweep, state.feed_seen = int(arrival_sweeps[-1]), None
        return super()._evaluate(state, chunk, window, first_sweep) + dropouts

    def _catch_up(self, state: _SeriesState, timer_values: TimerValues) -> list[dict]:
        feed_time = timer_values.getCurrentWatermarkInMs()
        dropouts = self._sweep_by_feed(state, feed_time)
        self._set_timer(
            state, max(self._next_alert(state) * self._period, feed_time + 1)
        )
        return dropouts

    def _sweep_by_feed(self, state: _SeriesState, feed_time: int) -> list[dict]:
        last_sweep = self._complete_through(feed_time) // self._period
        return self._sweep(state, last_sweep) if feed_time > 0 else []

    def _sweep(self, state: _SeriesState, last_sweep: int) -> list[dict]:
        """Run the series' pending sweeps up to and including ``last_sweep``."""
        first_sweep = self._next_alert(state)
        state.next_sweep = max(state.next_sweep, last_sweep + 1)
        return self._silence(state, state.site, first_sweep, last_sweep)

    def _silence(
        self, state: _SeriesState, site: str, first_sweep: int, last_sweep: int
    ) -> list[dict]:
        if first_sweep > last_sweep:
            return []
        state.last_dropout, ts = last_sweep * self._period, first_sweep * self._period
        return [
            {
                "kind": DROPOUT,
                "amount": last_sweep - first_sweep + 1,
                "site": site,
                "ts": ts,
            }
        ]

    def _overdue_from(self, ts: np.ndarray | int) -> np.ndarray:
        timeout = self._settings.dropout_millis
        return (np.minimum(ts, LONG_MAX - timeout - 1) + timeout) // self._period + 1

    def _next_alert(self, state: _SeriesState) -> int:
        return max(state.next_sweep, int(self._overdue_from(state.last_ts)))

    def _set_timer(self, state: _SeriesState, expiry_ts: int) -> None:
        expiry_ts = min(expiry_ts, LONG_MAX)
        if expiry_ts != state.timer:
            if state.timer is not None:
                self._handle.deleteTimer(state.timer)
            self._handle.registerTimer(expiry_ts)
            state.timer = expiry_ts


class ClockProcessor(SweepProcessor):
    """Adds sweeps driven by ``clock`` while the feed is idle, starting no earlier than ``first_start_ts``.

    Timers use processing time. If feed time has not advanced between two checks of a series, no input
    was pending at the first check, so all sweeps up to that check's clock time are due. This avoids
    reporting a backlog as a dropout, at the cost of one micro-batch of latency.
    """

    _TIME_MODE = "ProcessingTime"

    def __init__(
        self,
        settings: DetectorSettings,
        complete_through: Callable[[int], int],
        clock: Clock,
        first_start_ts: int,
    ) -> None:
        super().__init__(settings, complete_through)
        self._clock = clock
        self._is_wall_clock = clock is wall_clock
        self._first_sweep = -(-first_start_ts // self._period)

    def _catch_up(self, state: _SeriesState, timer_values: TimerValues) -> list[dict]:
        feed_time = timer_values.getCurrentWatermarkInMs()
        wall_time = timer_values.getCurrentProcessingTimeInMs()
        dropouts = self._sweep_by_feed(state, feed_time)
        if feed_time == state.feed_seen:
            state.next_sweep = max(state.next_sweep, self._first_sweep)
            dropouts += self._sweep(state, state.clock_seen // self._period)
        state.feed_seen, state.clock_seen = feed_time, self._clock(wall_time)
        # A custom clock can reach the next alert time at any moment, so poll it in every batch.
        expiry_ts = self._next_alert(state) * self._period if self._is_wall_clock else 0
        self._set_timer(state, max(expiry_ts, wall_time + 1))
        return dropouts


def _run_lengths(mask: np.ndarray, initial_length: int) -> np.ndarray:
    """Count consecutive true values at each position of ``mask``, continuing a run of ``initial_length``."""
    positions = np.arange(1, len(mask) + 1)
    return positions - np.maximum.accumulate(np.where(mask, -initial_length, positions))
