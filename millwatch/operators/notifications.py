"""Rate-limit repeating alerts into notifications."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct

from millwatch.functions.times import MINUTE, has_lasted
from millwatch.operators.alert_reports import normalize_alerts
from millwatch.primitives.recurrence import latch, with_state
from millwatch.primitives.slices import SkewProfile, Slices
from millwatch.schemas import SERIES_KEYS
from millwatch.settings import LONG_MAX

_CHANNEL = (*SERIES_KEYS, "pattern")


def throttle_alerts(alerts: DataFrame, cooldown_millis: int = 5 * MINUTE) -> DataFrame:
    """Emit at most one notification per ``cooldown_millis`` for each series and pattern.

    Suppressed alerts do not extend the cooldown. Each notification includes the number of
    ``alerts`` it covers and the timestamp of the last one.
    """

    def is_cooldown_over(state: list[np.ndarray], rows: list[np.ndarray]) -> np.ndarray:
        return (rows[0] >= state[-1]) & has_lasted(state[-1], rows[0], cooldown_millis)

    alerts = normalize_alerts(alerts)
    alert_counts = alerts.groupBy(*_CHANNEL, "ts").agg(count("*").alias("alerts"))
    channels = SkewProfile.of(alerts, _CHANNEL).cut_derived(alert_counts, ["ts"])
    initial_states = None
    if channels.cuts:
        transitions = Slices(
            _compute_slice_transitions(channels, cooldown_millis), _CHANNEL, ("ts",)
        )
        final_state = F.max(struct(col("state.last_notified").alias("ts")))
        initial_states = (
            with_state(
                transitions,
                latch("ts: BIGINT, last_notified: BIGINT", is_cooldown_over),
            )
            .groupBy(*channels.partition)
            .agg(lag(final_state).over(channels.across()).alias("entry"))
        )
    return (
        with_state(channels, latch("ts: BIGINT", is_cooldown_over), initial_states)
        .groupBy(*_CHANNEL, col("state.ts").alias("notified"))
        .agg(F.sum("alerts").alias("alerts"), F.max("ts").alias("last_ts"))
        .withColumnRenamed("notified", "ts")
    )


def _compute_slice_transitions(channels: Slices, cooldown_millis: int) -> DataFrame:
    """Map each possible first notification ``ts`` to ``last_notified``, per slice of a hot channel.

    A busy channel's state always depends on its first notification, so a slice cannot infer its
    initial state locally. However, a slice's first notification falls within one cooldown of its
    start, so there are few possible transitions and chaining them is cheap.
    """

    def compute_transitions(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts")
        ts = table["ts"].to_numpy()
        next_idx = np.searchsorted(ts, ts + cooldown_millis)
        next_idx[ts > LONG_MAX - cooldown_millis] = len(ts)
        last_idx = first_idx = np.arange(min(next_idx[0] + 1, len(ts)))
        while (has_next := next_idx[last_idx] < len(ts)).any():
            last_idx = np.where(has_next, next_idx[last_idx], last_idx)
        # Among adjacent candidates with the same outcome, keep the latest: it is eligible if any is.
        distinct_idx = first_idx[np.diff(last_idx, append=-1) != 0]
        return table.take(distinct_idx).append_column(
            "last_notified", pa.array(ts[last_idx[distinct_idx]])
        )

    hot_rows = channels.rows.filter(channels.is_cut).select(*channels.partition, "ts")
    schema = hot_rows.withColumn("last_notified", col("ts")).schema
    return hot_rows.groupBy(*channels.partition).applyInArrow(
        compute_transitions, schema
    )
