"""Batch detection jobs: full-table, backfill and incremental."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwatch.jobs.loading import decode_and_materialize
from millwatch.jobs.progress import get_incremental_load
from millwatch.operators import cleaning, decoding
from millwatch.operators.decoding import DEFAULT_TOPIC_FILTER
from millwatch.operators.detection import detect
from millwatch.schemas import READINGS_SCHEMA, SERIES_KEYS
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings
from millwatch.sources.detector_state import SCHEDULED_WRITER, DetectorState
from millwatch.sources.history import AlertHistory, open_quarantine_table
from millwatch.sources.tables import read_table, write_table
from millwatch.streaming.inheritance import check_not_retired
from millwatch.workspace import materialize


def detect_table(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Detect all four fault patterns in a table of raw readings and write the alerts."""
    raw_df = read_table(spark, source, READINGS_SCHEMA)
    write_table(cleaning.get_invalid_readings(raw_df), quarantine)
    alerts_df = detect(
        cleaning.normalize(raw_df), cleaning.last_arrival(raw_df), settings
    )
    return write_table(alerts_df, output)


def backfill(
    spark: SparkSession,
    source: str,
    store: str,
    quarantine: str,
    topic_filter: str = DEFAULT_TOPIC_FILTER,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replay landed messages and add missing alerts to the history. This job is idempotent."""
    decoded_df = decode_and_materialize(spark, source, topic_filter)
    quarantine_table = open_quarantine_table(spark, quarantine, writer="backfill")
    quarantine_table.append(
        decoding.rejected(decoded_df).join(
            quarantine_table.read(), ["seq", "arrival_ts"], "anti"
        )
    )

    alerts_df = detect(
        decoding.get_accepted_readings(decoded_df),
        cleaning.last_arrival(decoded_df),
        settings,
    )
    history = AlertHistory(spark, store, writer="backfill")
    history.add_missing(materialize(alerts_df))
    return history.read()


def detect_new(
    spark: SparkSession,
    source: str,
    store: str,
    state: str,
    through_seq: int | None = None,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run detection on readings added since the last run and return the state of every series.

    OVERHEAT, FLATLINE and SPIKE alerts are appended to the history. The history and the state each
    track their last committed seq, so a repeated or interrupted run creates no duplicates.
    """
    check_not_retired(spark, state)
    state_store = DetectorState(spark, state, settings)
    raw_df = read_table(spark, source, READINGS_SCHEMA)
    clean_cols = cleaning.cleaning_expressions()
    group_cols = [
        *(clean_cols[name].alias(name) for name in SERIES_KEYS),
        cleaning.is_valid_reading().alias("usable"),
    ]
    new_df, last_seq, counts_df = get_incremental_load(
        raw_df, state_store.mark(), through_seq, per=group_cols
    )
    if last_seq is not None:
        update = state_store.advance(
            cleaning.normalize(new_df), counts_df.filter("usable")
        )
        history = AlertHistory(spark, store, SCHEDULED_WRITER)
        committed_seq = history.last_commit()
        if committed_seq is None:
            history.append(update.alerts, last_seq)
        elif committed_seq < last_seq:
            history.append(update.alerts.filter(col("seq") > committed_seq), last_seq)
        state_store.save(update, last_seq)
    return state_store.series().drop("window_m2", "window_min", "window_max")
