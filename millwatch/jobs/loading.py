"""Load raw feeds into clean readings and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millwatch.functions.topics import check_filter
from millwatch.operators import cleaning, decoding
from millwatch.operators.decoding import DEFAULT_TOPIC_FILTER
from millwatch.schemas import (
    MESSAGES_SCHEMA,
    READING_COLUMNS,
    READINGS_SCHEMA,
    column_names,
)
from millwatch.sources.history import open_quarantine_table, open_readings_table
from millwatch.sources.tables import read_table, write_table
from millwatch.workspace import as_work_table

# Writer name used when appending recovered messages to a readings table.
RECOVERY = "recovery"

_MESSAGE_KEY = ["seq", "arrival_ts"]


def load_readings(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> DataFrame:
    """Clean a table of raw readings and quarantine rows with a non-finite value."""
    raw_df = read_table(spark, source, READINGS_SCHEMA)
    write_table(cleaning.get_invalid_readings(raw_df), quarantine)
    return write_table(cleaning.normalize(raw_df), output)


def load_messages(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    topic_filter: str = DEFAULT_TOPIC_FILTER,
) -> DataFrame:
    """Decode landed messages into a readings table and quarantine rejected messages."""
    readings_table = open_readings_table(spark, output)
    quarantine_table = open_quarantine_table(spark, quarantine)
    if (
        readings_table.last_commit() is not None
        or quarantine_table.last_commit() is not None
    ):
        raise FileExistsError(
            f"messages have already been loaded into {output} or {quarantine}"
        )
    readings_table.append_where(
        _decode_landed_messages(spark, source, topic_filter),
        col("reason").isNull(),
        take_rest=lambda rejected_df: quarantine_table.append(
            decoding.rejected(rejected_df)
        ),
    )
    return readings_table.read().select(*READING_COLUMNS)


def replay_quarantine(
    spark: SparkSession, quarantine: str, output: str, topic_filter: str
) -> None:
    """Reprocess quarantined messages with a new filter and move valid ones to the readings table.

    Readings are appended first, skipping any already recovered. Messages recovered in this or any
    earlier run are then removed from the quarantine, so a repeated or interrupted run causes no
    data loss or duplicates.
    """
    check_filter(topic_filter)
    readings_table = open_readings_table(spark, output, RECOVERY)

    def recover_messages(rejected_df: DataFrame) -> DataFrame:
        recovered_df = readings_table.read_with_writer().filter(
            col("writer") == RECOVERY
        )
        pending_df = rejected_df.join(recovered_df, _MESSAGE_KEY, "anti").select(
            *column_names(MESSAGES_SCHEMA)
        )
        decoded_df = as_work_table(decoding.decode(pending_df, topic_filter))
        readings_table.append(decoding.get_accepted_readings(decoded_df))
        return decoding.rejected(decoded_df)

    open_quarantine_table(spark, quarantine).merge(recover_messages, every_date=True)


def decode_and_materialize(
    spark: SparkSession, source: str, topic_filter: str
) -> DataFrame:
    """Decode landed messages into a work table, since rereading is cheaper than reparsing."""
    return as_work_table(_decode_landed_messages(spark, source, topic_filter))


def _decode_landed_messages(
    spark: SparkSession, source: str, topic_filter: str
) -> DataFrame:
    """Decode landed messages, retaining the topic and payload only for rejected rows."""
    check_filter(topic_filter)
    decoded_df = decoding.decode(
        read_table(spark, source, MESSAGES_SCHEMA), topic_filter
    )
    raw_cols = {
        c: when(col("reason").isNotNull(), col(c)) for c in ("topic", "payload")
    }
    return decoded_df.withColumns(raw_cols)
