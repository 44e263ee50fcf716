"""Ingest a message feed into the readings table, and quarantine invalid records from any feed."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.topics import check_filter
from millwatch.operators import cleaning, decoding
from millwatch.operators.decoding import DEFAULT_TOPIC_FILTER
from millwatch.schemas import MESSAGES_SCHEMA, READINGS_SCHEMA
from millwatch.sources.history import (
    open_quarantine_table,
    open_readings_table,
    open_invalid_readings_table,
)
from millwatch.streaming.checkpoints import get_writer_name
from millwatch.streaming.feed import StreamingJob, StreamSource
from millwatch.streaming.inheritance import InheritedCheckpoint, filter_after_seq

QUARANTINE_ROLE = "stream"


def start_ingest(
    spark: SparkSession,
    feed: StreamSource,
    output: str,
    quarantine: str,
    checkpoint: str,
    topic_filter: str = DEFAULT_TOPIC_FILTER,
) -> StreamingJob:
    """Start a job that writes each message exactly once to either the readings or quarantine table.

    Both use Spark's file sink, writing to a directory owned by the checkpoint.
    """
    check_filter(topic_filter)
    table = open_readings_table(
        spark, output, get_writer_name(spark, checkpoint, "ingest")
    )
    readings = decoding.get_accepted_readings(
        decoding.decode(feed.read(spark, MESSAGES_SCHEMA), topic_filter)
    )
    return StreamingJob(
        lambda: feed.start(table.sink(readings), checkpoint),
        lambda: start_quarantine(spark, feed, quarantine, checkpoint, topic_filter),
    )


def start_quarantine(
    spark: SparkSession,
    feed: StreamSource,
    quarantine: str,
    checkpoint: str,
    topic_filter: str,
) -> StreamingQuery:
    """Start a query alongside the main one to quarantine rejected messages or invalid raw readings."""
    writer = get_writer_name(spark, checkpoint, QUARANTINE_ROLE)
    if feed.offers(MESSAGES_SCHEMA):
        table = open_quarantine_table(spark, quarantine, writer)
        rejects = decoding.find_rejected_messages(
            feed.read(spark, MESSAGES_SCHEMA), topic_filter
        )
    else:
        table = open_invalid_readings_table(spark, quarantine, writer)
        rejects = cleaning.get_invalid_readings(feed.read(spark, READINGS_SCHEMA))
    rejects = filter_after_seq(
        rejects, InheritedCheckpoint.of(spark, checkpoint).last_rejected
    )
    return feed.start(table.sink(rejects, mergeable=True), f"{checkpoint}/quarantine")
