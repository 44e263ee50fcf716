"""Decoding of broker messages into readings. All but the conflict report support streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    length,
    lit,
    struct,
    when,
)

from millwatch.functions import payloads, topics
from millwatch.functions.numbers import is_finite
from millwatch.functions.text import is_blank
from millwatch.operators.cleaning import cleaning_expressions
from millwatch.primitives.planning import repartition_if_small, with_computed
from millwatch.schemas import READING_COLUMNS, REJECTS_SCHEMA, column_names

DEFAULT_TOPIC_FILTER = "telemetry/+/+/+"

# Maps each identifier column to its payload field and level in <root>/<site>/<device>/<metric>.
_NAME_SOURCES = {
    "site": ("site", 1),
    "device_id": ("deviceId", 2),
    "metric": ("metric", 3),
}
_PAYLOAD_FIELDS = ("deviceId", "site", "metric", "value", "ts")

# Matches what nearly all devices send: a JSON object of simple strings and short decimal numbers.
_PLAIN_MEMBER = (
    r'(?:"(?:deviceId|site|metric)": ?"[ !#-\[\]-~]{0,999}+"'
    r'|"(?:value|ts)": ?-?(?:0|[1-9]\d{0,18}+)(?:\.\d{1,19}+)?)'
)
_PLAIN_PAYLOAD = rf"\A\{{{_PLAIN_MEMBER}(?:, ?{_PLAIN_MEMBER}){{0,4}}\}}\z"


def decode(messages: DataFrame, topic_filter: str = DEFAULT_TOPIC_FILTER) -> DataFrame:
    """Parse each message into reading columns and a rejection ``reason`` (null if accepted).

    Payload fields override topic levels, and the result is cleaned like any raw reading. Numeric
    strings are cast to numbers; other mistyped or missing fields do not cause rejection. Reasons
    are 'topic' (filter mismatch), 'malformed' (not strict JSON) and 'non_finite' (the value).
    """
    text = col("text")
    parsed = col("parsed")
    topic_levels = col("levels")
    identifiers = {
        column: coalesce(
            payloads.as_text(payloads.field(parsed, name)), get(topic_levels, level)
        )
        for column, (name, level) in _NAME_SOURCES.items()
    }
    numeric_strings = {
        name: payloads.as_numeral(payloads.field(parsed, name))
        for name in ("value", "ts")
    }
    numeric_casts = {
        "value": col("value").try_cast("double"),
        "ts": payloads.integer_part(col("ts")),
    }
    reason = (
        when(~topics.matches(col("topic"), topic_filter).eqNullSafe(True), "topic")
        .when(~payloads.is_well_formed(text, parsed), "malformed")
        .when(~is_finite(col("value")), "non_finite")
    )
    return (
        repartition_if_small(messages)
        .transform(
            with_computed, "text", payloads.decode_and_mark_strings(col("payload"))
        )
        .transform(
            with_computed, "parsed", payloads.parse_object(text, _PAYLOAD_FIELDS)
        )
        .withColumn("levels", topics.levels(col("topic")))
        .withColumns({**identifiers, **numeric_strings})
        .withColumns(numeric_casts)
        .withColumns({**cleaning_expressions(), "reason": reason})
        .select(*READING_COLUMNS, "topic", "payload", "reason")
    )


def get_accepted_readings(decoded: DataFrame) -> DataFrame:
    """Return the accepted rows from `decode` as clean readings."""
    return decoded.filter(col("reason").isNull()).select(*READING_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected rows from `decode`, with their reason and original payload."""
    with_payload_size = decoded.withColumn("payload_bytes", length("payload"))
    return with_payload_size.filter(col("reason").isNotNull()).select(
        *column_names(REJECTS_SCHEMA)
    )


def find_rejected_messages(
    messages: DataFrame, topic_filter: str = DEFAULT_TOPIC_FILTER
) -> DataFrame:
    """Return only the `rejected` rows, using a regex to skip parsing clearly valid messages."""
    is_plain_payload = col("payload").cast("string").rlike(_PLAIN_PAYLOAD)
    needs_parsing = ~(
        is_plain_payload & topics.matches(col("topic"), topic_filter)
    ).eqNullSafe(True)
    return rejected(decode(messages.filter(needs_parsing), topic_filter))


def count_topic_conflicts(decoded: DataFrame) -> DataFrame:
    """Count the messages whose payload and topic differ in site, device or metric.

    These come from gateways, or from devices that moved without being reconfigured.
    """
    comparisons = [
        struct(
            lit(column).alias("field"),
            col(column).alias("decoded"),
            get(topics.levels(col("topic")), level).alias("level"),
        )
        for column, (_, level) in _NAME_SOURCES.items()
    ]
    return (
        decoded.filter(col("reason").isNull())
        .select("topic", "seq", inline(array(*comparisons)))
        .filter((col("decoded") != col("level")) & ~is_blank(col("level")))
        .groupBy("topic", "field", "decoded")
        .agg(
            count("*").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
