"""Tests for decoding messages into readings and generating alerts from them."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from millwatch.functions import topics
from millwatch.operators import decoding
from millwatch.plans import detection, ingestion, replays
from millwatch.schemas import (
    ALERT_REQUESTS_SCHEMA,
    ALERTS_SCHEMA,
    MESSAGES_SCHEMA,
    READINGS_SCHEMA,
)
from tests import brute_force
from tests.awkward import make_arrow_table
from tests.checking import (
    assert_same_rows,
    assert_same_table,
    run_reference_sql,
    to_tuples,
)
from tests.frames import make_df


def decode_messages(data_dir):
    return [
        (m, brute_force.decode(m)) for m in brute_force.records(data_dir, "messages")
    ]


def accepted_readings(data_dir):
    return [
        outcome
        for _, outcome in decode_messages(data_dir)
        if not isinstance(outcome, str)
    ]


def messages_to_readings(data_dir, silence_millis=0):
    """Return the decoded readings as an Arrow table.

    Rejected messages and the end of the silent period become NaN placeholder readings that only
    advance the clock.
    """
    rows = [
        (
            (m.seq, "", "", "", math.nan, 0, m.arrival_ts)
            if isinstance(outcome, str)
            else outcome
        )
        for m, outcome in decode_messages(data_dir)
    ]
    sentinel = (
        2**62,
        "",
        "",
        "",
        math.nan,
        0,
        max(row[-1] for row in rows) + silence_millis,
    )
    return make_arrow_table([*rows, sentinel], READINGS_SCHEMA)


def expected_alerts(data_dir, silence_millis=0):
    readings = messages_to_readings(data_dir, silence_millis)
    return run_reference_sql("detect_alerts", data_dir, readings=readings)


def test_accepted_messages_decode_exactly(spark, data_dir):
    actual = to_tuples(ingestion.decode_readings(spark, data_dir))
    assert sorted(map(repr, actual)) == sorted(
        repr(tuple(r)) for r in accepted_readings(data_dir)
    )


def test_rejected_messages_are_quarantined_with_reason(spark, data_dir):
    expected = [
        (m.seq, m.topic, m.arrival_ts, len(m.payload), reason)
        for m, reason in decode_messages(data_dir)
        if isinstance(reason, str)
    ]
    assert {row[-1] for row in expected} == {"topic", "malformed", "non_finite"}
    assert_same_rows(ingestion.quarantine_messages(spark, data_dir), expected)


def test_payload_prefilter_does_not_miss_rejected_messages(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/messages.parquet")
    expected = [
        (m.seq, reason)
        for m, reason in decode_messages(data_dir)
        if isinstance(reason, str)
    ]
    assert_same_rows(
        decoding.find_rejected_messages(messages).select("seq", "reason"), expected
    )


def test_conflicts_between_topic_and_payload(spark, data_dir):
    conflicts = [
        ((m.topic, field, getattr(reading, field)), m.seq)
        for m, reading in decode_messages(data_dir)
        if not isinstance(reading, str)
        for field, level in zip(("site", "device_id", "metric"), m.topic.split("/")[1:])
        if getattr(reading, field) != level and not brute_force.is_blank(level)
    ]
    expected = [
        (*key, len(group), min(group)[1], max(group)[1])
        for key, group in brute_force.group_by(
            conflicts, lambda conflict: conflict[0]
        ).items()
    ]
    assert_same_rows(ingestion.topic_payload_conflicts(spark, data_dir), expected)


def test_streaming_ingest_matches_batch_load(spark, awkward_dir):
    table = replays.stream_ingest(spark, awkward_dir, instalments=3)
    assert_same_rows(table.drop("arrival_date"), accepted_readings(awkward_dir))
    days = {
        (row.arrival_ts // 86_400_000, str(row.arrival_date)) for row in table.collect()
    }
    assert days == {(20157, "2025-03-10"), (20158, "2025-03-11")}


def test_streaming_service_alerts_match_batch_detector(spark, data_dir):
    assert_same_table(
        replays.stream_messages_to_alerts(spark, data_dir), expected_alerts(data_dir)
    )


def test_sweeps_continue_after_feed_stops(spark, awkward_dir):
    alerts = expected_alerts(awkward_dir, silence_millis=60_000)
    expected = run_reference_sql("alert_history", awkward_dir, alert_log=alerts)
    assert_same_table(replays.service_dead_feed_alerts(spark, awkward_dir), expected)


def test_alert_pages_include_historical_and_service_alerts(spark, awkward_dir):
    stored_alerts, request_rows = (
        brute_force.records(awkward_dir, f"alert_{name}")
        for name in ("log", "requests")
    )
    alerts = make_arrow_table(
        [*stored_alerts, *to_tuples(expected_alerts(awkward_dir))], ALERTS_SCHEMA
    )
    requests = make_arrow_table(
        [row._replace(request_ts=2**63 - 1) for row in request_rows],
        ALERT_REQUESTS_SCHEMA,
    )
    expected = run_reference_sql(
        "recent_alerts", awkward_dir, alert_log=alerts, alert_requests=requests
    )
    assert_same_table(
        replays.service_alert_pages(spark, awkward_dir, instalments=1), expected
    )


def test_quarantine_replay_recovers_only_messages_accepted_by_wider_filter(
    spark, data_dir
):
    expected = []
    for message, initial_result in decode_messages(data_dir):
        replay_result = brute_force.decode(message, any_depth=True)
        if isinstance(replay_result, str):
            expected.append(
                (
                    message.seq,
                    "quarantined",
                    replay_result,
                    *[None] * 5,
                    message.arrival_ts,
                )
            )
        else:
            outcome = "recovered" if isinstance(initial_result, str) else "loaded"
            expected.append((message.seq, outcome, None, *replay_result[1:]))
    assert {row[1] for row in expected} == {"loaded", "recovered", "quarantined"}
    actual = to_tuples(ingestion.replay_quarantine(spark, data_dir))
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_backfill_adds_missing_alerts_from_messages(spark, data_dir):
    stored_alerts = [tuple(row) for row in brute_force.records(data_dir, "alert_log")]
    missing_alerts = Counter(to_tuples(expected_alerts(data_dir))) - Counter(
        stored_alerts
    )
    history = detection.backfill_alert_history(spark, data_dir)
    assert_same_rows(history, [*stored_alerts, *missing_alerts.elements()])


def test_custom_filter_accepts_short_topics_and_fills_defaults(spark):
    messages = make_df(
        spark,
        [(1, "plant", b"{}", 7), (2, "plant/north", b'{"value": 2}', 8)],
        MESSAGES_SCHEMA,
    )
    assert_same_rows(
        decoding.get_accepted_readings(decoding.decode(messages, "plant/#")),
        [
            (1, "unknown", "default", "value", 0.0, 7, 7),
            (2, "unknown", "north", "value", 2.0, 8, 8),
        ],
    )


@pytest.mark.parametrize(
    ("topic_filter", "matched"),
    [
        ("#", {"a", "a/", "a/b", "a/b/c", "a.b", "/", "é ü/\\"}),
        ("a/#", {"a", "a/", "a/b", "a/b/c"}),
        ("+/+", {"a/", "a/b", "/", "é ü/\\"}),
        ("a.b", {"a.b"}),
        ("é ü/\\", {"é ü/\\"}),
        ("$SYS/+", {"$SYS/a"}),
    ],
)
def test_static_filters_match_expected_topics(spark, topic_filter, matched):
    names = ["a", "a/", "a/b", "a/b/c", "a.b", "/", "$SYS/a", "é ü/\\"]
    topics_df = make_df(spark, [(name,) for name in names], "topic STRING")
    actual = topics_df.filter(topics.matches(col("topic"), topic_filter))
    assert {row.topic for row in actual.collect()} == matched


@pytest.mark.parametrize("topic_filter", ["", "a/#/b", "a+", "a/b#", "++"])
def test_invalid_filters_are_rejected(topic_filter):
    with pytest.raises(ValueError, match="invalid topic filter"):
        topics.check_filter(topic_filter)
