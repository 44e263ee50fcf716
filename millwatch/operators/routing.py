"""Route broker messages to subscriptions and find high-volume topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    when,
)

from millwatch.functions import topics


def find_invalid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions with a malformed topic filter. These never match a message."""
    return subscriptions.filter(~topics.is_valid_filter(col("topic_filter")))


def route_messages(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one (subscription_id, seq, topic) row per message and matching subscription.

    Filters have few distinct *shapes*, such as ``x/+/x/#``, regardless of subscriber count. At most
    one filter per shape can match a topic, so building it as a join key makes routing an equi-join.
    """
    valid_subscriptions = subscriptions.filter(
        topics.is_valid_filter(col("topic_filter"))
    ).withColumn(
        "shape", regexp_replace("topic_filter", "(?<![^/])[^/+#]*+(?![^/])", "x")
    )
    # There are at most 2^depth shapes.
    shapes = sorted(valid_subscriptions.agg(collect_set("shape")).first()[0])
    filters = array(
        *(_build_topic_filter(col("levels"), shape) for shape in shapes)
    ).cast("ARRAY<STRING>")
    shape_index = array_position(lit(shapes).cast("ARRAY<STRING>"), col("shape")) - 1
    return (
        messages.withColumn("levels", topics.levels(col("topic")))
        .select(
            "seq", "topic", posexplode_outer(filters).alias("shape", "topic_filter")
        )
        .join(
            valid_subscriptions.withColumn("shape", shape_index),
            ["shape", "topic_filter"],
        )
        .select("subscription_id", "seq", "topic")
    )


def _build_topic_filter(levels: Column, shape: str) -> Column:
    """Build the filter with this ``shape`` that matches a topic's ``levels``, or null if none can."""
    tokens = shape.split("/")
    is_match = (
        size(levels) >= len(tokens) - 1
        if tokens[-1] == "#"
        else size(levels) == len(tokens)
    )
    if tokens[0] != "x":
        is_match &= ~get(levels, 0).startswith("$")
    parts = (
        get(levels, i) if token == "x" else lit(token) for i, token in enumerate(tokens)
    )
    return when(is_match, concat_ws("/", *parts))


def find_frequent_topics(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return topics with at least ``min_share`` of all messages, with their count and the total.

    A fixed-size frequent-items sketch selects candidates and a second pass counts only those,
    so shuffle size does not grow with topic cardinality.
    """
    candidates = messages.freqItems(["topic"], min_share / 2).first()[0]
    candidate = when(col("topic").isin(candidates), col("topic")).alias("topic")
    return (
        messages.groupBy(candidate)
        .agg(count("*").alias("messages"))
        .withColumn("total", messages.agg(count("*")).scalar())
        .filter(
            col("topic").isNotNull() & (col("messages") / col("total") >= min_share)
        )
    )
