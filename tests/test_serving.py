"""Tests for alert history pages, including bounds on rows scanned and shuffled."""

from __future__ import annotations

from collections.abc import Iterator
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from millwatch.jobs import serving
from millwatch.operators import alert_feed
from millwatch.schemas import ALERT_REQUESTS_SCHEMA
from millwatch.sources.history import AlertHistory
from millwatch.sources.tables import write_table
from tests import frames
from tests.checking import assert_same_rows, to_tuples

ALERT_COUNT = 200_000
SEVERITIES = (
    "array('CRITICAL', 'WARNING', 'WARNING', 'warning', 'INFO', 'Critical ', 'WARNING')"
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    """Write two days of alerts for 500 devices plus one single-alert device and return the path."""
    path = str(tmp_path_factory.mktemp("history"))
    alerts = spark.range(ALERT_COUNT).selectExpr(
        "string(id) AS alert_id",
        "IF(id = 7, 'm250-quiet', concat('m', id % 500)) AS device_id",
        "'north' AS site",
        "'rpm' AS metric",
        "'SPIKE' AS pattern",
        f"{SEVERITIES}[int(id % 7)] AS severity",
        "-0D AS trigger_value",
        "1D AS threshold",
        "1 AS consecutive_count",
        "0D AS window_mean",
        "id * 800 AS ts",
    )
    AlertHistory(spark, path).append(alerts)
    return path


def collect_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute the query and return the metric for each physical operator of the given class."""

    def find_nodes(plan) -> Iterator:
        class_name = plan.getClass().getSimpleName()
        if class_name == operator:
            yield plan
        if class_name == "AdaptiveSparkPlanExec":
            yield from find_nodes(plan.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from find_nodes(plan.plan())
        for i in range(plan.children().size()):
            yield from find_nodes(plan.children().apply(i))

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return [node.metrics().apply(metric).value() for node in find_nodes(plan)]


@pytest.mark.parametrize(
    ("device", "found", "most_read"),
    [
        ("m250-unknown", 0, 0),
        ("m250-quiet", 1, ALERT_COUNT // 100),
        ("m250", 400, ALERT_COUNT // 10),
    ],
)
def test_device_filter_skips_most_history_rows(spark, store, device, found, most_read):
    alerts = AlertHistory(spark, store).matching(device)
    (rows_scanned,) = collect_operator_metrics(
        alerts, "FileSourceScanExec", "numOutputRows"
    )
    assert found <= rows_scanned <= most_read
    assert serving.alert_page(spark, store, device, limit=500).count() == found


@pytest.mark.parametrize(
    ("severity", "spellings", "sevenths_read"),
    [
        ("critical", {"CRITICAL"}, 1),
        ("Warning", {"WARNING", "warning"}, 4),
        ("info", {"INFO"}, 2),
    ],
)
def test_severity_filter_prunes_partitions_and_preserves_case(
    spark, store, severity, spellings, sevenths_read, capsys
):
    alerts = (
        AlertHistory(spark, store)
        .matching(severity=severity)
        .select("severity")
        .distinct()
    )
    (rows_scanned,) = collect_operator_metrics(
        alerts, "FileSourceScanExec", "numOutputRows"
    )
    assert rows_scanned == pytest.approx(ALERT_COUNT * sevenths_read / 7, abs=7)
    assert {row.severity for row in alerts.collect()} == spellings
    alerts.explain("formatted")
    assert (
        "severity_key"
        in capsys.readouterr().out.split("PartitionFilters")[1].splitlines()[0]
    )


def test_shuffles_only_top_rows_of_each_requested_feed(spark, store):
    request_args = [
        (None, None, 3),
        (" ", "warning", 9_999),
        ("m1", "critical ", None),
        ("?", None, 0),
    ]
    requests = frames.make_df(
        spark,
        [(n, 0, *args) for n, args in enumerate(request_args)],
        ALERT_REQUESTS_SCHEMA,
    )
    pages = serving.alert_pages(spark, store, requests)
    file_count = len(AlertHistory(spark, store).read().inputFiles())
    rows_shuffled = collect_operator_metrics(
        pages, "ShuffleExchangeExec", "shuffleRecordsWritten"
    )
    assert (
        max(rows_shuffled)
        <= 2 * 500 * file_count + ALERT_COUNT // 500
        < ALERT_COUNT // 10
    )
    alerts = AlertHistory(spark, store).read()
    expected = [
        (n, *row)
        for n, args in enumerate(request_args)
        for row in to_tuples(alert_feed.get_recent_alerts(alerts, *args))
    ]
    assert_same_rows(pages, expected)
    assert {repr(row.trigger_value) for row in pages.collect()} == {"-0.0"}


def test_as_of_pages_sort_only_requested_feeds(spark, store, monkeypatch):
    sort_spy = Mock(wraps=alert_feed.in_slices)
    monkeypatch.setattr(alert_feed, "in_slices", sort_spy)
    alerts = AlertHistory(spark, store).read().filter("ts < 4000000")
    requests = frames.make_df(
        spark, [(0, 900_000, "m1", None, 2)], ALERT_REQUESTS_SCHEMA
    )
    pages = alert_feed.get_pages_as_of_request(requests, alerts)
    assert_same_rows(pages.select("position", "alert_id"), [(1, "1001"), (2, "501")])
    assert sort_spy.call_args.args[0].filter("is_alert").count() == 10


def write_full_page_requests(spark, base_dir, count: int) -> DataFrame:
    rows = [(n, 10**9, f"m{n % 5}", None, 500) for n in range(count)]
    return write_table(
        frames.make_df(spark, rows, ALERT_REQUESTS_SCHEMA).coalesce(1),
        f"{base_dir}/requests",
    )


def test_pages_for_many_requests_are_not_broadcast(spark, store, tmp_path):
    pages = serving.alert_pages(
        spark, store, write_full_page_requests(spark, tmp_path, 100)
    )
    assert (
        max(collect_operator_metrics(pages, "BroadcastExchangeExec", "numOutputRows"))
        == 5
    )
    assert pages.count() == 100 * 400
