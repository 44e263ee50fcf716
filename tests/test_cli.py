"""Tests for the command-line interface."""

import pytest

from millwatch.cli import COMMANDS, main
from millwatch.streaming.live_alerts import device_feeds_table
from tests import frames


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert command in capsys.readouterr().out


def test_detect_accepts_paths_and_settings(spark, tmp_path):
    frames.readings(spark, pump=[60, float("nan"), 61]).write.parquet(
        f"{tmp_path}/source"
    )
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("source", "output", "quarantine")
    ]
    main(["detect", *path_args, "--overheat-threshold=50", "--overheat-consecutive=2"])
    assert [
        row.alert_id for row in spark.read.parquet(f"{tmp_path}/output").collect()
    ] == ["pump:OVERHEAT:3000"]
    assert [
        row.seq for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    ] == [1]


def test_stream_without_trigger_interval_processes_available_data_and_exits(
    spark, tmp_path
):
    alerts = frames.alerts(spark, [frames.make_alert("pump", ts) for ts in (1, 2)])
    alerts.write.json(f"{tmp_path}/folder")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("folder", "table", "checkpoint")
    ]
    main(
        [
            "stream-device-feeds",
            *path_args,
            "--count=1",
            "--max-files=1",
            "--format=json",
        ]
    )
    assert [
        row.ts
        for row in device_feeds_table(spark, f"{tmp_path}/table").read().collect()
    ] == [2]


def test_invalid_settings_are_rejected_before_reading_input(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "detect",
                "--source=none",
                "--output=none",
                "--quarantine=none",
                "--window-millis=0",
            ]
        )
    assert "window_millis must be positive" in capsys.readouterr().err
