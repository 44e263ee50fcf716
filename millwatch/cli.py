"""Run a job or a query from the command line. ``--help`` lists them."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.topics import check_filter
from millwatch.jobs import detecting, loading, serving, upkeep
from millwatch.plans.catalog import QUERIES
from millwatch.session import build_session
from millwatch.settings import DetectorSettings
from millwatch.sources.tables import write_table
from millwatch.streaming import (
    detector,
    handover,
    ingest,
    live_alerts,
    live_readings,
    monitor,
    service,
    silence,
)
from millwatch.streaming.feed import Feed, StreamingJob
from millwatch.workspace import freeing_work_tables


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query, and write its result or show the first rows."""
    result_df = QUERIES[name](spark, data_dir)
    if output:
        write_table(result_df, output)
    else:
        result_df.show(truncate=False)


# Read-only commands whose results are printed to the console.
_READ_COMMANDS: dict[str, Callable] = {
    "alerts": serving.alert_page,
    "dashboard": monitor.read_dashboard,
    "status": monitor.read_status,
    "devices": monitor.read_devices,
    "series": monitor.read_series,
    "counters": detector.read_counters,
}
COMMANDS: dict[str, Callable] = {
    "query": run_query,
    **_READ_COMMANDS,
    "load-readings": loading.load_readings,
    "load-messages": loading.load_messages,
    "replay-quarantine": loading.replay_quarantine,
    "detect": detecting.detect_table,
    "detect-new": detecting.detect_new,
    "backfill": detecting.backfill,
    "refresh-devices": upkeep.refresh_device_table,
    "roll-up": upkeep.roll_up_minutes,
    "trim": upkeep.trim_live_alerts,
    "compact": upkeep.compact_history,
    "hand-over": handover.hand_over,
    "go-live": handover.go_live,
    "stream-service": service.start_service,
    "stream-ingest": ingest.start_ingest,
    "stream-patterns": detector.start_pattern_detection,
    "stream-counters": detector.start_counters,
    "stream-sweeps": silence.start_sweeps,
    "stream-watch": silence.start_wall_clock_watch,
    "stream-devices": live_readings.start_device_stats,
    "stream-site-windows": live_readings.start_site_windows,
    "stream-confirmations": live_readings.start_confirmations,
    "stream-incidents": live_alerts.start_incidents,
    "stream-device-feeds": live_alerts.start_device_feeds,
    "stream-retention": live_alerts.start_retention,
}

# Parameters with these names are dataclasses, built from one CLI option per field.
_OPTION_GROUPS = {"settings": DetectorSettings, "feed": Feed}
_TYPES = {"int": int, "float": float, "str": str}
_MAX_DISPLAY_ROWS = 500


def main(argv: Sequence[str] | None = None) -> None:
    """Parse and validate the arguments before starting Spark, then run the command."""
    parser = _parser()
    arguments = vars(parser.parse_args(argv))
    command = COMMANDS[arguments.pop("command")]
    try:
        for name in _OPTION_GROUPS.keys() & inspect.signature(command).parameters:
            cls = _OPTION_GROUPS[name]
            arguments[name] = cls(
                **{f.name: arguments.pop(f.name) for f in fields(cls)}
            )
        if "topic_filter" in arguments:
            check_filter(arguments["topic_filter"])
    except ValueError as exc:
        parser.error(str(exc))
    with freeing_work_tables():
        _run(command, arguments)


def _run(command: Callable, arguments: dict) -> None:
    result = command(build_session(), **arguments)
    if isinstance(result, (StreamingQuery, StreamingJob)):
        result.awaitTermination()
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif command in _READ_COMMANDS.values():
        sort_by = [name for name in ("section", "position") if name in result.columns]
        (result.orderBy(*sort_by) if sort_by else result).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millwatch")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add a CLI option for each parameter of ``target``, using its type and default."""
    for name, parameter in inspect.signature(target).parameters.items():
        if name in _OPTION_GROUPS:
            _add_options(parser, _OPTION_GROUPS[name])
        elif name == "clock":
            parser.add_argument(
                "--feed-time",
                dest=name,
                action="store_const",
                const=None,
                default=parameter.default,
                help="sweep by the feed's arrival times alone, not by the wall clock",
            )
        elif parameter.annotation == "bool":
            parser.add_argument(f"--{name.replace('_', '-')}", action="store_true")
        elif name != "spark":
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_TYPES[parameter.annotation.split()[0]],
                choices=sorted(QUERIES) if name == "name" else None,
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )
