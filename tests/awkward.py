"""A small edge-case dataset. All of the data, including the malformed payloads, is synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millwatch.plans.dataset import TABLES, table_path

# Groups above this size count as hot in tests, which gives slices of about a dozen rows.
HOT_ROWS = 200
START_TS = 1_741_650_900_000
LONG_MAX = 2**63 - 1

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
}
_DEVICES = [
    "turbine-0",
    "a|b",
    "a",
    "A",
    "a ",
    "\u00a0",
    "\uffee",
    "\U0001f527",
    'q"\\\n',
    "z:1",
]
_METRICS = {"temperature_c": 90.0, "current_a": 40.0, "vibration_mm_s": 6.5}
_BLANKS = [None, "", " ", "\t\u3000"]
_SITES = ["foundry-0", "foundry-0", "foundry-0", "Foundry-0", "mill"]

EDGE_CASE_PAYLOADS = [
    b"",
    b" \n",
    b"null",
    b"12.5",
    b'"text"',
    b"[1, {}]",
    b"1, 2",
    b'1,"end"',
    b"1]}",
    b"{bad",
    b"\xa2\x01\xfb",
    b'{"value": 1} x',
    b'{"value": 1}]}',
    b'{"value": 1},{"sentinel":"end"}]}',
    b'{"value": 1}{"value": 2}',
    b'{"value": 1,}',
    b"{'value': 1}",
    b'{"value": NaN}',
    b'{"value": 01}',
    b'{"note": "a\\qb"}',
    b'{"note": "a\tb"}',
    b'{"value": "7',
    b'{"value": 1e999}',
    b'{"value": "-1e999"}',
    b'{"value": "NaN"}',
    b'{"value": "-Infinity"}',
    b'{"value": "nan"}',
    b'{"value": "inf"}',
    b'{"value": "7d"}',
    b'{"value": "0x10"}',
    b'{"value": "true"}',
    b'{"value": true, "ts": true}',
    b'{"value": [3]}',
    b'{"value": -0.0}',
    b'{"value": "NaN", "value": 4}',
    b'{"value": 4, "value": null}',
    b'{"v\\u0061lue": 5, "Value": 6}',
    b'{"svalue": 5, "alue": 6, "entinel": "end"}',
    b'\n {"link": {"value": 9}, "value": "8.5e0", "unit": "\xb0C"}\n',
    b'{"site": 17, "deviceId": false, "metric": {"a": 1, "a": 2}}',
    b'{"site": "{a}", "deviceId": "x\\"y\\\\", "metric": " "}',
    b'{"site": null, "deviceId": [], "metric": "\\u00e9\xff"}',
    b'{"ts": 12.9}',
    b'{"ts": "1.7e12"}',
    b'{"ts": 0.9}',
    b'{"ts": -5}',
    b'{"ts": "soon"}',
    b'{"ts": "1e-999999999"}',
    b'{"ts": 9223372036854775807, "deviceId": "far"}',
    b'{"ts": 9223372036854775808}',
    b'{"ts": 1e30}',
]
EDGE_CASE_TOPICS = [
    "",
    "/",
    "telemetry",
    "telemetry///",
    "telemetry/ /d/m",
    "telemetry/s/d",
    "telemetry/s/d/m/",
    "telemetry/s/d/m\n",
    "telemetry/+/#/m",
    "Telemetry/s/d/m",
    "/telemetry/s/d",
    "$SYS/s/d/m",
    "x/y",
]
_TOPIC_FILTERS = [
    *(
        "telemetry/+/+/+",
        "telemetry/+/+/+",
        "#",
        "+",
        "+/+",
        "/#",
        "/",
        "telemetry/#",
        "$SYS/#",
    ),
    *(
        "telemetry/s/d/m/#",
        "telemetry//+/+",
        "telemetry/./d/m",
        "+/s/d/m",
        "x/y",
        "x/+/#",
    ),
    *("", "a/#/b", "a+/b", "a/b#", "##"),
]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    types = {
        column.split()[0]: _ARROW_TYPES[column.split()[1]]
        for column in schema.split(",")
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Any table missing from ``tables`` is written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(folder, name)
        )
    return str(folder)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every table, in random order."""
    rng = random.Random(seed)
    tables = {
        "readings": _generate_readings(rng),
        "messages": _generate_messages(rng),
        "alert_log": _generate_alerts(rng),
        "stats_snapshots": _generate_snapshots(rng),
        "stats_requests": [
            (
                n,
                _random_timestamp(rng),
                rng.choice([*_DEVICES, "?"]),
                rng.choice([None, "", *_METRICS]),
            )
            for n in range(80)
        ],
        "alert_requests": [
            (
                n,
                rng.choice(
                    [START_TS + 5_000 * rng.randrange(2_000), LONG_MAX, START_TS]
                ),
                rng.choice([*_BLANKS, *_DEVICES[:3], "?"]),
                rng.choice([*_BLANKS, "critical", "Warning", "INFO ", "cr\u0131tical"]),
                rng.choice([None, -1, 0, 3, 2**31 - 1]),
            )
            for n in range(60)
        ],
        "inspections": [
            (
                n,
                rng.choice(_DEVICES),
                rng.choice(list(_METRICS)),
                start := _random_timestamp(rng),
                start + rng.choice([60_000, 60_000, 60_000, 0, -5, 10**15]),
                rng.choice(
                    ["normal", "overheating", "overheating", "stuck", "Stuck", None]
                ),
            )
            for n in range(-10, 110)
        ],
        "detector_configs": [
            (1, "defaults", *[None] * 7),
            (2, "eager", 7_001, 92.5, 1, 1.7, 2, 4_000, 1_500),
            (3, "eager", 7_001, 92.5, 1, 1.7, 2, 4_000, 1_500),
            (4, "freezer", LONG_MAX, -5.0, 7, None, None, LONG_MAX, None),
            (5, "no run", None, None, 0, None, None, None, None),
            (6, "no limit", None, math.nan, None, None, None, None, None),
        ],
        "subscriptions": list(enumerate(_TOPIC_FILTERS)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: random.Random) -> int:
    return START_TS + 500 * rng.randrange(-20, 760)


def _generate_values(rng: random.Random, baseline: float):
    """Yield noise mixed with overheats, flatlines, signed zeros, spikes and invalid values."""
    while True:
        for _ in range(rng.randrange(40)):
            yield baseline + rng.gauss(0, 1)
        yield from rng.choice(
            [
                [100.0 + rng.random() * 9 for _ in range(rng.randrange(1, 40))],
                [101.0, 102.0, 100.0, 103.0],
                [baseline + 0.1] * rng.randrange(9, 45),
                [0.0] * 6 + [-0.0] * 11 + [None] * 5,
                [baseline + 0.5 * n for n in range(20)],
                [baseline * 3, math.nan, math.inf],
                [rng.choice([-999.0, 6553.5, 1e9])],
            ]
        )


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for i, device in enumerate(_DEVICES):
        for metric, baseline in _METRICS.items():
            is_hot = i < 2 and metric == "temperature_c"
            values = _generate_values(rng, baseline)
            site = rng.choice(_SITES)
            arrival_ts = START_TS
            end_ts = START_TS + rng.choice([360_000, 360_000, 290_000])
            while (
                arrival_ts := arrival_ts + 500 * rng.randrange(2 if is_hot else 12)
            ) <= end_ts:
                ts = arrival_ts - rng.choice(
                    [0] * 40 + [500, 3_000, 30_000, 60_000, 95_000]
                )
                if rng.random() < 0.03:
                    ts = rng.choice([None, 0, -1, arrival_ts // 1_000, arrival_ts + 1])
                if rng.random() < 0.02:
                    site = rng.choice([*_SITES, *_BLANKS])
                rows += [
                    (device, site, metric, next(values), ts, arrival_ts)
                ] * rng.choice([1] * 30 + [2])
                if rng.random() < (0.001 if is_hot else 0.01):
                    arrival_ts += rng.choice([30_000, 45_000, 70_000])
    rows += [
        (
            rng.choice(_BLANKS),
            "mill",
            rng.choice(_BLANKS),
            1.0,
            0,
            _random_timestamp(rng),
        )
        for _ in range(9)
    ]
    # Future timestamps, which stall a series' event-time clock temporarily or permanently.
    rows.append(
        ("a|b", "mill", "temperature_c", 91.0, START_TS + 250_000, START_TS + 100_000)
    )
    rows.append(("z:1", "mill", "temperature_c", 91.0, LONG_MAX, START_TS + 200_000))
    rows += [("far", "mill", "temperature_c", 101.0, LONG_MAX, START_TS + 1_000)] * 3
    # The recording ends exactly on a sweep boundary, with a row that cleaning drops.
    rows.append(("a", "mill", "rpm", math.nan, 1, START_TS + 400_000))
    # Arrival times mostly increase with seq, but are out of order around the second minute.
    rows.sort(
        key=lambda row: row[-1]
        + rng.randrange(15_000) * (60_000 < row[-1] - START_TS < 90_000)
    )
    return [(3 * n - 500, *row) for n, row in enumerate(rows)]


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for seq, device, site, metric, value, ts, arrival_ts in _generate_readings(rng):
        fields = {"value": value, "ts": ts}
        if rng.random() < 0.3:
            fields |= {
                "deviceId": device,
                "site": rng.choice([site, site, "elsewhere"]),
            }
        topic, payload = (
            f"telemetry/{site or ''}/{device}/{metric}",
            json.dumps(fields).encode(),
        )
        if metric == "temperature_c" or seq % 2:
            messages.append((seq, topic, payload, arrival_ts))
    edge_cases = [("telemetry/s/d/m", payload) for payload in EDGE_CASE_PAYLOADS]
    edge_cases += [(topic, b'{"site": "s"}') for topic in EDGE_CASE_TOPICS]
    sampled = rng.sample(messages, len(edge_cases))
    return messages + [
        (seq + 1, *message, arrival_ts)
        for (seq, _, _, arrival_ts), message in zip(sampled, edge_cases)
    ]


def _generate_alerts(rng: random.Random) -> list[tuple]:
    def make_alert(
        device: str, pattern: str, ts: int, site: str | None = None
    ) -> tuple:
        value = rng.choice(
            [0.0, 101.5, 101.5, 99.0, 1e-7, math.nan, math.inf, -math.inf]
        )
        return (
            rng.choice([f"{device}:{pattern}:{ts}"] * 9 + ["edited"]),
            device,
            site or rng.choice(_SITES),
            rng.choice(["temperature_c"] * 5 + ["rpm"]),
            pattern,
            rng.choice(
                ["CRITICAL", "CRITICAL", "WARNING", "critical", "", "cr\u0131tical"]
            ),
            value,
            rng.choice([100.0, 100.0, math.nan]),
            rng.choice([0, 3]),
            99.0,
            ts,
        )

    patterns = ["OVERHEAT", "FLATLINE", "SPIKE", "DROPOUT", "Dropout", "\u017fpike", ""]
    rows = [
        make_alert("turbine-0", "SPIKE", START_TS + 5_000 * rng.randrange(2_500))
        for _ in range(600)
    ]
    rows += [
        make_alert(
            rng.choice([*_DEVICES, ""]),
            rng.choice(patterns),
            START_TS + 5_000 * rng.randrange(3_000),
        )
        for _ in range(300)
    ]
    rows += [
        make_alert("a", "SPIKE", ts)
        for ts in (-1, 0, -(10**15), 10**15, -62135596800000, LONG_MAX)
    ]
    # Simultaneous outages: along a chain of devices, in small groups and across most of a site.
    fleet = [f"fan-{n}" for n in range(80)]
    chain = [f"pump-{n}" for n in rng.sample(range(20), 20)]
    outages = [chain[n : n + 2] for n in range(19)] * 2
    outages += [
        rng.sample(fleet[:12] + fleet[70:], size) for size in (2, 3, 5, 9, 12) * 2
    ]
    outages += [rng.sample(fleet[:72], 66) for _ in range(2)]
    for i, devices in enumerate(outages):
        onset = START_TS - 100_000 * i
        rows += [make_alert(device, "DROPOUT", onset, "yard") for device in devices]
        rows += [
            make_alert(device, "DROPOUT", onset + rng.choice([0, 15_000, 15_001]))
            for device in devices[:3]
        ]
    return rows + rng.sample(rows, 60)


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    rows = [
        (
            n,
            START_TS - 1_000 * rng.randrange(3),
            rng.choice([*_DEVICES[:3], "retired", "gone", " "]),
            rng.choice(_SITES),
            rng.choice(list(_METRICS)),
            *(n, 1.005, 0.0, math.nan, 0.5, 30_000),
            rng.choice([0, -1, START_TS, START_TS + 370_000, START_TS + 369_999]),
            rng.random() < 0.5,
        )
        for n in range(70)
    ]
    return rows + rows[:5]
