"""Compare recurrences, iterative algorithms, searches and sketches against brute-force results."""

from __future__ import annotations

import math
import random
import statistics
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from millwatch.models.per_machine import detect_multivariate_anomalies
from millwatch.operators import causes
from millwatch.operators.baselines import sigma_clip
from millwatch.plans import analysis, fleet, history, learning
from millwatch.primitives.neighbours import find_nearest_neighbours
from millwatch.schemas import READINGS_SCHEMA
from tests import frames
from tests.brute_force import clean_readings, group_by, records, series_in_event_time
from tests.checking import assert_same_rows, run_reference_sql, to_tuples
from tests.frames import groups_cut_above


def sample(reading):
    return reading.seq, reading.device_id, reading.metric, reading.ts, reading.value


def test_exponential_smoothing_matches_brute_force(spark, data_dir):
    expected = []
    for series in series_in_event_time(data_dir).values():
        level = series[0].value
        for reading in series:
            level = 0.1 * reading.value + 0.9 * level
            expected.append((*sample(reading), level))
    assert_same_rows(analysis.smooth_readings(spark, data_dir), expected)


def test_cusum_drift_alerts_match_brute_force(spark, data_dir):
    expected = []
    for series in series_in_event_time(data_dir).values():
        values = [r.value for r in series]
        mean = statistics.fmean(values)
        stddev = statistics.pstdev(values)
        sums = {"up": 0, "down": 0}
        for reading in series if stddev > 1e-9 else []:
            z = (reading.value - mean) / stddev
            sums = {
                "up": max(0, sums["up"] + z - 1),
                "down": max(0, sums["down"] - z - 1),
            }
            if sums[direction := max(sums, key=sums.get)] > 10:
                expected.append((*sample(reading), direction, sums[direction]))
                sums = {"up": 0, "down": 0}
    assert expected
    assert_same_rows(analysis.drift_alerts(spark, data_dir), expected)


def test_deadband_compression_matches_brute_force(spark, data_dir):
    segments = []
    for first, *rest in series_in_event_time(data_dir).values():
        segments.append([first])
        for reading in rest:
            last_archived = segments[-1][0]
            exceeds_deadband = abs(reading.value - last_archived.value) > 0.05 * abs(
                last_archived.value
            )
            if exceeds_deadband or reading.ts - last_archived.ts >= 30_000:
                segments.append([])
            segments[-1].append(reading)
    expected = [(*sample(segment[0]), len(segment)) for segment in segments]
    assert_same_rows(analysis.deadband_archive(spark, data_dir), expected)


def test_alert_cooldown_matches_brute_force(spark, data_dir):
    alerts = run_reference_sql("canonical_alerts", data_dir).select(
        ["device_id", "metric", "pattern", "ts"]
    )
    windows = []
    for alert in sorted(to_tuples(alerts)):
        last_notified = windows[-1][0] if windows else ()
        if last_notified[:3] != alert[:3] or alert[3] - last_notified[3] >= 300_000:
            windows.append([])
        windows[-1].append(alert)
    expected = [(*window[0], len(window), window[-1][3]) for window in windows]
    assert_same_rows(history.alert_cooldown(spark, data_dir), expected)


def clipped_stats(values):
    retained, iterations = values, 0
    while (stddev := statistics.pstdev(retained)) > 1e-9:
        mean = statistics.fmean(retained)
        inliers = [
            value for value in retained if abs(value - mean) / stddev <= 3 + 1e-9
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return len(values), len(retained), iterations, statistics.fmean(retained), stddev


def test_clipped_baselines_match_brute_force(spark, data_dir):
    keyed_series = series_in_event_time(data_dir).items()
    expected = [
        (*key, *clipped_stats([r.value for r in series]))
        for key, series in keyed_series
    ]
    assert_same_rows(analysis.clipped_baselines(spark, data_dir), expected)


def test_sigma_clip_trims_both_tails_across_slices(spark):
    rng = random.Random(8)
    values = [rng.choice([-1, 1]) * rng.lognormvariate(0, 1.6) for _ in range(600)]
    with groups_cut_above(spark, 400):
        baseline = sigma_clip(frames.readings(spark, wild=values))
    assert_same_rows(baseline, [("wild", "temperature_c", *clipped_stats(values))])


def test_change_points_match_brute_force(spark, data_dir):
    def sse(points):
        return np.var([point[3] for point in points]) * len(points)

    def split_segments(points, penalty):
        splits = range(3, len(points) - 2)
        gains = [
            sse(points) - sse(points[:split]) - sse(points[split:]) for split in splits
        ]
        if not gains or max(gains) <= penalty:
            return [points]
        split = splits[int(np.argmax(gains))]
        return split_segments(points[:split], penalty) + split_segments(
            points[split:], penalty
        )

    expected = []
    means = sorted(to_tuples(run_reference_sql("bucket_means", data_dir)))
    for key, points in group_by(means, lambda p: p[:2]).items():
        variance = sse(points) / len(points)
        penalty = 2 * variance * math.log(len(points)) if variance > 1e-12 else math.inf
        for segment in split_segments(points, penalty):
            expected.append(
                (
                    *key,
                    segment[0][2],
                    segment[-1][2],
                    len(segment),
                    statistics.fmean(p[3] for p in segment),
                )
            )
    assert_same_rows(analysis.change_points(spark, data_dir), expected)


def test_mahalanobis_scores_match_brute_force(spark, data_dir):
    expected = []
    complete = [
        point
        for point in to_tuples(run_reference_sql("machine_buckets", data_dir))
        if None not in point
    ]
    for points in group_by(complete, lambda point: point[0]).values():
        vectors = np.array([point[2:] for point in points])
        deviations = vectors - vectors.mean(axis=0)
        inv_cov = np.linalg.inv(
            deviations.T @ deviations / len(points) + 1e-4 * np.eye(3)
        )
        scored = [
            (*point, float(d @ inv_cov @ d)) for point, d in zip(points, deviations)
        ]
        expected += [row for row in scored if row[-1] > 11.34 and len(points) >= 20]
    assert expected
    assert_same_rows(learning.multivariate_anomalies(spark, data_dir), expected)


def test_multivariate_detection_requires_twenty_points_per_machine(spark):
    rows = [
        (0, f"m{n_points}", "s", metric, float(bucket == 3), 10_000 * bucket, 0)
        for n_points in (19, 20)
        for bucket in range(n_points)
        for metric in ("temperature_c", "current_a", "vibration_mm_s")
    ]
    anomalies = detect_multivariate_anomalies(
        frames.make_df(spark, rows, READINGS_SCHEMA)
    )
    assert to_tuples(anomalies.select("device_id", "bucket_ts")) == [("m20", 30_000)]


def test_similar_intervals_are_exact_nearest_neighbours(spark, data_dir):
    def build_vector(series, start):
        buckets = group_by(series, lambda r: (r.ts - start) // 10_000)
        means = [
            statistics.fmean(r.value for r in buckets[i])
            for i in range(6)
            if i in buckets
        ]
        return np.array(means) - np.mean(means) if len(means) == 6 else None

    series_by_key = series_in_event_time(data_dir)
    minute_vectors = {
        (*key, minute): vector
        for key, series in series_by_key.items()
        for minute, readings in group_by(
            series, lambda r: r.ts // 60_000 * 60_000
        ).items()
        if (vector := build_vector(readings, minute)) is not None
    }
    matches = group_by(
        sorted(to_tuples(analysis.similar_intervals(spark, data_dir))),
        lambda row: row[0],
    )
    assert matches
    for probe in records(data_dir, "inspections"):
        vector = build_vector(
            series_by_key.get((probe.device_id, probe.metric), []), probe.start_ts
        )
        distances = {
            (device, minute): float(np.linalg.norm(candidate - vector))
            for (device, metric, minute), candidate in minute_vectors.items()
            if probe.verdict == "overheating" and vector is not None
            if metric == probe.metric and device != probe.device_id
        }
        rows = matches.get(probe.inspection_id, [])
        assert [row[1] for row in rows] == list(
            range(1, len({row[2:4] for row in rows}) + 1)
        )
        assert [row[4] for row in rows] == pytest.approx(
            sorted(distances.values())[:5], 1e-12, 1e-9
        )
        assert [row[4] for row in rows] == pytest.approx(
            [distances[row[2:4]] for row in rows], 1e-12, 1e-9
        )


def test_neighbour_search_is_exact_across_many_cells(spark):
    rng = random.Random(3)

    def make_points(count):
        return [
            (
                rng.choice(["common"] * 200 + ["rare"]),
                rng.choice("aaabcd"),
                point_id,
                rng.choice(
                    [
                        [0.0] * 4,
                        [rng.gauss(0, 10 ** rng.randrange(3)) for _ in range(4)],
                    ]
                ),
            )
            for point_id in range(count)
        ]

    probes = [*make_points(200), ("rare", "a", -1, [1.0] * 4)]
    candidates = make_points(1_000)
    schema = "kind STRING, owner STRING, id BIGINT, vector ARRAY<DOUBLE>"
    dfs = (spark.createDataFrame(rows, schema) for rows in (probes, candidates))
    expected = []
    for kind, owner, point_id, vector in probes:
        distances = sorted(
            math.dist(vector, c[3])
            for c in candidates
            if c[0] == kind and c[1] != owner
        )
        expected += [(point_id, *ranked) for ranked in enumerate(distances[:5], 1)]
    assert_same_rows(
        find_nearest_neighbours(*dfs, count=5, cell_rows=16).drop("owner", "id"),
        expected,
    )


def test_root_cause_scores_match_brute_force(spark, data_dir):
    expected = []
    for site, alerts in group_by(
        records(data_dir, "alert_log"), lambda a: a.site
    ).items():
        bursts = []
        for alert in sorted(alerts, key=lambda a: a.ts):
            if not bursts or alert.ts - bursts[-1][-1].ts > 300_000:
                bursts.append([])
            bursts[-1].append(alert)
        for burst in bursts:
            devices = group_by(burst, lambda a: a.device_id)
            onset_groups = sorted(
                group_by(
                    devices.values(), lambda device_alerts: device_alerts[0].ts
                ).items(),
                reverse=True,
            )
            carried_score = 0.0
            for (onset, group), (prev_onset, _) in zip(
                onset_groups, [*onset_groups[1:], (-math.inf, None)]
            ):
                carried_score += len(group) / len(devices)
                group_score = carried_score * (
                    1 - 0.85 * math.exp((prev_onset - onset) / 300_000)
                )
                carried_score -= group_score
                for device_alerts in group if len(devices) >= 2 else []:
                    score = group_score * len(device_alerts) / sum(map(len, group))
                    expected.append(
                        (
                            site,
                            burst[0].ts,
                            len(devices),
                            device_alerts[0].device_id,
                            onset,
                            len(device_alerts),
                            score,
                        )
                    )
    ranking = to_tuples(history.root_cause_ranking(spark, data_dir))
    assert_same_rows([row[:3] + row[4:] for row in ranking], expected)
    for rows in group_by(sorted(ranking), lambda row: row[:2]).values():
        scores = [row[-1] for row in rows]
        assert [row[3] for row in rows] == list(range(1, len(rows) + 1))
        assert scores == sorted(scores, reverse=True) and sum(scores) == pytest.approx(
            1
        )


def test_cascade_origin_outranks_earlier_unrelated_alert(spark):
    onsets = [
        ("stray", 0),
        ("feeder", 290_000),
        *((f"fed-{n}", 291_000 + n // 3) for n in range(6)),
    ]
    ranking = causes.rank_root_causes(
        frames.alerts(spark, (frames.make_alert(*onset) for onset in onsets))
    )
    assert ranking.filter("position = 1").first().device_id == "feeder"


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = group_by(clean_readings(data_dir), lambda r: (r.site, r.metric))
    estimates = to_tuples(fleet.approx_value_quantiles(spark, data_dir))
    assert {row[:3] for row in estimates} == {
        (*key, len(rows)) for key, rows in groups.items()
    }
    for site, metric, count, *quantiles in estimates:
        values = sorted(r.value for r in groups[site, metric])
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert max_rank >= math.floor((probability - 0.005) * count)
            assert min_rank <= math.ceil((probability + 0.005) * count)


def test_approx_distinct_counts_are_within_tolerance_at_each_rollup_level(
    spark, data_dir
):
    readings, groups = clean_readings(data_dir), {}
    for key_fn in (
        lambda r: (2, r.site, r.arrival_ts // 60_000 * 60_000),
        lambda r: (1, r.site, None),
        lambda r: (0, None, None),
    ):
        groups |= group_by(readings, key_fn)
    estimates = to_tuples(fleet.approx_active_keys(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in estimates],
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for row in estimates:
        assert row[4] == pytest.approx(
            len({(r.device_id, r.metric) for r in groups[row[:3]]}), rel=0.05, abs=1
        )
