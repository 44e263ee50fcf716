"""Co-failure and root cause analysis of alerts across devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bitwise_not,
    col,
    count,
    desc,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    xxhash64,
    zeroifnull,
)

from millwatch.functions.numbers import floor_div
from millwatch.operators.alert_reports import normalize_alerts
from millwatch.operators.incidents import INCIDENT_GAP_MILLIS, outage_gap_millis
from millwatch.primitives import scans
from millwatch.primitives.components import connected_components
from millwatch.primitives.joins import join_aggregates
from millwatch.primitives.recurrence import with_linear_recurrence
from millwatch.primitives.sessions import aggregate_by_cell, with_session
from millwatch.primitives.slices import SkewProfile
from millwatch.schemas import DROPOUT
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings
from millwatch.workspace import as_work_table, materialize

# Size ratio between consecutive tiers. Events in the same tier are matched together.
_TIER_RATIO = 8.0


def find_cofailure_groups(
    alerts: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group devices that repeatedly drop out together, e.g. on a shared gateway or power feed.

    An *event* is a site and a sweep at which outages began. Two devices are linked if they share
    events at two or more timestamps, and a group is a connected component. Returns each linked
    device with its ``group_id`` (minimum device ID), ``group_size`` and count of direct ``links``.
    """
    events = as_work_table(_find_shared_events(alerts, outage_gap_millis(settings)))
    members = _assign_cohorts(events)
    cohorts = members.groupBy("tier", "fingerprint").agg(
        F.min("device_id").alias("leader"),
        count("*").alias("devices"),
        F.max("events").alias("events"),
    )
    cohort_links = as_work_table(_link_cohorts(as_work_table(cohorts), events))
    link_counts = cohort_links.groupBy("tier", "fingerprint", "leader").agg(
        F.sum("partners").alias("links")
    )
    linked_devices = as_work_table(
        join_aggregates(members, link_counts, ["tier", "fingerprint"])
    )
    edges = linked_devices.select("device_id", "leader").union(
        cohort_links.select("leader", "other_leader")
    )
    groups = connected_components(edges.toDF("a", "b")).toDF("device_id", "group_id")
    group_sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return (
        join_aggregates(groups, group_sizes, ["group_id"])
        .join(
            linked_devices.groupBy("device_id").agg(F.sum("links").alias("links")),
            "device_id",
        )
        .select("device_id", "group_id", "group_size", "links")
    )


def _find_shared_events(alerts: DataFrame, gap: int) -> DataFrame:
    """Return each device's multi-device events, with a log-scale size ``tier``."""
    dropouts = normalize_alerts(alerts).filter(col("pattern") == DROPOUT)
    onsets = (
        with_session(
            aggregate_by_cell(dropouts, ["device_id", "site"], gap), ["device_id"], gap
        )
        .filter(col("start_ts") == col("session"))
        .select("device_id", "site", col("start_ts").alias("ts"))
    )
    event_sizes = onsets.groupBy("site", "ts").count().filter(col("count") > 1)
    tiers = event_sizes.select(
        "site", "ts", floor(log(_TIER_RATIO, "count")).alias("tier")
    )
    return join_aggregates(onsets, tiers, ["site", "ts"])


def _assign_cohorts(events: DataFrame) -> DataFrame:
    """Compute the count and 128-bit ``fingerprint`` of each device's events at or above each tier.

    Devices with the same set of such events form a *cohort*. For example, all devices affected by
    two site-wide outages form one cohort in the top tier, even if their smaller events differ,
    and are never compared pairwise.
    """
    hashes = {
        f"half{seed}": bit_xor(xxhash64(lit(seed), "site", "ts")) for seed in (0, 1)
    }
    tier_window = Window.partitionBy("device_id").orderBy(desc("tier"))
    fingerprint = struct(
        *(bit_xor(name).over(tier_window).alias(name) for name in hashes)
    )
    return (
        events.groupBy("device_id", "tier")
        .agg(
            count("*").alias("events"),
            *(expr.alias(name) for name, expr in hashes.items()),
        )
        .withColumns(
            {"events": F.sum("events").over(tier_window), "fingerprint": fingerprint}
        )
        .drop(*hashes)
    )


def _meetings(cohorts: DataFrame, events: DataFrame) -> DataFrame:
    """Return each ``cohort`` with the blocking keys (``meeting``) used to find candidate pairs.

    A blocking key is an event in the cohort's tier. Since a link requires two events, large blocks
    are subdivided by each additional event of their cohorts whenever that yields fewer pairs.
    """
    event_keys = ["site", "ts"]
    cohort = struct("events", "leader", "devices", "fingerprint")
    blocks = events.withColumnRenamed("device_id", "leader").join(
        cohorts, ["leader", "tier"]
    )
    block_sizes = blocks.groupBy(*event_keys).agg(
        (count("*") ** 2).alias("pairs"), F.expr("sum(events) rows")
    )
    second_events = events.selectExpr(
        "device_id AS leader", "struct(site, ts, tier) AS second"
    )
    subblocks = as_work_table(
        join_aggregates(
            blocks, block_sizes.filter("rows < pairs").drop("rows"), event_keys
        )
        .join(second_events, "leader")
        .filter("second.tier >= tier AND second.ts != ts")
    )
    subblock_sizes = (
        subblocks.groupBy(*event_keys, "pairs", "second")
        .count()
        .groupBy(*event_keys, "pairs")
    )
    blocks_to_split = subblock_sizes.agg(
        F.sum(col("count") ** 2).alias("fewer")
    ).filter("fewer < pairs")
    keyed_cohorts = join_aggregates(
        subblocks, blocks_to_split, event_keys, "semi"
    ).unionByName(
        join_aggregates(blocks, blocks_to_split, event_keys, "anti"),
        allowMissingColumns=True,
    )
    return keyed_cohorts.select(
        "tier", struct(*event_keys, "second").alias("meeting"), cohort.alias("cohort")
    )


def _link_cohorts(cohorts: DataFrame, events: DataFrame) -> DataFrame:
    """Return linked cohort pairs, with each member's number of ``partners`` in the other cohort.

    A device pair is counted in only one tier: the highest at or above which it shares enough events.
    """
    keyed_cohorts = as_work_table(_meetings(cohorts, events))
    left, right = (
        keyed_cohorts.withColumnRenamed("cohort", side) for side in ("one", "other")
    )
    pair_keys = ["tier", "one", "other"]
    candidates = (
        left.join(right, ["tier", "meeting"])
        .filter(col("one") <= col("other"))
        .groupBy(*pair_keys)
        .agg(
            F.min("meeting.ts").alias("first_ts"), F.max("meeting.ts").alias("last_ts")
        )
    )
    # The cohort with fewer events sorts first, so only its events are probed against the other's.
    left_events = events.withColumnsRenamed({"device_id": "owner", "tier": "above"})
    higher_tier_matches = (
        candidates.join(
            left_events,
            (col("one.leader") == col("owner")) & (col("above") > col("tier")),
        )
        .withColumn("device_id", col("other.leader"))
        .join(events.drop("tier"), ["device_id", "site", "ts"], "semi")
        .groupBy(*pair_keys)
        .agg(F.min("ts").alias("first_above"), F.max("ts").alias("last_above"))
    )
    symmetric_pairs = array(
        struct("one", "other"), F.expr("struct(other AS one, one AS other)")
    )
    partner_count = col("other.devices") - (col("one") == col("other")).cast("int")
    return (
        candidates.join(higher_tier_matches, pair_keys, "left")
        .filter(least("first_ts", "first_above") < greatest("last_ts", "last_above"))
        .filter(col("first_above").eqNullSafe(col("last_above")))
        .select("tier", inline(array_distinct(symmetric_pairs)))
        .withColumns({"other_leader": col("other.leader"), "partners": partner_count})
        .filter(col("partners") > 0)
        .select("tier", "one.fingerprint", "one.leader", "other_leader", "partners")
    )


def rank_root_causes(
    alerts: DataFrame,
    gap_millis: int = INCIDENT_GAP_MILLIS,
    min_devices: int = 2,
    damping: float = 0.85,
) -> DataFrame:
    """Rank the devices in each burst of a site's alerts by root cause score (``blame``).

    A burst is a session of alerts at most ``gap_millis`` apart involving ``min_devices`` or more.
    Devices whose first alerts share a timestamp form a *wave*. Each device contributes one unit of
    score, and each wave propagates a fraction of its accumulated score to the previous wave:
    ``damping`` at zero delay, decaying exponentially as the delay grows. The remainder is split
    among the wave's devices in proportion to their alert counts. Scores sum to 1 per burst.
    """
    burst_keys = ["site", "burst_ts"]
    cells = with_session(
        aggregate_by_cell(alerts, ["site"], gap_millis), ["site"], gap_millis
    )
    onsets = materialize(
        alerts.groupBy(
            "site", "device_id", floor_div(col("ts"), gap_millis).alias("cell")
        )
        .agg(F.min("ts").alias("ts"), count("*").alias("alerts"))
        .join(
            cells.select("site", "cell", col("session").alias("burst_ts")),
            ["site", "cell"],
        )
        .groupBy(*burst_keys, "device_id")
        .agg(F.min("ts").alias("onset_ts"), F.sum("alerts").alias("alerts"))
    )
    skew_profile = SkewProfile.of(onsets, burst_keys)
    waves = onsets.groupBy(*burst_keys, "onset_ts").agg(
        count("*").alias("devices"), F.sum("alerts").alias("wave_alerts")
    )

    def decay_factor(earlier: str, later: str) -> Column:
        return zeroifnull(damping * exp((col(earlier) - col(later)) / gap_millis))

    waves_desc = skew_profile.cut_derived(
        waves.withColumn("age", bitwise_not("onset_ts")), ["age"]
    )
    waves_desc = waves_desc.scan(
        later_ts=scans.lag(col("onset_ts")),
        earlier_ts=scans.lead(col("onset_ts")),
        burst_devices=scans.group_sum(col("devices")),
    )
    retained_score = col("held") * (1 - decay_factor("earlier_ts", "onset_ts"))
    score_per_alert = retained_score / col("burst_devices") / col("wave_alerts")
    wave_scores = (
        with_linear_recurrence(
            waves_desc, "held", decay_factor("onset_ts", "later_ts"), col("devices")
        )
        .filter(col("burst_devices") >= min_devices)
        .select(
            *burst_keys, "onset_ts", "burst_devices", score_per_alert.alias("per_alert")
        )
    )
    score = col("per_alert") * col("alerts")
    scored = onsets.join(wave_scores, [*burst_keys, "onset_ts"]).withColumn(
        "blame", score
    )
    ranked = skew_profile.cut_derived(
        scored.withColumn("innocence", -score), ["innocence", "onset_ts", "device_id"]
    ).scan(position=scans.row_number())
    return ranked.rows.select(
        *burst_keys,
        "burst_devices",
        "position",
        "device_id",
        "onset_ts",
        "alerts",
        "blame",
    )
