"""Derive tracks, zone tags, runway queues and state changes from one-second position reports."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.tags import (
    AIRBORNE_SPEED,
    SLOW_SPEED,
    empty_tags,
    extract_queue_runways,
    tag_airborne,
)
from holdshort.functions.text import build_composite_id
from holdshort.functions.times import SECONDS_PER_DAY, time_bucket, to_local_time
from holdshort.operators import crowds
from holdshort.operators.dedup import dedup_ordered, top_per_key
from holdshort.operators.polygons import ZoneIndex
from holdshort.operators.proximity import (
    apply_with_skew_split,
    connected_groups,
    find_skewed_timestamps,
    nearest_neighbours,
    share_labels,
    propagate_labels_where,
)
from holdshort.operators.runs import (
    merge_run_segments,
    build_run_segments,
    state_changes,
)
from holdshort.operators.sequence import BUCKET, session_summary
from holdshort.session import checkpointed, repartition_for_rows
from holdshort.sources.backfill import SliceSpec

STATE = ("locs", "queue")
STATE_SCHEMA = (
    "t timestamp, f_id string, f_id_sep string, locs array<string>, queue array<string>, x double, y double, "
    "gs long, s_last_contact long, s_missed long"
)


@dataclass(frozen=True)
class SurfaceRules:
    """Surface analysis thresholds. Times are in seconds, speeds in units of 0.25 m/s and distances in metres."""

    track_gap: int = 1_800
    cadence: int = 1
    slow_speed: int = SLOW_SPEED
    airborne_speed: int = AIRBORNE_SPEED
    link_distance: float = 150.0


RULES = SurfaceRules()


def track_id(start_col: str) -> Column:
    """Build the track ID ``f_id_sep`` from the callsign and ``start_col`` in epoch seconds."""
    return build_composite_id("f_id", F.unix_seconds(start_col)).alias("f_id_sep")


def dedup_reports(positions: DataFrame, *columns: str) -> DataFrame:
    """Keep the first report loaded per timestamp and callsign. Input without ``report_id`` is assumed to be unique."""
    if "report_id" in positions.columns:
        reports = positions.select(
            "t", "f_id", F.zeroifnull("report_id").alias("report_id"), *columns
        )
        positions = dedup_ordered(reports, ["t", "f_id"], "report_id")
    return positions.select("t", "f_id", *columns)


def track_summaries(positions: DataFrame, rules: SurfaceRules = RULES) -> DataFrame:
    """Sessionize reports by callsign and return one row per track, including the seconds of lost contact."""
    duration = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    return session_summary(positions, ["f_id"], "t", rules.track_gap).select(
        track_id("session_start"),
        "f_id",
        F.col("session_start").alias("track_start"),
        F.col("session_end").alias("track_end"),
        F.col("n_instants").alias("n_reports"),
        (duration - (F.col("n_instants") - 1) * rules.cadence).alias("s_missed"),
        "longest_gap",
    )


def tag_positions(
    positions: DataFrame, zones: ZoneIndex, rules: SurfaceRules = RULES
) -> DataFrame:
    """Tag each deduplicated report with ``locs``, its zones, and ``own_queue``, the runways it is holding for."""
    return _tag_reports(dedup_reports(positions, "x", "y", "gs"), zones, rules)


def _tag_reports(
    reports: DataFrame, zones: ZoneIndex, rules: SurfaceRules
) -> DataFrame:
    return (
        zones.zone_sets(reports)
        .withColumn(
            "own_queue",
            extract_queue_runways(F.col("locs"), F.col("gs"), rules.slow_speed),
        )
        .withColumn(
            "locs", tag_airborne(F.col("locs"), F.col("gs"), rules.airborne_speed)
        )
    )


def is_slow(rules: SurfaceRules = RULES) -> Column:
    """Return a predicate for reports that can be part of a queue: non-null coordinates and a known, low speed."""
    return (
        F.coalesce(F.col("gs") <= rules.slow_speed, F.lit(False))
        & F.isnotnull("x")
        & F.isnotnull("y")
    )


def cluster_slow_traffic(
    positions: DataFrame, rules: SurfaceRules = RULES
) -> DataFrame:
    """Cluster the slow reports at each timestamp into connected components, using the link distance."""

    def get_slow_reports(reports: DataFrame) -> DataFrame:
        return dedup_reports(reports, "x", "y", "gs").filter(is_slow(rules)).drop("gs")

    return connected_groups(
        positions, "t", "f_id", rules.link_distance, clean=get_slow_reports
    )


def detect_queues(
    positions: DataFrame, zones: ZoneIndex, rules: SurfaceRules = RULES
) -> DataFrame:
    """Tag reports and add ``queue``, the runways whose holding areas they are connected to through slow neighbours.

    Non-skewed timestamps need a single shuffle, by time, for both deduplication and the neighbour search.
    """
    link_options = {"radius": rules.link_distance, "labels": "own_queue"}

    def label_unskewed(reports: DataFrame) -> DataFrame:
        return propagate_labels_where(
            tag_positions(reports, zones, rules), is_slow(rules), "t", **link_options
        )

    def label_skewed(reports: DataFrame) -> DataFrame:
        tagged = tag_positions(reports, zones, rules)
        slow_reports = crowds.share_labels(
            tagged.filter(is_slow(rules)), ts="t", key="f_id", **link_options
        )
        return slow_reports.unionByName(
            tagged.filter(~is_slow(rules)).withColumn("group_labels", empty_tags())
        )

    return apply_with_skew_split(
        positions, "t", label_unskewed, label_skewed
    ).withColumnRenamed("group_labels", "queue")


def queue_members(
    positions: DataFrame, zones: ZoneIndex, rules: SurfaceRules = RULES
) -> DataFrame:
    """Return one row per report and runway queue it is in; ``at_threshold`` flags reports inside the holding area."""

    def label_slow_reports(
        propagate_fn: Callable[..., DataFrame], reports: DataFrame
    ) -> DataFrame:
        tagged = tag_positions(reports, zones, rules).filter(is_slow(rules))
        return propagate_fn(
            tagged, ts="t", radius=rules.link_distance, labels="own_queue"
        )

    label_skewed = partial(label_slow_reports, partial(crowds.share_labels, key="f_id"))
    return (
        apply_with_skew_split(
            positions, "t", partial(label_slow_reports, share_labels), label_skewed
        )
        .filter("size(group_labels) > 0")
        .withColumn("queue_name", F.explode("group_labels"))
        .selectExpr(
            "t",
            "f_id",
            "queue_name",
            "array_contains(own_queue, queue_name) AS at_threshold",
        )
    )


def queue_lengths(members: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Compute the report count, peak length and distinct callsign count per queue and epoch-aligned window."""
    keys = ["queue_name", "window_start"]
    count_per_timestamp = F.when(F.isnotnull("t"), F.col("count"))
    return (
        members.withColumn(
            "window_start",
            F.timestamp_seconds(time_bucket("t", window_seconds) * window_seconds),
        )
        .groupingSets([[*keys, "t"], [*keys, "f_id"]], *keys, "t", "f_id")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum(count_per_timestamp).alias("queued_reports"),
            F.max(count_per_timestamp).alias("peak_length"),
            F.count("f_id").alias("n_callsigns"),
        )
    )


def reduce_tracks(
    positions: DataFrame,
    zones: ZoneIndex,
    rules: SurfaceRules = RULES,
    queues: bool = True,
) -> DataFrame:
    """Keep reports where a track starts or changes zone or queue, with the seconds of lost contact until the next.

    ``queues=False`` skips the neighbour search, which is not needed for taxi times or movement types.
    """
    if queues:
        return reduce_reports(detect_queues(positions, zones, rules), rules)
    tagged = _tag_reports(
        _dedup_reports_by_day(positions, "x", "y", "gs"), zones, rules
    )
    return reduce_reports(tagged.withColumn("queue", empty_tags()), rules)


def _dedup_reports_by_day(positions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate like ``dedup_reports``, partitioning and sorting for ``state_changes`` to avoid a second shuffle."""
    reports = repartition_for_rows(
        positions.withColumn(BUCKET, time_bucket("t", SECONDS_PER_DAY)), "f_id", BUCKET
    )
    if "report_id" in positions.columns:
        reports = top_per_key(
            reports, ["f_id", BUCKET, "t"], [F.zeroifnull("report_id")]
        )
    return reports.select("t", "f_id", BUCKET, *columns)


def reduce_reports(reports: DataFrame, rules: SurfaceRules = RULES) -> DataFrame:
    """Like ``reduce_tracks``, for reports already tagged with zones and queues. Coordinates and speed are optional."""
    changes = state_changes(
        reports.drop("own_queue"), ["f_id"], "t", STATE, rules.track_gap, rules.cadence
    )
    return _select_state_columns(changes, "previous")


def reduce_track_slices(
    positions: DataFrame,
    zones: ZoneIndex,
    slicing: SliceSpec,
    rules: SurfaceRules = RULES,
) -> DataFrame:
    """Compute ``reduce_tracks`` independently per ``slice``. Only reduced rows are replicated into lookback windows."""
    bucket_seconds = math.gcd(SECONDS_PER_DAY, slicing.step, slicing.lookback)
    timing_args = (rules.track_gap, rules.cadence)
    reports = detect_queues(positions, zones, rules).drop("own_queue")
    segments = checkpointed(
        build_run_segments(reports, ["f_id"], "t", STATE, *timing_args, bucket_seconds)
    )
    return _select_state_columns(
        merge_run_segments(
            slicing.spread(segments, "t"), ["slice", "f_id"], "t", STATE, *timing_args
        ),
        "slice",
    )


def _select_state_columns(changes: DataFrame, *extra: str) -> DataFrame:
    motion = [name for name in ("x", "y", "gs") if name in changes.columns]
    return changes.select(
        "t",
        "f_id",
        track_id("session_start"),
        *STATE,
        *motion,
        "s_last_contact",
        "s_missed",
        *extra,
    )


def snapshot_at(
    positions: DataFrame, timestamps: DataFrame, callsign: str | None = None
) -> DataFrame:
    """Return the deduplicated reports at the times in column ``t`` of ``timestamps``, optionally for one callsign."""
    reports = (
        positions if callsign is None else positions.filter(F.col("f_id") == callsign)
    )
    matched = reports.join(timestamps.select("t").distinct(), "t", "left_semi")
    return dedup_reports(matched, *matched.drop("t", "f_id", "report_id").columns)


def nearest_targets(positions: DataFrame, rules: SurfaceRules = RULES) -> DataFrame:
    """For each report, find the nearest other target at the same timestamp, if one is within the link distance."""

    def clean_reports(reports: DataFrame) -> DataFrame:
        return dedup_reports(reports, "x", "y").dropna(subset=["x", "y"])

    nearest = nearest_neighbours(
        positions, "t", "f_id", rules.link_distance, clean=clean_reports
    )
    return nearest.selectExpr(
        "t", "f_id", "nearest_id AS nearest_f_id", "distance AS distance_m"
    )


def zone_visitors(tagged: DataFrame, precision: int = 14) -> DataFrame:
    """Count reports and approximate distinct callsigns per zone and UTC month, with zone totals as month ``all``.

    The totals merge the monthly HyperLogLog sketches. At the default precision the standard error is 0.8 %.
    """
    month = F.trunc(to_local_time("t").cast("date"), "month").alias("month")
    return (
        tagged.select(F.explode_outer("locs").alias("zone_name"), month, "f_id")
        .filter(F.isnotnull("zone_name"))
        .groupBy("zone_name", "month")
        .agg(
            F.count("*").alias("n"), F.hll_sketch_agg("f_id", precision).alias("sketch")
        )
        .withColumn(
            "month_label",
            F.explode(
                F.array(F.left(F.col("month").cast("string"), F.lit(7)), F.lit("all"))
            ),
        )
        .groupBy("zone_name", "month_label")
        .agg(
            F.sum("n").alias("n_reports"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_callsigns"),
        )
    )
