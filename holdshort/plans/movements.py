"""Derive zone transitions, dwell times and one taxi movement per track from track states."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.tags import (
    any_tag_contains,
    tag_outer_ramp,
    extract_tag_suffix,
)
from holdshort.functions.text import split_track_id
from holdshort.functions.times import seconds_between
from holdshort.operators.ranking import even_quantiles
from holdshort.operators.sequence import with_lag_and_lead
from holdshort.plans.tracks import STATE

TIMED_TYPES = ("arr", "dep")
ARRIVAL_ENDS = ("runway_out", "red_zone_in")
DEPARTURE_ENDS = ("red_zone_out", "runway_in")


def with_previous_state(states: DataFrame) -> DataFrame:
    """Add a ``previous`` column with the track's preceding state, unless it already exists."""
    return (
        states
        if "previous" in states.columns
        else with_lag_and_lead(states, ["f_id_sep"], "t", STATE)
    )


def state_durations(states: DataFrame) -> DataFrame:
    """Return each state with its ``duration`` in seconds, excluding the last state of each track."""
    completed = with_previous_state(states).filter(F.isnotnull("previous"))
    return completed.select(
        "f_id_sep", "previous.*", seconds_between("previous.t", "t").alias("duration")
    )


def _transitions() -> dict[str, tuple[Column, Column]]:
    """Map each transition type to expressions for its condition and its location (runway or stand area)."""
    prev_locs = F.col("previous.locs")
    locs = F.col("locs")
    (
        (was_on_runway, is_on_runway),
        (was_airborne, is_airborne),
        (was_at_stand, is_at_stand),
    ) = (
        (any_tag_contains(prev_locs, tag), any_tag_contains(locs, tag))
        for tag in ("rwy", "air", "red_zone")
    )
    return {
        "runway_out": (
            was_on_runway & ~is_on_runway & ~is_airborne,
            extract_tag_suffix(prev_locs, "rwy_"),
        ),
        "runway_in": (
            is_on_runway & ~is_airborne & (~was_on_runway | was_airborne),
            extract_tag_suffix(locs, "rwy_"),
        ),
        "red_zone_in": (
            is_at_stand & ~was_at_stand,
            extract_tag_suffix(locs, "red_zone_"),
        ),
        "red_zone_out": (
            was_at_stand & ~is_at_stand,
            extract_tag_suffix(prev_locs, "red_zone_"),
        ),
        "air_in": (is_airborne & ~was_airborne, F.lit(None).cast("string")),
    }


def zone_transitions(states: DataFrame) -> DataFrame:
    """Return one row per runway or stand area entry or exit, and per lift-off. Touchdown counts as a runway entry."""
    events = [
        F.when(
            condition,
            F.struct(F.lit(name).alias("transition"), location.alias("place")),
        )
        for name, (condition, location) in _transitions().items()
    ]
    return with_previous_state(states).select(
        "f_id_sep", "t", F.inline(F.array_compact(F.array(*events))), "s_missed"
    )


def dwell_times(states: DataFrame) -> DataFrame:
    """Sum the seconds per track in each zone, runway queue and the outer ramp. Overlapping labels count in full."""
    queue_labels = F.transform(
        "queue", lambda runway: F.concat(runway, F.lit("_queue"))
    )
    return (
        state_durations(states)
        .withColumn(
            "label",
            F.explode(F.array_union(tag_outer_ramp(F.col("locs")), queue_labels)),
        )
        .groupBy("f_id_sep", "label")
        .agg(F.sum("duration").alias("dwell_seconds"))
    )


def taxi_endpoints(s_missed: Column | None) -> dict[str, Column]:
    """Build a ``(t, place, s_missed)`` struct per taxi start or end transition, null where it does not occur."""
    return {
        name: F.when(
            condition,
            F.struct(
                "t",
                location.alias("place"),
                F.lit(s_missed).cast("long").alias("s_missed"),
            ),
        )
        for name, (condition, location) in _transitions().items()
        if name in ARRIVAL_ENDS + DEPARTURE_ENDS
    }


def taxi_endpoint_aggregates() -> list[Column]:
    """Aggregate ``taxi_endpoints`` or their partial aggregates: earliest for arrivals, latest for departures."""
    return [
        *(F.min(name).alias(name) for name in ARRIVAL_ENDS),
        *(F.max(name).alias(name) for name in DEPARTURE_ENDS),
    ]


def movement_endpoints(tracks: DataFrame) -> DataFrame:
    """Replace the ``taxi_endpoint_aggregates`` columns with each track's direction, taxi time, runway and stand area.

    Taxi-in runs from runway exit to stand entry and taxi-out from stand exit to runway entry. A track with both is
    classified as ``double`` and has a null taxi time.
    """
    is_arrival, is_departure = (
        F.col(src)["t"] < F.col(dst)["t"] for src, dst in (ARRIVAL_ENDS, DEPARTURE_ENDS)
    )
    movement_type = F.col("movement_type")

    def select_by_direction(arrival_col: str, departure_col: str) -> Column:
        return F.when(movement_type == "arr", F.col(arrival_col)).when(
            movement_type == "dep", F.col(departure_col)
        )

    runway = select_by_direction("runway_out", "runway_in")
    stand = select_by_direction("red_zone_in", "red_zone_out")
    start = F.least(runway["t"], stand["t"])
    end = F.greatest(runway["t"], stand["t"])
    direction = (
        F.when(is_arrival & is_departure, "double")
        .when(is_arrival, "arr")
        .when(is_departure, "dep")
    )
    return tracks.withColumn("movement_type", direction).select(
        *tracks.drop(*ARRIVAL_ENDS, *DEPARTURE_ENDS).columns,
        "movement_type",
        start.alias("t_taxi_start"),
        end.alias("t_taxi_end"),
        seconds_between(start, end).alias("t_taxi"),
        runway["place"].alias("rwy"),
        stand["place"].alias("red_zone"),
        runway["s_missed"].alias("s_missed_rwy"),
        stand["s_missed"].alias("s_missed_red_zone"),
    )


def classify_movements(states: DataFrame) -> DataFrame:
    """Return one row per track with its direction and, for arrivals and departures, its taxi time and endpoints."""
    callsign, track_start = split_track_id("f_id_sep")
    with_endpoints = with_previous_state(states).withColumns(
        taxi_endpoints(F.col("s_missed"))
    )
    track_endpoints = with_endpoints.groupBy("f_id_sep").agg(
        *taxi_endpoint_aggregates()
    )
    return movement_endpoints(
        track_endpoints.withColumns({"f_id": callsign, "track_start": track_start})
    )


def taxi_movements(states: DataFrame) -> DataFrame:
    """Run ``classify_movements`` and add ``t_spent``, a map from label to dwell seconds over the whole track."""
    entries = F.sort_array(F.collect_list(F.struct("label", "dwell_seconds")))
    dwell_by_track = (
        dwell_times(states)
        .groupBy("f_id_sep")
        .agg(F.map_from_entries(entries).alias("t_spent"))
    )
    return classify_movements(states).join(dwell_by_track, "f_id_sep", "left")


def runway_summary(movements: DataFrame) -> DataFrame:
    """Compute taxi-time statistics, including an exact median, per direction and runway."""
    group_key = F.struct("movement_type", "rwy").alias("group")
    is_complete = F.expr("s_missed_rwy = 0 AND s_missed_red_zone = 0").alias("complete")
    taxi_times = movements.filter(F.col("movement_type").isin(*TIMED_TYPES)).select(
        group_key, "t_taxi", is_complete
    )
    stats = taxi_times.groupBy("group").agg(
        F.count_if("complete").alias("n_complete"), F.avg("t_taxi").alias("mean")
    )
    return stats.join(
        even_quantiles(taxi_times, ["group"], "t_taxi", 2), "group"
    ).selectExpr(
        "group.*",
        "n AS n_tracks",
        "n_complete",
        "bigint(quantiles[0]) AS min_t_taxi",
        "bigint(quantiles[2]) AS max_t_taxi",
        "mean AS mean_t_taxi",
        "quantiles[1] AS median_t_taxi",
    )
