"""Audits of the data preparation: what each step keeps, loses or leaves ambiguous."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.columns import HORIZONS, MEASURES, RUNWAY_SLOTS
from holdshort.functions.tags import runway_matches
from holdshort.functions.times import DAY, time_bucket
from holdshort.operators.bitemporal import published_join, sum_published
from holdshort.operators.checks import all_null, table_diff
from holdshort.operators.dedup import top_per_key, union_all
from holdshort.operators.intervals import asof_join, interval_anti_join
from holdshort.operators.lookups import membership_flag
from holdshort.operators.polygons import point_in_polygon_join
from holdshort.operators.sequence import running, validity_ranges
from holdshort.plans.departures import (
    PREDICTION_KEY,
    PREDICTION_TIMES,
    commercial_versions,
    flight_summary,
    flight_tracks,
    is_matching_track,
    match_tracks,
)
from holdshort.plans.flights import FLIGHT_RANGE, RULES
from holdshort.session import checkpointed, concurrently


def movement_counts(movements: DataFrame) -> DataFrame:
    """Tracks, callsigns and measured taxi times per movement type."""
    return movements.groupBy(
        F.coalesce("movement_type", F.lit("none")).alias("movement_type")
    ).agg(
        F.count("*").alias("n_tracks"),
        F.count_distinct("f_id").alias("n_callsigns"),
        F.count("t_taxi").alias("n_timed"),
    )


def match_funnel(flights: DataFrame, movements: DataFrame) -> DataFrame:
    """One row: the flights left after each condition of the track match, and what else they ran into."""
    tracks = (
        flight_tracks(flights, movements)
        .groupBy("flt_sep_id")
        .agg(
            F.count_if(is_matching_track()).alias("matches"),
            F.collect_set(F.coalesce("movement_type", F.lit("none"))).alias("types"),
        )
    )
    return flights.join(tracks, "flt_sep_id", "left").selectExpr(
        "count(*) AS n_flights",
        "count(t0_predict) AS n_with_request",
        "count(t0_predict) FILTER (WHERE types IS NOT NULL) AS n_with_track",
        "count(t0_predict) FILTER (WHERE array_contains(types, 'dep')) AS n_with_departure",
        "count_if(matches > 0) AS n_matched",
        "zeroifnull(sum(greatest(matches - 1, 0))) AS n_surplus",
        "count_if(array_contains(types, 'arr')) AS n_to_arrival",
        "count_if(array_contains(types, 'double')) AS n_to_double",
        "count_if(array_contains(types, 'none')) AS n_to_untyped",
    )


def unlogged_movements(movements: DataFrame, flights: DataFrame) -> DataFrame:
    """Measured arrivals and departures whose track starts outside every logged flight of their callsign."""
    timed = movements.filter(F.isnotnull("t_taxi"))
    ranges = flights.select(F.col("acid").alias("f_id"), *FLIGHT_RANGE)
    return interval_anti_join(timed, ranges, ["f_id"], "track_start", *FLIGHT_RANGE)


def unlogged_counts(movements: DataFrame, unlogged: DataFrame) -> DataFrame:
    """Measured tracks per direction and runway, and how many of them are ``unlogged``."""
    flagged = membership_flag(
        movements.filter(F.isnotnull("t_taxi")),
        unlogged,
        "f_id_sep",
        "f_id_sep",
        "unlogged",
    )
    counts = [
        F.count("*").alias("n_tracks"),
        F.count_if("unlogged").alias("n_unlogged"),
    ]
    return flagged.groupBy("movement_type", "rwy").agg(*counts)


def plans_at_track_start(
    tracks: DataFrame, updates: DataFrame, max_age: int = RULES.flight_gap
) -> DataFrame:
    """Every track beside the plan last logged for its callsign when it began; of two, the higher plan number.

    Callsigns recur, so a plan last heard of ``max_age`` seconds earlier or more belongs to another flight. A track
    without a plan has nulls.
    """
    shown = ["sfplid", "adep", "dest", "actype", "trwy", "depgnr"]
    plans = top_per_key(updates, ["acid", "t"], [F.desc("sfplid")]).selectExpr(
        "acid AS f_id", "t AS t_logged", *shown
    )
    starts = checkpointed(tracks.select("f_id_sep", "f_id", "track_start"))
    labelled = asof_join(
        starts,
        checkpointed(plans),
        ["f_id"],
        "track_start",
        "t_logged",
        how="left",
        max_age=max_age,
    )
    age = (F.unix_seconds("track_start") - F.unix_seconds("t_logged")).alias(
        "plan_age_seconds"
    )
    return labelled.select("f_id_sep", "track_start", "f_id", "t_logged", age, *shown)


def zone_usage(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone: its reports, the seconds it was occupied and the most targets at once. Null stands for no zone."""
    usage = (
        point_in_polygon_join(reports.dropna(subset=["x", "y"]), zones)
        .groupBy("zone_name", "t")
        .count()
        .groupBy("zone_name")
        .agg(
            F.sum("count").alias("n_reports"),
            F.count("*").alias("seconds_occupied"),
            F.max("count").alias("peak_targets"),
        )
    )
    return usage.join(zones.select("zone_name").distinct(), "zone_name", "full").fillna(
        0
    )


def request_time_differences(versions: DataFrame) -> DataFrame:
    """Departures whose greatest logged start-up request is not the one in their last version."""
    greatest = flight_summary(versions).select("flt_sep_id", "t0_predict")
    last = (
        commercial_versions(versions)
        .filter("t = flt_sep_last")
        .selectExpr("flt_sep_id", "asrt AS last_asrt")
    )
    return table_diff(
        greatest, last, ["flt_sep_id"], {"t0_predict": "last_asrt"}
    ).filter(F.isnotnull("t0_predict"))


def mismatches_observed(runway: str) -> Column:
    """Whether the column ``runway`` names neither end of the strip that the aircraft was seen on."""
    return ~runway_matches(F.col(runway), F.col("rwy"))


def runway_mismatches(departures: DataFrame) -> DataFrame:
    """Per horizon, how often the planned and the final runway differ from the one the aircraft was seen on."""
    return departures.groupBy("horizon").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("trwy")).alias("n_no_plan"),
        F.count_if(mismatches_observed("trwy")).alias("n_planned_mismatch"),
        F.count_if(mismatches_observed("final_trwy")).alias("n_final_mismatch"),
    )


def covered_horizons(flights: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``covered``, the horizons at which a flight had an expected off-block time; null for none."""
    return flights.join(
        states.groupBy("flt_sep_id").agg(F.collect_set("horizon").alias("covered")),
        "flt_sep_id",
        "left",
    )


def horizon_coverage(
    covered: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Count ``covered_horizons`` per horizon. Every horizon gets a row, also without any flight."""
    per_horizon = ", ".join(
        f"{minutes}L, count_if(array_contains(covered, {minutes}))"
        for minutes in horizons
    )
    return (
        covered.selectExpr(
            "count(*) AS n_flights",
            "count_if(covered IS NULL) AS n_never",
            f"map({per_horizon}) AS counts",
        )
        .selectExpr("*", "explode(counts) AS (horizon, n_covered)")
        .selectExpr(
            "horizon",
            "n_flights",
            "n_covered",
            "n_flights - n_covered AS n_missing",
            "n_never AS n_never_covered",
        )
    )


def _depths(
    facts: DataFrame, keys: Sequence[str], counts: Mapping[str, Column]
) -> DataFrame:
    """Cut each key's ranges into stretches, with the number of facts valid there that meet each condition."""
    edges = (
        facts.filter("valid_from < valid_to")
        .selectExpr("*", "stack(2, valid_from, 1, valid_to, -1) AS (_edge, _change)")
        .groupBy(*keys, "_edge")
        .agg(
            *(
                F.sum(F.col("_change") * counted.cast("int")).alias(name)
                for name, counted in counts.items()
            )
        )
    )
    depths = running(
        edges,
        keys,
        time_bucket("_edge", DAY),
        ["_edge"],
        sums={name: name for name in counts},
    )
    return validity_ranges(checkpointed(depths), keys, "_edge")


def ambiguous_plans(probes: DataFrame, plans: DataFrame) -> DataFrame:
    """Predictions for which a publication offers several runway plans, with the number of those plans.

    A sweep along each publication first finds the stretches where its plans overlap, so predictions meet only
    those and not every plan.
    """
    overlaps = _depths(plans, ["t_publish"], {"n_plans": F.lit(True)}).filter(
        "n_plans > 1"
    )
    predictions = probes.select(*PREDICTION_KEY, *PREDICTION_TIMES)
    return published_join(
        predictions, overlaps, *PREDICTION_TIMES, ["t_publish", "n_plans"]
    ).drop(*PREDICTION_TIMES)


def candidate_counts(probes: DataFrame, facts: DataFrame, group: str) -> DataFrame:
    """Per probe, the facts then published for its off-block time, their groups, and the groups that have several.

    Probes and facts are never paired. Each publication of a group changes the three counts by some amount on each
    stretch of time, and a probe adds up the changes that it can see.
    """
    ranges = facts.select(
        F.col(group).alias("group"),
        F.col("t_publish").alias("since"),
        "valid_from",
        "valid_to",
    )
    publications = ranges.select("group", F.col("since").alias("t_publish")).distinct()
    known = ranges.join(publications, "group").filter("since <= t_publish")
    depths = _depths(
        known,
        ["group", "t_publish"],
        {"now": F.lit(True), "earlier": F.expr("since < t_publish")},
    )
    changes = {
        "n_candidates": F.expr("now - earlier"),
        "n_groups": F.expr("int(now > 0) - int(earlier > 0)"),
        "n_ambiguous": F.expr("int(now > 1) - int(earlier > 1)"),
    }
    changed = depths.withColumns(changes).filter("n_candidates > 0")
    return sum_published(
        probes.select(*PREDICTION_TIMES), changed, *PREDICTION_TIMES, list(changes)
    )


def join_fanout(
    flights: DataFrame,
    movements: DataFrame,
    states: DataFrame,
    forecasts: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """For the track, forecast and runway-plan joins: probes without a candidate, and groups with more than one."""
    matched = checkpointed(
        match_tracks(flights, movements).select("flt_sep_id", "n_candidates")
    )
    probes = states.join(matched, "flt_sep_id", "left_semi")
    tracks = (
        flights.filter(F.isnotnull("t0_predict"))
        .join(matched, "flt_sep_id", "left")
        .fillna(0, ["n_candidates"])
    )
    counted = {
        "track": lambda: tracks.selectExpr(
            "n_candidates",
            "int(n_candidates > 0) AS n_groups",
            "int(n_candidates > 1) AS n_ambiguous",
        ),
        "forecast": lambda: candidate_counts(probes, forecasts, "forecast_id"),
        "runway_plan": lambda: candidate_counts(probes, plans, "t_publish"),
    }
    totals = [
        counts.selectExpr(
            f"'{name}' AS join_name",
            "count(*) AS n_probes",
            "count_if(n_candidates = 0) AS n_unmatched",
            "zeroifnull(sum(n_candidates)) AS n_pairs",
            "zeroifnull(max(n_candidates)) AS max_candidates",
            "zeroifnull(sum(n_groups)) AS n_groups",
            "zeroifnull(sum(n_ambiguous)) AS n_ambiguous",
        )
        for name, counts in zip(
            counted, concurrently(flights.sparkSession, counted.values()), strict=True
        )
    ]
    return union_all(*totals)


def lacks_weather() -> Column:
    return all_null(MEASURES)


def lacks_plan() -> Column:
    return all_null(RUNWAY_SLOTS)


def missing_enrichment(departures: DataFrame) -> DataFrame:
    """Per horizon, the rows that got no forecast, no runway plan, or neither."""
    return departures.groupBy("horizon").agg(
        F.count("*").alias("n_rows"),
        F.count_if(lacks_weather()).alias("n_no_weather"),
        F.count_if(lacks_plan()).alias("n_no_plan"),
        F.count_if(lacks_weather() & lacks_plan()).alias("n_neither"),
    )
