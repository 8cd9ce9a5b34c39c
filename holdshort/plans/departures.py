"""Build the point-in-time feature table: each departure's measured taxi time and features as of prediction time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.columns import (
    CALENDAR_COLUMNS,
    HORIZONS,
    WEATHER_MEASURES,
    RUNWAY_SLOTS,
    TRAFFIC_COUNT_COLUMNS,
)
from holdshort.functions.tags import runway_matches
from holdshort.functions.times import add_local_calendar_columns, add_seconds
from holdshort.operators.bitemporal import count_valid_near, latest_published_join
from holdshort.operators.intervals import interval_join, point_in_time_join
from holdshort.operators.lookups import lookup_join
from holdshort.plans.flights import FLIGHT_RANGE
from holdshort.session import checkpointed, run_concurrently
from holdshort.sources.tables import CONDITION_FIELDS, PLAN_FIELDS

TRAFFIC_WINDOW = 600

PREDICTION_KEY = ("flt_sep_id", "horizon")
PREDICTION_TIMES = ("t_predict", "obt_predict")
_PLAN_COLUMNS = ("obt_predict", "trwy", "actype", "depgnr", "sid", "center_crossing")
# The columns of a cleaned update needed to identify flights and build features.
UPDATE_COLUMNS = (
    *("t", "sfplid", "acid", "adep", "dest", "atd", "ata", "asrt", "at_predict"),
    *("landplane", "civ_reg_gnr", "is_local", "dep_arr", *_PLAN_COLUMNS),
)
_TRACK_COLUMNS = (
    "t_taxi_start",
    "t_taxi_end",
    "rwy",
    "red_zone",
    "s_missed_rwy",
    "s_missed_red_zone",
    "t_spent",
)
# Schema of the feature table with ``t_spent`` serialized as a string.
FLAT_FEATURE_SCHEMA = (
    f"flt_sep_id string, horizon long, t_predict timestamp, obt_predict timestamp, {PLAN_FIELDS}, final_trwy string, "
    "t0_predict timestamp, f_id_sep string, t_taxi long, t_taxi_start timestamp, t_taxi_end timestamp, rwy string, "
    f"red_zone string, s_missed_rwy long, s_missed_red_zone long, t_spent string, {CONDITION_FIELDS}"
)


def commercial_versions(versions: DataFrame) -> DataFrame:
    """Keep the versions in which a flown flight is a commercial departure to another airport."""
    return versions.filter(
        "flown AND landplane AND NOT civ_reg_gnr AND NOT is_local AND dep_arr = 0"
    )


def flight_summary(versions: DataFrame) -> DataFrame:
    """Return one row per commercial departure, with its start-up request time ``t0_predict`` and ``final_trwy``."""
    return (
        commercial_versions(versions)
        .groupBy("flt_sep_id", "acid", *FLIGHT_RANGE)
        .agg(
            F.count("*").alias("n_versions"),
            F.max("asrt").alias("t0_predict"),
            F.expr("max(trwy) FILTER (WHERE t = flt_sep_last) AS final_trwy"),
        )
    )


def flight_tracks(flights: DataFrame, movements: DataFrame) -> DataFrame:
    """Join each flight to every track with the same callsign that starts within the flight's logged time range.

    A callsign's tracks start at least one track gap apart, which bounds the join fan-out per flight and day.
    """
    return interval_join(
        movements.withColumnRenamed("f_id", "acid"),
        flights,
        ["acid"],
        "track_start",
        *FLIGHT_RANGE,
    )


def is_matching_track() -> Column:
    """Return whether a ``flight_tracks`` row is a candidate taxi-out for a flight that requested start-up."""
    is_departure = F.col("movement_type") == "dep"
    return (
        F.isnotnull("t0_predict")
        & is_departure
        & runway_matches(F.col("final_trwy"), F.col("rwy"))
    )


def match_tracks(flights: DataFrame, movements: DataFrame) -> DataFrame:
    """Match each flight to the latest of its ``n_candidates`` candidate tracks and add that track's columns."""
    track = F.struct(*movements.drop("f_id").columns)
    return (
        flight_tracks(flights, movements)
        .filter(is_matching_track())
        .groupBy("flt_sep_id", "t0_predict", "final_trwy")
        .agg(
            F.count("*").alias("n_candidates"),
            F.max_by(track, "track_start").alias("track"),
        )
        .select("*", "track.*")
        .drop("track")
    )


def expand_horizons(
    flights: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one row per flight and ``horizon``, with ``t_predict`` that many minutes before the start-up request."""
    exploded = flights.withColumn(
        "horizon", F.explode(F.lit(list(horizons)).cast("array<long>"))
    )
    return exploded.withColumn(
        "t_predict", add_seconds("t0_predict", -60 * F.col("horizon"))
    )


def horizon_states(
    flights: DataFrame,
    versions: DataFrame,
    aircraft_types: DataFrame,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Return each flight's plan as of every horizon at which it had an expected off-block time."""
    probes = expand_horizons(
        flights.filter(F.isnotnull("t0_predict")), horizons
    ).select(*PREDICTION_KEY, "t_predict")
    plans = commercial_versions(versions).filter(F.isnotnull("obt_predict"))
    states = point_in_time_join(probes, plans, ["flt_sep_id"], "t_predict").select(
        *probes.columns, *_PLAN_COLUMNS
    )
    return lookup_join(states, aircraft_types, "actype", "designator", ["wtc"])


def traffic_events(versions: DataFrame) -> DataFrame:
    """Add ``event``, each version's expected off-block or arrival time. Cancelled flights are included."""
    return versions.withColumn(
        "event",
        F.expr("CASE dep_arr WHEN 0 THEN obt_predict WHEN 1 THEN at_predict END"),
    )


def traffic_counts(
    probes: DataFrame, versions: DataFrame, window_seconds: int = TRAFFIC_WINDOW
) -> DataFrame:
    """Add counts of private flights, departures and arrivals expected near the off-block time, as of ``t_predict``."""
    conditions = {
        "n_civil": F.col("civ_reg_gnr"),
        "n_dep": F.expr("NOT civ_reg_gnr AND dep_arr = 0"),
        "n_arr": F.expr("NOT civ_reg_gnr AND dep_arr = 1"),
    }
    return count_valid_near(
        probes,
        traffic_events(versions),
        *PREDICTION_TIMES,
        "event",
        window_seconds,
        conditions,
    )


def latest_forecast_join(
    probes: DataFrame, forecasts: DataFrame, columns: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Join the latest forecast, by id, that is published as of ``t_predict`` and valid at the off-block time."""
    return latest_published_join(
        probes, forecasts, *PREDICTION_TIMES, ["forecast_id", "valid_from"], columns
    )


def latest_plan_join(
    probes: DataFrame, plans: DataFrame, columns: Sequence[str] = RUNWAY_SLOTS
) -> DataFrame:
    """Join the latest runway plan that is published as of ``t_predict`` and valid at the off-block time.

    Within a publication, the plan based on the latest forecast takes priority; a null forecast id ranks as latest.
    """
    priority = [
        "t_publish",
        F.isnull("wfs_id").alias("unknown_forecast"),
        "wfs_id",
        "valid_from",
    ]
    return latest_published_join(probes, plans, *PREDICTION_TIMES, priority, columns)


def with_point_in_time_features(
    states: DataFrame, versions: DataFrame, forecasts: DataFrame, plans: DataFrame
) -> DataFrame:
    """Enrich ``horizon_states`` with traffic, weather, runway-plan and calendar features as of ``t_predict``."""
    probes = states.select(*PREDICTION_KEY, *PREDICTION_TIMES)
    lookups = [
        lambda: traffic_counts(probes, versions),
        lambda: latest_forecast_join(probes, forecasts),
        lambda: latest_plan_join(probes, plans),
    ]
    for features in run_concurrently(
        states.sparkSession,
        [lambda lookup=lookup: checkpointed(lookup()) for lookup in lookups],
    ):
        states = states.join(features.drop(*PREDICTION_TIMES), list(PREDICTION_KEY))
    return add_local_calendar_columns(states, "t_predict")


def departure_features(
    versions: DataFrame,
    movements: DataFrame,
    aircraft_types: DataFrame,
    forecasts: DataFrame,
    plans: DataFrame,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Build one row per matched departure and horizon. The inputs are read repeatedly and should be materialized."""
    matched = checkpointed(match_tracks(flight_summary(versions), movements))
    states = checkpointed(horizon_states(matched, versions, aircraft_types, horizons))
    features = with_point_in_time_features(states, versions, forecasts, plans).join(
        matched, "flt_sep_id"
    )
    return features.select(
        *states.columns,
        *("final_trwy", "t0_predict", "f_id_sep", "t_taxi", *_TRACK_COLUMNS),
        *(*TRAFFIC_COUNT_COLUMNS, *WEATHER_MEASURES, *RUNWAY_SLOTS, *CALENDAR_COLUMNS),
    )
