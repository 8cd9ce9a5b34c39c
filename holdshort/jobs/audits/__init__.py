"""Jobs that audit the input tables and each data preparation step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.columns import HORIZONS
from holdshort.jobs.airport import Airport
from holdshort.operators.checks import profile_key, profile_nulls
from holdshort.operators.dedup import top_per_key, union_all
from holdshort.plans import audits
from holdshort.plans.departures import match_tracks
from holdshort.plans.tracks import dedup_reports, track_summaries
from holdshort.session import checkpointed
from holdshort.sources.store import OutputStore
from holdshort.sources.tables import read_table

NATURAL_KEYS = {
    "positions": ("t", "f_id"),
    "flight_log": ("sfplid", "acid", "t"),
    "aircraft_types": ("designator",),
    "forecast_values": ("forecast_id", "row_code"),
    "runway_forms": ("form_timestamp", "t_start"),
    "departure_history": ("flt_sep_id", "t_predict"),
}


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each input table for duplicate natural keys, which would cause join fan-out."""
    profiles = [
        profile_key(read_table(spark, data_dir, name), key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in NATURAL_KEYS.items()
    ]
    return union_all(*profiles)


def movement_type_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count tracks by movement type, and report those containing both an arrival and a departure."""
    movements = Airport(spark, data_dir).taxi_times
    OutputStore(spark, out_dir).report(
        "double_tracks", movements.filter("movement_type = 'double'").select("f_id_sep")
    )
    return audits.movement_counts(movements)


def track_match_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count departures remaining after each track match condition, and report those without a start-up request."""
    flights, movements = Airport(spark, data_dir).together(
        "commercial_flights", "taxi_times"
    )
    OutputStore(spark, out_dir).report(
        "flights_without_request",
        flights.filter("t0_predict IS NULL").select("flt_sep_id"),
    )
    return audits.match_funnel(flights, movements)


def unlogged_movement_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report observed arrivals and departures with no match in the flight log, and count them per runway."""
    movements, flights = Airport(spark, data_dir).together("taxi_times", "flights")
    unlogged = checkpointed(audits.unlogged_movements(movements, flights))
    OutputStore(spark, out_dir).report("unlogged_movements", unlogged)
    return audits.unlogged_counts(movements, unlogged)


def track_flight_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each track to the latest flight plan for its callsign, if any, as of the track's start time."""
    airport = Airport(spark, data_dir)
    return audits.plans_at_track_start(
        track_summaries(airport.table("positions")), airport.flight_updates
    )


def zone_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the manually drawn zones against traffic: occupancy, unused zones and positions outside all zones."""
    airport = Airport(spark, data_dir)
    return audits.zone_usage(
        dedup_reports(airport.table("positions"), "x", "y"), airport.zones
    )


def flight_summary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each departure's maximum logged start-up request time with the value in its latest version."""
    return audits.request_time_differences(Airport(spark, data_dir).flight_versions)


def horizon_coverage_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count matched departures with an off-block estimate per horizon, and report those without one at start-up."""
    airport = Airport(spark, data_dir)
    states, movements = airport.together("horizon_states", "taxi_times")
    matched = match_tracks(airport.commercial_flights, movements).select(
        "flt_sep_id", "t0_predict"
    )
    coverage = checkpointed(audits.covered_horizons(matched, states))
    OutputStore(spark, out_dir).report(
        "uncovered_at_request",
        coverage.filter("array_contains(covered, 0) IS NOT TRUE").drop("covered"),
    )
    return audits.horizon_coverage(coverage)


def runway_plan_overlap_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report predictions that match multiple runway plans from the same publication."""
    ambiguous = checkpointed(
        audits.ambiguous_plans(
            *Airport(spark, data_dir).together("horizon_states", "runway_plans")
        )
    )
    OutputStore(spark, out_dir).report("ambiguous_plans", ambiguous)
    return ambiguous


def feature_join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and multiple matches in the track, forecast and runway-plan joins, before deduplication."""
    airport = Airport(spark, data_dir)
    inputs = airport.together(
        "taxi_times", "horizon_states", "forecasts", "runway_plans"
    )
    return audits.join_fanout(airport.commercial_flights, *inputs)


def runway_mismatch_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count planned and final runways that differ from the observed one, and report final mismatches per flight."""
    history = read_table(spark, data_dir, "departure_history")
    mismatches = top_per_key(
        history.filter(audits.differs_from_observed_runway("final_trwy")),
        ["flt_sep_id"],
        ["horizon", "sample_id"],
    )
    OutputStore(spark, out_dir).report(
        "final_runway_mismatches", mismatches.select("flt_sep_id", "final_trwy", "rwy")
    )
    return audits.runway_mismatches(history)


def missing_enrichment_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count and report departures that are missing a forecast or a runway plan."""
    history = read_table(spark, data_dir, "departure_history")
    store = OutputStore(spark, out_dir)
    store.report("rows_without_plan", history.filter(audits.lacks_plan()))
    store.report(
        "times_without_weather",
        history.filter(audits.lacks_weather()).select("t_predict").distinct(),
    )
    return audits.missing_enrichment(history)


def feature_null_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count missing values in the departure table by column and horizon."""
    horizons = {f"nulls_h{minutes}": minutes for minutes in HORIZONS}
    profile = checkpointed(
        profile_nulls(
            read_table(spark, data_dir, "departure_history"), "horizon", horizons
        )
    )
    OutputStore(spark, out_dir).report("null_profile", profile)
    return profile
