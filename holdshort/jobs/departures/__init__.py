"""Jobs that join tracks, flights, forecasts and runway plans into the feature table."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.columns import (
    ALL_FEATURES,
    WEATHER_MEASURES,
    RUNWAY_SLOTS,
    TRAFFIC_COUNT_COLUMNS,
)
from holdshort.functions.text import flatten
from holdshort.jobs.airport import Airport
from holdshort.plans import datasets, departures, forecasts, runway_plans
from holdshort.plans.departures import PREDICTION_KEY
from holdshort.sources.store import OutputStore
from holdshort.sources.tables import read_table

FEATURE_WRITE_OPTIONS = {
    "partition_by": ["horizon"],
    "unique": ["flt_sep_id", "t_predict"],
}


def forecast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid weather forecasts with their rejection reasons."""
    return forecasts.rejected_forecasts(Airport(spark, data_dir).screened_forecasts)


def runway_period_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the manually entered period of each runway form row and compute its end time."""
    return runway_plans.with_periods(
        read_table(spark, data_dir, "runway_forms")
    ).select("row_id", "period_minutes", "valid_to")


def commercial_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flown commercial departures with their start-up request and final runway."""
    return Airport(spark, data_dir).commercial_flights


def departure_track_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each commercial departure to its taxi-out track."""
    matched = departures.match_tracks(
        *Airport(spark, data_dir).together("commercial_flights", "taxi_times")
    )
    return matched.select(
        "flt_sep_id",
        "t0_predict",
        "final_trwy",
        "n_candidates",
        "f_id_sep",
        "t_taxi",
        "rwy",
    )


def departure_horizon_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each departure's flight plan as of every prediction horizon."""
    return Airport(spark, data_dir).horizon_states


def departure_traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traffic expected within ten minutes of each departure, using flight plans as of prediction time."""
    airport = Airport(spark, data_dir)
    return departures.traffic_counts(
        airport.horizon_states, airport.flight_versions
    ).select(*PREDICTION_KEY, *TRAFFIC_COUNT_COLUMNS)


def departure_forecast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the latest forecast for its off-block time, as of prediction time."""
    columns = ["forecast_id", "t_publish", *WEATHER_MEASURES]
    states, forecast_steps = Airport(spark, data_dir).together(
        "horizon_states", "forecasts"
    )
    return departures.latest_forecast_join(states, forecast_steps, columns).select(
        *PREDICTION_KEY, *columns
    )


def departure_runway_plan_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the latest runway plan for its off-block time, as of prediction time."""
    columns = ["t_publish", "valid_from", "wfs_id", *RUNWAY_SLOTS]
    states, plans = Airport(spark, data_dir).together("horizon_states", "runway_plans")
    return departures.latest_plan_join(states, plans, columns).select(
        *PREDICTION_KEY, *columns
    )


def departure_prediction_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input features for each departure and horizon, using only plans and forecasts."""
    airport = Airport(spark, data_dir)
    states, forecast_steps, plans = airport.together(
        "horizon_states", "forecasts", "runway_plans"
    )
    features = departures.with_point_in_time_features(
        states, airport.flight_versions, forecast_steps, plans
    )
    return datasets.with_extended_runway(features).select(
        *PREDICTION_KEY, "t_predict", *ALL_FEATURES.features
    )


def departure_features_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each departure's point-in-time features and measured taxi time, partitioned by horizon."""
    inputs = Airport(spark, data_dir).together(
        "flight_versions", "movements", "aircraft_types", "forecasts", "runway_plans"
    )
    return flatten(
        OutputStore(spark, out_dir).materialize(
            "departures",
            departures.departure_features(*inputs),
            **FEATURE_WRITE_OPTIONS
        )
    )
