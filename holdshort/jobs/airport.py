"""Tables shared across jobs, derived lazily from a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.columns import MAIN_HORIZON
from holdshort.operators.polygons import ZoneIndex
from holdshort.plans import (
    datasets,
    departures,
    flights,
    forecasts,
    movements,
    runway_plans,
    tracks,
)
from holdshort.plans.outside_scores import with_outside_prediction
from holdshort.session import checkpointed, run_concurrently
from holdshort.sources.results import parse_result_lines
from holdshort.sources.tables import read_table
from holdshort.sources.zones import parse_zone_files


class Airport:
    """Input and derived tables for one run. Tables that a job reads more than once are checkpointed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def together(self, *names: str) -> list[DataFrame]:
        """Compute independent tables concurrently."""
        return run_concurrently(
            self.spark, [lambda name=name: getattr(self, name) for name in names]
        )

    @cached_property
    def zones(self) -> DataFrame:
        return parse_zone_files(self.table("zone_files")).good

    @cached_property
    def zone_index(self) -> ZoneIndex:
        return ZoneIndex.build(self.zones)

    @cached_property
    def track_states(self) -> DataFrame:
        return tracks.reduce_tracks(self.table("positions"), self.zone_index)

    @cached_property
    def movements(self) -> DataFrame:
        return checkpointed(movements.taxi_movements(checkpointed(self.track_states)))

    @cached_property
    def taxi_times(self) -> DataFrame:
        """The columns of ``movements`` that do not depend on queues, which are much cheaper to compute."""
        states = tracks.reduce_tracks(
            self.table("positions"), self.zone_index, queues=False
        )
        return checkpointed(
            movements.classify_movements(states).drop(
                "s_missed_rwy", "s_missed_red_zone"
            )
        )

    @cached_property
    def aircraft_types(self) -> DataFrame:
        return flights.latest_aircraft_types(self.table("aircraft_types"))

    @cached_property
    def flight_updates(self) -> DataFrame:
        return flights.clean_flight_log(
            self.table("flight_log"), self.table("aircraft_types")
        )

    @cached_property
    def flights(self) -> DataFrame:
        updates = self.flight_updates.select(
            "sfplid", "acid", "t", "adep", "dest", "atd", "ata"
        )
        return flights.identify_flights(checkpointed(updates))

    @cached_property
    def flight_versions(self) -> DataFrame:
        """Flight versions, pruned to the columns needed by the feature table."""
        return checkpointed(
            flights.flight_versions(
                self.flight_updates.select(*departures.UPDATE_COLUMNS)
            )
        )

    @cached_property
    def commercial_flights(self) -> DataFrame:
        return departures.flight_summary(self.flight_versions)

    @cached_property
    def horizon_states(self) -> DataFrame:
        return checkpointed(
            departures.horizon_states(
                self.commercial_flights, self.flight_versions, self.aircraft_types
            )
        )

    @cached_property
    def screened_forecasts(self) -> DataFrame:
        return forecasts.validate_forecasts(
            self.table("forecast_values"), self.table("forecast_meta")
        )

    @cached_property
    def forecasts(self) -> DataFrame:
        return checkpointed(
            forecasts.forecast_table(self.screened_forecasts).drop("hour")
        )

    @cached_property
    def runway_plans(self) -> DataFrame:
        return checkpointed(runway_plans.runway_plan_table(self.table("runway_forms")))

    @cached_property
    def run_results(self) -> DataFrame:
        return parse_result_lines(self.table("result_lines")).good

    @cached_property
    def history(self) -> DataFrame:
        return self.table("departure_history")

    @cached_property
    def dataset(self) -> DataFrame:
        return datasets.model_dataset(self.history)

    @cached_property
    def main_departures(self) -> DataFrame:
        """Departures eligible for modelling at the main horizon, before the dataset is split."""
        return datasets.filter_for_modelling(
            self.history.filter(F.col("horizon") == MAIN_HORIZON)
        )

    @cached_property
    def main_dataset(self) -> DataFrame:
        return datasets.model_dataset(self.main_departures)

    def with_outside_prediction(
        self, samples: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return with_outside_prediction(samples, self.table("external_scores"), how)
