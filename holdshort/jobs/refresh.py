"""Incremental job that ingests new files and refreshes the departure feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.functions.text import flatten
from holdshort.jobs.airport import Airport
from holdshort.plans import departures
from holdshort.plans.departures import PREDICTION_KEY
from holdshort.plans.flight_history import VersionHistory
from holdshort.plans.movement_history import MovementHistory
from holdshort.session import checkpointed, run_concurrently
from holdshort.sources.incremental import KeyedTable
from holdshort.sources.ingest import ingest_flight_feed, ingest_position_feed
from holdshort.sources.store import OutputStore


def refresh_departure_features(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new position and flight-plan files, and update the movement, flight version and feature tables.

    The first run bootstraps all three tables from ``data_dir``. Only the tracks and plans affected by new files are
    recomputed; the features are then rebuilt by joining those two much smaller tables, and only the changes are written.
    ``row_change`` indicates whether the latest batch ``added``, ``changed`` or ``kept`` a row. Each file is ingested
    once, malformed lines are quarantined, and an interrupted run is safe to retry.
    """
    airport = Airport(spark, data_dir)
    store = OutputStore(spark, out_dir)
    zones, *lookup_tables = airport.together(
        "zone_index", "aircraft_types", "forecasts", "runway_plans"
    )
    movements = MovementHistory(store, zones)
    versions = VersionHistory(
        store, airport.table("flight_log"), airport.table("aircraft_types")
    )
    features = KeyedTable(
        store, "departure_features", departures.FLAT_FEATURE_SCHEMA, PREDICTION_KEY
    )

    def load_positions() -> None:
        if not movements.table.changes.has(0):
            movements.start_from(airport.table("positions"))
        ingest_position_feed(inbox, store, movements.positions, movements.revise)

    def load_flights() -> None:
        versions.store_logged()
        ingest_flight_feed(inbox, store, versions.revise)

    def build_features(before: int | None) -> DataFrame:
        flights = checkpointed(versions.table.current(before))
        return flatten(
            departures.departure_features(
                flights, movements.table.current(before), *lookup_tables
            )
        )

    run_concurrently(spark, [load_positions, load_flights])
    if not features.changes.has(0):
        features.upsert(build_features(before=1), 0)
    # The batch id increases with every ingested batch, and a retried or resumed run computes the same id.
    batch_id = (
        movements.table.changes.next_batch() + versions.table.changes.next_batch() - 2
    )
    if not features.changes.has(batch_id):
        features.replace(
            features.current(batch_id), build_features(before=None), batch_id
        )

    row_struct = F.struct(*features.columns)
    previous = features.current(before=max(batch_id, 1)).select(
        *PREDICTION_KEY, row_struct.alias("earlier")
    )
    change_type = (
        F.when(F.isnull("earlier"), "added")
        .when(row_struct == F.col("earlier"), "kept")
        .otherwise("changed")
    )
    joined = features.current().join(previous, list(PREDICTION_KEY), "left")
    return joined.select(*features.columns, change_type.alias("row_change"))
