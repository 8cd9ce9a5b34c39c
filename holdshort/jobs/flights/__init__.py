"""Jobs that process the flight-plan change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.jobs.airport import Airport
from holdshort.plans import flights
from holdshort.plans.flight_history import VersionHistory
from holdshort.session import run_concurrently
from holdshort.sources.feeds import FLIGHT_SUFFIX, parse_flight_lines
from holdshort.sources.store import OutputStore


def flight_log_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the log with parsed times, traffic flags and one row per burst; quarantine rows missing a key or time."""
    airport = Airport(spark, data_dir)
    store = OutputStore(spark, out_dir)
    flight_log = airport.table("flight_log")
    cleaned, _ = run_concurrently(
        spark,
        [
            lambda: store.materialize(
                "flight_updates",
                flights.clean_flight_log(flight_log, airport.table("aircraft_types")),
            ),
            lambda: store.materialize(
                "unusable_updates", flights.unusable_updates(flight_log)
            ),
        ],
    )
    return cleaned


def flights_identify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve reused plan IDs and callsigns into distinct flown and cancelled flights."""
    return Airport(spark, data_dir).flights


def flight_versions_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each flight's versions with their validity intervals."""
    versions = flights.flight_versions(Airport(spark, data_dir).flight_updates)
    return OutputStore(spark, out_dir).materialize("flight_versions", versions)


def flight_versions_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge incoming flight-plan lines into the stored versions, updating only the affected plans."""
    airport = Airport(spark, data_dir)
    history = VersionHistory(
        OutputStore(spark, out_dir),
        airport.table("flight_log"),
        airport.table("aircraft_types"),
    )
    lines = (
        airport.table("feed_lines")
        .filter(F.col("file_name").endswith(FLIGHT_SUFFIX))
        .withColumn("part", F.lit(""))
    )
    updates, _ = run_concurrently(
        spark, [lambda: parse_flight_lines(lines).good, history.store_logged]
    )
    history.revise(updates, history.table.changes.next_batch())
    return history.table.current()
