"""Jobs that ingest source files into tables."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.plans import flights, forecasts, runway_plans
from holdshort.plans.flight_history import FlightHistory
from holdshort.plans.maps import vertices
from holdshort.session import checkpointed, run_concurrently
from holdshort.sources import delimited
from holdshort.sources.deliveries import FILES_PER_BATCH, LINE_ORDER, read_documents
from holdshort.sources.ingest import ingest_flight_feed, ingest_position_feed
from holdshort.sources.position_store import PositionStore
from holdshort.sources.results import parse_result_lines, read_result_lines
from holdshort.sources.store import OutputStore
from holdshort.sources.tables import read_table
from holdshort.sources.zones import parse_zone_files


def ingest_position_files(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new daily position files into the position store, and return all reports ingested from files so far.

    The store is append-only and is seeded from the positions table. Invalid lines are quarantined.
    """
    store = OutputStore(spark, out_dir)
    position_store = PositionStore(store)
    if not position_store.table.batches():
        position_store.append(read_table(spark, data_dir, "positions"), 0)
    ingest_position_feed(inbox, store, position_store, files_per_batch=files_per_batch)
    return position_store.reports(position_store.table.batches()[1:]).drop("report_id")


def ingest_flight_files(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new daily flight-plan files and return the cleaned updates from all files ingested so far.

    A burst of updates can span files, so each batch reprocesses the plans it affects.
    """
    store = OutputStore(spark, out_dir)
    aircraft_types = read_table(spark, data_dir, "aircraft_types")
    history = FlightHistory(
        store, "flight_updates", flights.UPDATE_SCHEMA, ["sfplid", "acid", "t"]
    )

    def clean_log(flight_log: DataFrame) -> DataFrame:
        return flights.clean_flight_log(flight_log, aircraft_types, LINE_ORDER)

    ingest_flight_feed(
        inbox,
        store,
        lambda updates, batch: history.merge(updates, clean_log, batch),
        files_per_batch,
    )
    return history.table.current()


def load_zone_files(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the zone table from a directory of JSON files, report skipped zones, and return the vertices."""
    store = OutputStore(spark, out_dir)
    rings, skipped = parse_zone_files(read_documents(spark, folder))
    zones, _ = run_concurrently(
        spark,
        [
            lambda: store.materialize("zones", rings),
            lambda: store.report("skipped_zones", skipped),
        ],
    )
    return vertices(zones, "ring")


def load_aircraft_types(
    spark: SparkSession, path: str, out_dir: str | None = None, numbered: bool = True
) -> DataFrame:
    """Overwrite the aircraft type table from a CSV file, keeping the last row per designator."""
    aircraft_types = flights.latest_aircraft_types(
        delimited.read_aircraft_types(spark, path, numbered)
    )
    return OutputStore(spark, out_dir).materialize(
        "aircraft_types", aircraft_types, unique=["designator"]
    )


def load_forecasts(
    spark: SparkSession, values_path: str, meta_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load two CSV weather dumps into a validated table of forecast steps, and report rejected forecasts."""
    store = OutputStore(spark, out_dir)
    validated = checkpointed(
        forecasts.validate_forecasts(
            *delimited.read_forecasts(spark, values_path, meta_path)
        )
    )
    forecast_steps, _ = run_concurrently(
        spark,
        [
            lambda: store.materialize(
                "forecasts",
                forecasts.forecast_table(validated),
                unique=["forecast_id", "t"],
            ),
            lambda: store.report(
                "rejected_forecasts", forecasts.rejected_forecasts(validated)
            ),
        ],
    )
    forecasts.check_listed_hours(forecast_steps)
    return forecast_steps.drop("hour")


def load_runway_forms(
    spark: SparkSession, path: str, out_dir: str | None = None, numbered: bool = True
) -> DataFrame:
    """Load manually entered CSV forms into the runway plan table, and report rejected rows."""
    store = OutputStore(spark, out_dir)
    forms = delimited.read_runway_forms(spark, path, numbered)
    store.report("rejected_forms", runway_plans.rejected_forms(forms))
    return store.materialize("runway_plans", runway_plans.runway_plan_table(forms))


def load_run_results(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Read a directory of result logs into a typed, deduplicated table, and report skipped lines."""
    return parse_result_logs(
        read_result_lines(spark, folder), OutputStore(spark, out_dir)
    )


def parse_result_logs(lines: DataFrame, store: OutputStore) -> DataFrame:
    """Parse numbered log ``lines`` into records, and write a report of skipped lines to ``store``."""
    records, skipped = parse_result_lines(lines)
    store.report("skipped_result_lines", skipped)
    return records
