"""Incrementally maintain a table derived from the flight-plan log as late updates arrive."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from holdshort.columns import PLAN_KEY
from holdshort.operators.dedup import union_all
from holdshort.operators.lookups import broadcast_if_small
from holdshort.plans import flights
from holdshort.session import run_concurrently
from holdshort.sources.deliveries import LINE_ORDER
from holdshort.sources.incremental import BatchTable, KeyedTable
from holdshort.sources.store import OutputStore
from holdshort.sources.tables import FLIGHT_FIELDS


class FlightHistory:
    """Raw deliveries and a derived ``table`` in which each plan's rows depend only on that plan's updates."""

    def __init__(self, store: OutputStore, name: str, schema: str, keys: Sequence[str]):
        self.table = KeyedTable(store, name, schema, keys)
        self.deliveries = BatchTable(
            store,
            f"{name}/deliveries",
            f"file_name string, part string, line_id long, {FLIGHT_FIELDS}",
        )

    def merge(
        self,
        delivery: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int,
        log: DataFrame | None = None,
    ) -> None:
        """Append ``delivery`` and recompute the affected plans with ``transform``, from their deliveries and ``log``.

        The table is updated in one final commit, so an interrupted merge can be retried with the same ``batch_id``.
        """
        tasks = [
            lambda: broadcast_if_small(delivery.select(*PLAN_KEY).distinct()),
            lambda: self.deliveries.append(delivery, batch_id),
        ]
        affected_keys, _ = run_concurrently(delivery.sparkSession, tasks)

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.join(affected_keys, list(PLAN_KEY), "left_semi")

        updates = self.deliveries.read(self.deliveries.batches(batch_id + 1))
        updates = updates if log is None else union_all(updates, log)
        self.table.replace(
            self.table.current(batch_id, filter_affected),
            transform(filter_affected(updates)),
            batch_id,
        )


class VersionHistory(FlightHistory):
    """Flight versions derived from an initial ``log`` and subsequent deliveries."""

    def __init__(self, store: OutputStore, log: DataFrame, catalogue: DataFrame):
        super().__init__(
            store,
            "flight_history",
            flights.VERSION_SCHEMA,
            ["flt_sep_id", "valid_from"],
        )
        self.log, self.catalogue = log, catalogue

    def store_logged(self) -> None:
        """Upsert the initial log's versions as batch 0, unless that batch already exists."""
        if not self.table.changes.has(0):
            self.table.upsert(
                flights.flight_versions(
                    flights.clean_flight_log(self.log, self.catalogue)
                ),
                0,
            )

    def revise(self, delivery: DataFrame, batch_id: int) -> None:
        """Merge a parsed delivery. Log rows have no file name, so they sort before delivered rows in the same second."""

        def build_versions(updates: DataFrame) -> DataFrame:
            return flights.flight_versions(
                flights.clean_flight_log(
                    updates, self.catalogue, [*LINE_ORDER, "log_id"]
                )
            )

        self.merge(delivery, build_versions, batch_id, self.log)
