"""Ingest the daily position and flight-plan files exactly once, quarantining malformed lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.session import run_concurrently
from holdshort.sources import feeds
from holdshort.sources.deliveries import FILES_PER_BATCH, LINE_ORDER, ingest_new_files
from holdshort.sources.incremental import BatchTable
from holdshort.sources.position_store import PositionStore
from holdshort.sources.store import OutputStore

# Callback that takes a batch's valid rows and its ID. Must be idempotent, since a batch can be retried.
Step = Callable[[DataFrame, int], None]

_FEEDS = {
    "position": (feeds.POSITION_SUFFIX, feeds.parse_position_lines),
    "flight": (feeds.FLIGHT_SUFFIX, feeds.parse_flight_lines),
}


def ingest_position_feed(
    input_dir: str,
    store: OutputStore,
    positions: PositionStore,
    update_derived: Step | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append deduplicated reports from new files to ``positions`` and pass the inserted rows to ``update_derived``."""

    def insert_reports(reports: DataFrame, batch_id: int) -> None:
        inserted = positions.add_new(
            reports.withColumn("report_id", F.lit(None).cast("long")),
            LINE_ORDER,
            batch_id,
        )
        if update_derived:
            update_derived(inserted, batch_id)

    _ingest("position", input_dir, store, insert_reports, files_per_batch)


def ingest_flight_feed(
    input_dir: str,
    store: OutputStore,
    merge: Step,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Parse flight-plan updates from new files and pass them to ``merge``."""
    _ingest("flight", input_dir, store, merge, files_per_batch)


def _ingest(
    feed: str, input_dir: str, store: OutputStore, step: Step, files_per_batch: int
) -> None:
    suffix, parse = _FEEDS[feed]
    quarantine = BatchTable(
        store, f"bad_{feed}_lines", "file_name string, line_text string"
    )

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        valid_df, malformed_df = parse(lines)
        run_concurrently(
            store.spark,
            [
                lambda: step(valid_df, batch_id),
                lambda: quarantine.append(malformed_df, batch_id),
            ],
        )

    ingest_new_files(
        input_dir, suffix, store, f"loaded_{feed}_files", load_batch, files_per_batch
    )
