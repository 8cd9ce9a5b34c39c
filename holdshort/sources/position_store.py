"""Append-only storage for position reports, written in batches by ingestion and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdshort.functions.times import SECONDS_PER_HOUR, time_bucket
from holdshort.operators.dedup import top_per_key, union_all
from holdshort.operators.intervals import interval_join
from holdshort.operators.lookups import broadcast_if_small
from holdshort.session import checkpointed, repartition_for_rows
from holdshort.sources.incremental import CompactedTable, touched_hours
from holdshort.sources.store import OutputStore
from holdshort.sources.tables import SCHEMAS

REPORT_KEY = ("t", "f_id")
# Maximum number of join keys (minutes, time buckets or tracks) to broadcast. Above this, the reports are shuffled.
BROADCAST_KEYS = 1_500_000


class PositionStore:
    """Append-only table of position reports, partitioned by month and optionally limited to ``columns``."""

    def __init__(self, store: OutputStore, columns: Sequence[str] | None = None):
        schema = StructType.fromDDL(SCHEMAS["positions"])
        self.columns = list(columns or schema.names)
        fields = ", ".join(
            schema[name].simpleString() for name in self.columns
        ).replace(":", " ")
        self.table = CompactedTable(
            store,
            "positions",
            f"{fields}, hour long, month date",
            _sort_by_time,
            ["month"],
        )

    def reports(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        return (
            self.table.history() if batch_ids is None else self.table.read(batch_ids)
        ).select(*self.columns)

    def append(self, reports: DataFrame, batch_id: int) -> DataFrame:
        """Append ``reports`` without deduplicating, and return them as read back from storage."""
        return self.table.append(
            _sort_by_time(_with_time_partitions(reports)), batch_id
        ).select(*self.columns)

    def add_new(
        self, reports: DataFrame, order_by: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Insert and return the first report, by ``order_by``, for each timestamp and callsign not already stored.

        A single sort by time deduplicates the batch, matches it against existing keys and orders the output files.
        """
        df = reports.select(
            *dict.fromkeys([*self.columns, *order_by]), F.lit(True).alias("_new")
        )
        if batch_id:
            existing_keys = self.sharing_seconds(reports, batch_id - 1).select(
                *REPORT_KEY, F.lit(False).alias("_new")
            )
            df = union_all(df, checkpointed(existing_keys.dropna()))
        keys = ["month", *REPORT_KEY]
        deduped = top_per_key(
            repartition_for_rows(_with_time_partitions(df), *keys, in_order=True),
            keys,
            ["_new", *order_by],
        )
        return self.table.append(deduped.filter("_new"), batch_id).select(*self.columns)

    def sharing_seconds(self, reports: DataFrame, batch_id: int) -> DataFrame:
        """Return stored reports, as of ``batch_id``, that fall in the same second as any row in ``reports``.

        Seconds are encoded as one bitmask per minute, so the lookup size is bounded by the time range regardless
        of traffic volume.
        """
        minute = time_bucket("t", 60).alias("_minute")
        start = F.col("_minute") * 60
        bit = F.expr("shiftleft(1L, int(pmod(unix_seconds(t), 60)))")
        bitmasks = broadcast_if_small(
            reports.groupBy(minute).agg(F.bit_or(bit).alias("_seconds")), BROADCAST_KEYS
        )
        stored = self._scan(batch_id + 1, touched_hours(bitmasks, start, start)).select(
            "*", minute
        )
        return (
            stored.join(bitmasks, "_minute")
            .filter(F.col("_seconds").bitwiseAND(bit) != 0)
            .select(*self.columns)
        )

    def sharing_blocks(
        self,
        reports: DataFrame,
        keys: Sequence[str],
        bucket_seconds: int,
        batch_id: int,
    ) -> DataFrame:
        """Return stored reports, as of ``batch_id``, that match any row in ``reports`` on ``keys`` and time bucket.

        If the join shuffles, a downstream step on the same keys and ``time_bucket`` reuses its partitioning.
        """
        join_keys = {
            **{f"_{key}": F.col(key) for key in keys},
            "_block": time_bucket("t", bucket_seconds),
        }
        buckets = broadcast_if_small(
            reports.withColumns(join_keys).select(*join_keys).distinct(), BROADCAST_KEYS
        )
        start = F.col("_block") * bucket_seconds
        stored = self._scan(
            batch_id + 1, touched_hours(buckets, start, start + bucket_seconds - 1)
        )
        return stored.join(
            buckets,
            [expr == F.col(name) for name, expr in join_keys.items()],
            "left_semi",
        )

    def of_tracks(self, tracks: DataFrame, batch_id: int) -> DataFrame:
        """Return stored reports, as of ``batch_id``, for each ``f_id`` from ``track_start`` through ``track_end``."""
        bounds = ("track_start", "track_end")
        stored = self._scan(
            batch_id + 1, touched_hours(tracks, *map(F.unix_seconds, bounds))
        )
        intervals = broadcast_if_small(tracks.select("f_id", *bounds), BROADCAST_KEYS)
        return interval_join(
            stored, intervals, ["f_id"], "t", *bounds, closed=True
        ).drop(*bounds)

    def _scan(
        self, before_batch: int, hour_ranges: Sequence[tuple[int, int]]
    ) -> DataFrame:
        """Read the reports in ``hour_ranges``, using partition pruning on month and row group skipping on hour."""
        month_filters = [
            f"month BETWEEN {_month_of(start)} AND {_month_of(end)}"
            for start, end in hour_ranges
        ]
        hour_filters = [f"hour BETWEEN {start} AND {end}" for start, end in hour_ranges]
        stored = (
            self.table.history(before_batch)
            .filter(" OR ".join(month_filters) or "false")
            .filter(" OR ".join(hour_filters) or "false")
        )
        return stored.select(*self.columns)


def _with_time_partitions(reports: DataFrame) -> DataFrame:
    return reports.withColumn("hour", time_bucket("t", SECONDS_PER_HOUR)).withColumn(
        "month", F.expr(_month_of("hour"))
    )


def _sort_by_time(reports: DataFrame) -> DataFrame:
    """Sort by time, sizing partitions by row count because compressed size is a poor estimate of memory use."""
    return repartition_for_rows(
        reports, "month", *REPORT_KEY, in_order=True
    ).sortWithinPartitions("month", "t")


def _month_of(hour: int | str) -> str:
    return f"trunc(date_from_unix_date(int(floor({hour} / 24))), 'month')"
