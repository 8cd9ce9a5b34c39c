"""Streaming jobs for the live position feed. Each persists its input and recomputes only rows affected by new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdshort.functions.times import time_bucket
from holdshort.operators.dedup import union_all
from holdshort.operators.intervals import interval_join
from holdshort.operators.polygons import ZoneIndex
from holdshort.operators.sequence import sessionize
from holdshort.plans.movements import (
    ARRIVAL_ENDS,
    DEPARTURE_ENDS,
    TIMED_TYPES,
    movement_endpoints,
    taxi_endpoint_aggregates,
    taxi_endpoints,
)
from holdshort.plans.tracks import (
    RULES,
    SurfaceRules,
    is_slow,
    queue_lengths,
    queue_members,
    tag_positions,
)
from holdshort.session import checkpointed
from holdshort.sources.incremental import KeyedTable, spans_near
from holdshort.sources.position_store import REPORT_KEY, PositionStore
from holdshort.sources.store import OutputStore
from holdshort.streaming.runner import StreamingJob

TRACK_KEY = ("f_id", "track_start")
_SPAN = ("track_start", "track_end")
_LOCATED = (*REPORT_KEY, "x", "y", "gs")
_TRACK = "f_id string, track_start timestamp, track_end timestamp, n_reports long"
_MOVEMENT = "movement_type string, t_taxi_start timestamp, t_taxi_end timestamp, t_taxi long, rwy string, red_zone string"
_BLOCK = (
    "f_id string, block long, t timestamp, locs array<string>, last_locs array<string>, "
    + ", ".join(
        f"{name} struct<t: timestamp, place: string, s_missed: long>"
        for name in ARRIVAL_ENDS + DEPARTURE_ENDS
    )
)


class StoredPositions(StreamingJob):
    """Store the first report received for each timestamp and callsign. Subclasses keep a subset of ``columns``."""

    columns: Sequence[str] | None = None

    def __init__(self, store: OutputStore):
        super().__init__(store)
        self.positions = PositionStore(store, self.columns)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*dict.fromkeys(["report_id", *self.positions.columns]))

    def hold(self, batch_df: DataFrame) -> DataFrame:
        """Skip materializing the batch: it is a projection of the source files, which are smaller than a copy."""
        return batch_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.revise(self.positions.add_new(batch_df, ["report_id"], batch_id), batch_id)

    def revise(self, new_reports: DataFrame, batch_id: int) -> None:
        """Hook for updating derived tables after ``new_reports`` have been stored."""

    def result(self) -> DataFrame:
        return self.positions.reports()


class LiveTracks(StoredPositions):
    """Sessionize reports into ground tracks, extending and merging tracks as new reports arrive."""

    columns = REPORT_KEY
    schema = _TRACK

    def __init__(self, store: OutputStore, rules: SurfaceRules = RULES):
        super().__init__(store)
        self.rules = rules
        self.tracks = KeyedTable(store, "tracks", self.schema, TRACK_KEY, ["track_end"])

    def revise(self, new_reports: DataFrame, batch_id: int) -> None:
        gap = self.rules.track_gap
        new_segments = new_reports.groupBy(
            "f_id", time_bucket("t", gap).alias("block")
        ).agg(
            F.min("t").alias("track_start"),
            F.max("t").alias("track_end"),
            F.count("*").alias("n_reports"),
        )
        stored = self.tracks.current(
            batch_id, spans_near(new_reports, ["f_id"], ("t", "t"), _SPAN, gap)
        )
        segments = checkpointed(union_all(stored, new_segments))
        sessionized = checkpointed(
            sessionize(segments, ["f_id"], "track_start", gap, until="track_end")
        )
        changed = checkpointed(
            sessionized.groupBy("f_id", "session_start")
            .agg(
                F.max("track_end").alias("track_end"),
                F.sum("n_reports").alias("n_reports"),
                F.count("block").alias("fresh"),
            )
            .filter("fresh > 0")
        )
        superseded = sessionized.filter("block IS NULL").join(
            changed, ["f_id", "session_start"], "left_semi"
        )
        updated = self.describe(
            changed.withColumnRenamed("session_start", "track_start"), batch_id
        )
        self.tracks.replace(superseded, updated, batch_id)

    def describe(self, tracks: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to store for new and changed tracks. Subclasses can override this to enrich them."""
        return tracks

    def result(self) -> DataFrame:
        return self.tracks.current()


class LiveTaxiTimes(LiveTracks):
    """Measure taxi-in and taxi-out times, updating or retracting them when late reports change a track.

    Each callsign's reports are pre-aggregated into time buckets (blocks) of ``track_gap`` seconds. A batch reads
    only the affected buckets and merges the partial aggregates, so a long-running track is not rescanned from
    its start.
    """

    columns = _LOCATED
    schema = f"{_TRACK}, {_MOVEMENT}"

    def __init__(
        self, store: OutputStore, zones: DataFrame, rules: SurfaceRules = RULES
    ):
        super().__init__(store, rules)
        self.zones = ZoneIndex.build(zones)
        self.blocks = KeyedTable(store, "blocks", _BLOCK, ["f_id", "block"], ["t"])

    def revise(self, new_reports: DataFrame, batch_id: int) -> None:
        reports = self.positions.sharing_blocks(
            new_reports, ["f_id"], self.rules.track_gap, batch_id
        )
        self.blocks.upsert(self._summarise(reports), batch_id)
        super().revise(new_reports, batch_id)

    def _summarise(self, reports: DataFrame) -> DataFrame:
        """Compute the first timestamp, first and last zones, and outermost taxi endpoints per callsign and bucket."""
        return (
            tag_positions(reports, self.zones, self.rules)
            .withColumn("block", time_bucket("t", self.rules.track_gap))
            .withColumn(
                "previous",
                F.lag(F.struct("locs")).over(
                    Window.partitionBy("f_id", "block").orderBy("t")
                ),
            )
            .filter("locs IS DISTINCT FROM previous.locs")
            .withColumns(taxi_endpoints(s_missed=None))
            .groupBy("f_id", "block")
            .agg(
                F.min("t").alias("t"),
                F.min_by("locs", "t").alias("locs"),
                F.max_by("locs", "t").alias("last_locs"),
                *taxi_endpoint_aggregates(),
            )
        )

    def describe(self, tracks: DataFrame, batch_id: int) -> DataFrame:
        range_filter = spans_near(
            tracks, ["f_id"], _SPAN, ("t", "t"), self.rules.track_gap
        )
        buckets = interval_join(
            self.blocks.current(batch_id + 1, range_filter),
            tracks,
            ["f_id"],
            "t",
            *_SPAN,
            closed=True,
        )
        prev_zones = F.lag(F.struct(F.col("last_locs").alias("locs"))).over(
            Window.partitionBy(*TRACK_KEY).orderBy("t")
        )
        boundary_endpoints = taxi_endpoints(s_missed=None)
        candidates = F.array(
            F.struct(*boundary_endpoints),
            F.struct(*(expr.alias(name) for name, expr in boundary_endpoints.items())),
        )
        return (
            buckets.withColumn("previous", prev_zones)
            .select(*tracks.columns, F.inline(candidates))
            .groupBy(*tracks.columns)
            .agg(*taxi_endpoint_aggregates())
            .transform(movement_endpoints)
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .filter(F.col("movement_type").isin(*TIMED_TYPES))
            .drop("track_end", "n_reports")
        )


class LiveQueueLengths(StoredPositions):
    """Upsert queue statistics per runway and window. New reports can only add members, so rows are never retracted."""

    columns = _LOCATED

    def __init__(
        self,
        store: OutputStore,
        zones: DataFrame,
        window_seconds: int = 600,
        rules: SurfaceRules = RULES,
    ):
        super().__init__(store)
        self.zones = ZoneIndex.build(zones)
        self.window = window_seconds
        self.rules = rules
        schema = "queue_name string, window_start timestamp, queued_reports long, peak_length long, n_callsigns long"
        self.lengths = KeyedTable(
            store, "queue_lengths", schema, ["window_start", "queue_name"]
        )

    def revise(self, new_reports: DataFrame, batch_id: int) -> None:
        slow = is_slow(self.rules)
        reports = self.positions.sharing_blocks(
            new_reports.filter(slow), [], self.window, batch_id
        ).filter(slow)
        self.lengths.upsert(
            queue_lengths(queue_members(reports, self.zones, self.rules), self.window),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.lengths.current()
