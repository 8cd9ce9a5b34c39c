"""Incremental updates to the stored movements from late-arriving position reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.functions.text import flatten
from holdshort.functions.times import SECONDS_PER_DAY, add_seconds, time_bucket
from holdshort.operators.intervals import interval_join
from holdshort.operators.lookups import broadcast_if_small
from holdshort.operators.polygons import ZoneIndex
from holdshort.operators.sequence import BUCKET, session_blocks
from holdshort.plans.movements import taxi_movements
from holdshort.plans.tracks import (
    RULES,
    STATE,
    SurfaceRules,
    detect_queues,
    reduce_reports,
    track_id,
)
from holdshort.session import checkpointed, repartition_for_rows
from holdshort.sources.incremental import KeyedTable, spans_near
from holdshort.sources.position_store import BROADCAST_KEYS, REPORT_KEY, PositionStore
from holdshort.sources.store import OutputStore

_SPAN = ("track_start", "track_end")
_SCHEMA = (
    "f_id_sep string, f_id string, track_start timestamp, track_end timestamp, movement_type string, "
    "t_taxi_start timestamp, t_taxi_end timestamp, t_taxi long, rwy string, red_zone string, "
    "s_missed_rwy long, s_missed_red_zone long, t_spent string"
)


class MovementHistory:
    """Movement table with one row per track in the store's ``positions`` and ``t_spent`` serialized as a string."""

    def __init__(
        self, store: OutputStore, zones: ZoneIndex, rules: SurfaceRules = RULES
    ):
        self.positions = PositionStore(store)
        self.zones = zones
        self.rules = rules
        self.table = KeyedTable(
            store, "movement_history", _SCHEMA, ["f_id_sep"], ["track_end"]
        )

    def start_from(self, positions: DataFrame) -> None:
        """Run the initial load, writing ``positions`` and all their movements as batch 0."""
        stored = self.positions.append(positions, 0)
        self.table.upsert(
            self._movements(
                detect_queues(stored, self.zones, self.rules), self._blocks(stored)
            ),
            0,
        )

    def revise(self, new_reports: DataFrame, batch_id: int) -> None:
        """Recompute the tracks that newly stored reports extend or merge, or whose queues they may have changed.

        A report only affects queues at its own timestamp, so other tracks are read as neighbours but not updated.
        """
        gap = self.rules.track_gap
        concurrent = checkpointed(
            self.positions.sharing_seconds(new_reports, batch_id).select(*REPORT_KEY)
        )
        candidates = checkpointed(
            self.table.current(
                batch_id, spans_near(concurrent, ["f_id"], ("t", "t"), _SPAN, gap)
            )
        )
        since = add_seconds("track_start", -gap)
        until = add_seconds("track_end", gap)
        intervals = candidates.select(
            "f_id_sep", "f_id", since.alias("since"), until.alias("until")
        )
        intervals = broadcast_if_small(intervals, BROADCAST_KEYS)
        stale_ids = (
            interval_join(concurrent, intervals, ["f_id"], "t", "since", "until")
            .select("f_id_sep")
            .distinct()
        )
        stale = checkpointed(candidates.join(stale_ids, "f_id_sep", "left_semi"))

        affected = checkpointed(
            self.positions.of_tracks(stale, batch_id)
            .unionByName(new_reports)
            .select(*REPORT_KEY)
        )
        blocks = self._blocks(affected)
        tagged = (
            detect_queues(
                self.positions.sharing_seconds(affected, batch_id),
                self.zones,
                self.rules,
            )
            .withColumn("block", time_bucket("t", gap))
            .join(
                broadcast_if_small(blocks.select("f_id", "block"), BROADCAST_KEYS),
                ["f_id", "block"],
                "left_semi",
            )
        )
        self.table.replace(stale, self._movements(tagged, blocks), batch_id)

    def _blocks(self, reports: DataFrame) -> DataFrame:
        """Split complete tracks into blocks of ``track_gap`` seconds. A callsign's tracks never share a block."""
        return checkpointed(
            session_blocks(
                reports, ["f_id"], "t", self.rules.track_gap, F.count("*").alias("n")
            )
        )

    def _movements(self, tagged: DataFrame, blocks: DataFrame) -> DataFrame:
        (n_reports,) = blocks.agg(F.zeroifnull(F.sum("n"))).first()
        reports = tagged.select(
            *REPORT_KEY, *STATE, time_bucket("t", SECONDS_PER_DAY).alias(BUCKET)
        )
        states = checkpointed(
            reduce_reports(
                repartition_for_rows(reports, "f_id", BUCKET, rows=n_reports),
                self.rules,
            )
        )
        track_ends = blocks.groupBy(track_id("session_start")).agg(
            F.max("last").alias("track_end")
        )
        return flatten(taxi_movements(states)).join(track_ends, "f_id_sep")
