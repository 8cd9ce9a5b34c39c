"""Streaming jobs for the live flight-plan feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.columns import PLAN_KEY
from holdshort.operators.sequence import sessionize
from holdshort.plans.flights import RULES, FlightRules, best_times, usable_updates
from holdshort.session import checkpointed
from holdshort.sources.incremental import KeyedTable, spans_near
from holdshort.sources.store import OutputStore
from holdshort.streaming.runner import StreamingJob


class LiveBursts(StreamingJob):
    """Sessionize near-simultaneous updates into bursts. A late update may merge two existing bursts."""

    def __init__(self, store: OutputStore, rules: FlightRules = RULES):
        super().__init__(store)
        self.rules = rules
        schema = "sfplid long, acid string, burst_start timestamp, burst_end timestamp, n_updates long, last_log_id long"
        self.bursts = KeyedTable(
            store, "bursts", schema, [*PLAN_KEY, "burst_start"], ["burst_end"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable_updates(stream).select(*PLAN_KEY, "t", "log_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_bursts = batch_df.groupBy(
            *PLAN_KEY, F.col("t").alias("burst_start"), F.col("t").alias("burst_end")
        ).agg(F.count("*").alias("n_updates"), F.max("log_id").alias("last_log_id"))
        range_filter = spans_near(
            batch_df,
            PLAN_KEY,
            ("t", "t"),
            ("burst_start", "burst_end"),
            self.rules.burst_gap,
        )
        stored = checkpointed(self.bursts.current(batch_id, range_filter))
        merged = (
            sessionize(
                stored.unionByName(new_bursts),
                PLAN_KEY,
                "burst_start",
                self.rules.burst_gap + 1,
                "burst_end",
            )
            .groupBy(*PLAN_KEY, F.col("session_start").alias("burst_start"))
            .agg(
                F.max("burst_end").alias("burst_end"),
                F.sum("n_updates").alias("n_updates"),
                F.max(F.struct("burst_end", "last_log_id"))["last_log_id"].alias(
                    "last_log_id"
                ),
            )
        )
        self.bursts.replace(stored, merged, batch_id)

    def result(self) -> DataFrame:
        return self.bursts.current()


class FlightBoard(StreamingJob):
    """Upsert the latest snapshot of each flight plan. All state is in the table, so streaming state does not grow."""

    _SHOWN = (
        "t",
        "adep",
        "dest",
        "trwy",
        "depgnr",
        "atd",
        "ata",
        "obt_predict",
        "at_predict",
    )

    def __init__(self, store: OutputStore):
        super().__init__(store)
        schema = (
            "sfplid long, acid string, t timestamp, adep string, dest string, trwy string, depgnr string, "
            "atd timestamp, ata timestamp, obt_predict timestamp, at_predict timestamp, log_id long, n_updates long"
        )
        self.board = KeyedTable(store, "board", schema, PLAN_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        updates = best_times(usable_updates(stream)).withColumn(
            "n_updates", F.lit(1).cast("long")
        )
        return updates.select(*self.board.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_keys = batch_df.select(*PLAN_KEY).distinct()
        stored = self.board.current(
            batch_id, lambda df: df.join(updated_keys, list(PLAN_KEY), "left_semi")
        )
        latest = F.max_by(
            F.struct(*self._SHOWN, "log_id"), F.struct("t", "log_id")
        ).alias("latest")
        merged = (
            stored.unionByName(batch_df)
            .groupBy(*PLAN_KEY)
            .agg(latest, F.sum("n_updates").alias("n_updates"))
        )
        self.board.upsert(merged.select("*", "latest.*"), batch_id)

    def result(self) -> DataFrame:
        return self.board.current().drop("log_id")
