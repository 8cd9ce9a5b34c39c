"""Surface radar jobs: tracks, zones, queues, taxi times and the airfield map."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.functions.text import flatten
from holdshort.functions.times import SECONDS_PER_DAY, clean_epochs
from holdshort.jobs.airport import Airport
from holdshort.plans import maps, movements, tracks
from holdshort.session import checkpointed
from holdshort.sources.backfill import SLICES_PER_COMMIT, SliceSpec, backfill_slices
from holdshort.sources.store import OutputStore
from holdshort.sources.tables import read_table
from holdshort.sources.zones import write_zone_file


def track_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each callsign's position reports into tracks using a 30-minute gap, and measure lost contact."""
    return tracks.track_summaries(read_table(spark, data_dir, "positions"))


def position_zone_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each position report with its zones and the runway it is holding for."""
    airport = Airport(spark, data_dir)
    tagged = tracks.tag_positions(airport.table("positions"), airport.zone_index)
    return flatten(tagged.select("t", "f_id", "locs", "own_queue"))


def slow_traffic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster slow traffic at each second into connected components, linking targets within 150 m."""
    groups = tracks.cluster_slow_traffic(read_table(spark, data_dir, "positions"))
    return groups.selectExpr(
        "t", "f_id", "group_id AS group_f_id", "group_size", "n_neighbours"
    )


def runway_queue_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each runway queue at each second, regardless of their position in the queue."""
    airport = Airport(spark, data_dir)
    return tracks.queue_members(airport.table("positions"), airport.zone_index)


def track_states_reduce(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reduce position reports to each track's zone or queue changes, and write them sorted by time."""
    states = checkpointed(Airport(spark, data_dir).track_states.drop("previous"))
    key_cols = ["t", "f_id_sep"]
    return flatten(
        OutputStore(spark, out_dir).materialize(
            "track_states", states, sort_by=key_cols, unique=key_cols
        )
    )


def track_states_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
    slice_seconds: int = 4 * SECONDS_PER_DAY,
    lookback_seconds: int = 2 * SECONDS_PER_DAY,
    slices_per_commit: int = SLICES_PER_COMMIT,
) -> DataFrame:
    """Backfill track states in time slices, so that an interrupted run resumes from the unfinished slices.

    A slice only reads data from the start of its lookback window to its own end. Lost-contact time is therefore
    truncated at the slice's end, and a track older than the lookback takes its id from its first report in the window.
    """
    airport = Airport(spark, data_dir)
    slice_spec = SliceSpec(slice_seconds, lookback_seconds)
    states = backfill_slices(
        airport.table("positions"),
        "t",
        partial(
            tracks.reduce_track_slices, zones=airport.zone_index, slicing=slice_spec
        ),
        slice_spec,
        OutputStore(spark, out_dir),
        f"track_states_by_{slice_seconds}s",
        tracks.STATE_SCHEMA,
        start,
        stop,
        slices_per_commit,
    )
    return flatten(
        states.select(F.timestamp_seconds("slice").alias("slice_start"), "*").drop(
            "slice"
        )
    )


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when tracks enter or leave a runway or stand area, or become airborne."""
    return movements.zone_transitions(Airport(spark, data_dir).track_states)


def track_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each track's dwell time in seconds per zone and per runway queue."""
    return movements.dwell_times(Airport(spark, data_dir).track_states)


def taxi_movements_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per track with its direction, taxi time, runway, stand area and dwell times."""
    table = movements.taxi_movements(
        checkpointed(Airport(spark, data_dir).track_states)
    )
    return flatten(OutputStore(spark, out_dir).materialize("movements", table))


def runway_taxi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise inbound and outbound taxi times per runway from raw position reports."""
    return movements.runway_summary(
        checkpointed(
            movements.classify_movements(Airport(spark, data_dir).track_states)
        )
    )


def surface_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of all airfield traffic at the time of each start-up request."""
    requests = clean_epochs(
        read_table(spark, data_dir, "flight_log").selectExpr("asrt AS t"), ["t"]
    )
    return tracks.snapshot_at(
        read_table(spark, data_dir, "positions").drop("ssr"), requests
    )


def nearest_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other aircraft or vehicle within 150 m of each position report."""
    return tracks.nearest_targets(read_table(spark, data_dir, "positions"))


def approx_zone_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct callsigns in each zone, per month and overall."""
    airport = Airport(spark, data_dir)
    return tracks.zone_visitors(
        tracks.tag_positions(airport.table("positions"), airport.zone_index)
    )


def nearest_map_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each position report to the nearest vertex of the airfield map."""
    return maps.snap_to_drawing(
        read_table(spark, data_dir, "positions"),
        read_table(spark, data_dir, "map_shapes"),
    )


def map_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the map's lines and polylines into straight segments."""
    return maps.polyline_segments(read_table(spark, data_dir, "map_shapes"))


def red_zones_from_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the map's stand outlines to two zone files: one with a name per ring, one with all as ``red_zone``."""
    store = OutputStore(spark, out_dir)
    zones = checkpointed(
        maps.polylines_to_zones(read_table(spark, data_dir, "map_shapes")).filter(
            "size(ring) > 0"
        )
    )
    rings = zones.withColumnRenamed("shape_id", "ring_no")
    for name, named_rings in (
        ("numbered", rings),
        ("merged", rings.withColumn("zone_name", F.lit("red_zone"))),
    ):
        write_zone_file(
            named_rings, store.claim(f"red_zones/file_name={name}.json"), "overwrite"
        )
    return maps.vertices(zones, "ring")
