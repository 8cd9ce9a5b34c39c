"""Test that the jobs' physical plans avoid operators that would not scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from holdshort.jobs import audits, datasets, departures, feedback, reports, surface
from holdshort.jobs.airport import Airport
from holdshort.operators import proximity
from holdshort.plans import tracks
from holdshort.plans.movement_history import MovementHistory
from holdshort.sources.position_store import PositionStore
from holdshort.sources.store import OutputStore
from holdshort.sources.tables import read_table
from holdshort.streaming.surface import LiveTaxiTimes
from tests.support import BASE_EPOCH, data_folder, collect_sorted_rows

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|(Sort|Window|MapInArrow) .*\n.*Exchange SinglePartition"
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or written to Parquet during a test."""
    captured_plans = []

    def capture_plans(cls: type, method: str, get_df) -> None:
        original = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return captured_plans


@pytest.mark.parametrize(
    "job",
    [
        departures.departure_features_build,
        surface.runway_taxi_summary,
        surface.nearest_map_vertex,
        surface.red_zones_from_map,
        audits.runway_plan_overlap_audit,
        audits.feature_join_fanout_audit,
        datasets.model_feature_matrix,
        reports.queue_dwell_columns,
        feedback.feedback_tuning,
    ],
)
def test_no_cross_join_row_udf_or_single_partition_sort(spark, plans, job):
    plans.append(physical_plan(job(spark, data_folder("sf0.001"))))
    assert len(plans) > 1
    assert not [
        match.group()
        for plan in plans
        if (match := UNSCALABLE_PLAN_PATTERN.search(plan))
    ]


def test_unscalable_plan_pattern_detects_global_window(spark):
    assert UNSCALABLE_PLAN_PATTERN.search(
        physical_plan(spark.range(9).selectExpr("row_number() OVER (ORDER BY -id)"))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = physical_plan(
        reports.approx_taxi_time_quantiles(spark, data_folder("sf0.001"))
    )
    assert "EqualTo(horizon,0)" in plan
    assert (
        "ReadSchema: struct<horizon:bigint,t_taxi:bigint,final_trwy:string,depgnr:string>"
        in plan
    )


def test_position_store_scan_is_pruned_to_batch_hours(spark):
    positions_df = read_table(spark, data_folder("sf0.001"), "positions")
    store = PositionStore(OutputStore(spark))
    store.append(positions_df, 0)
    plan = physical_plan(
        store.sharing_blocks(positions_df.orderBy("t").limit(1), [], 600, 0)
    )
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ >= 2023-01-01", plan)
    assert "GreaterThanOrEqual(hour," in plan


def test_queue_members_shuffles_reports_once(spark):
    airport = Airport(spark, data_folder("sf0.001"))
    members_df = tracks.queue_members(airport.table("positions"), airport.zone_index)
    members_df.collect()
    plan = physical_plan(members_df).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"- Exchange hashpartitioning", plan))
        == plan.count("FileScan")
        == 1
    )
    assert plan.count("MapInArrow") == 1 and "n_neighbours" not in plan


def test_skewed_timestamp_bypasses_per_timestamp_sweep(spark):
    num_reports = 3 * proximity.CROWD_LIMIT
    collinear_df = spark.range(num_reports).selectExpr(
        f"timestamp_seconds({BASE_EPOCH}) AS t",
        "string(id) AS f_id",
        "id / 16D AS x",
        "0D AS y",
        "0L AS gs",
    )
    assert proximity.find_skewed_timestamps(collinear_df, "t").count() == 1
    clusters_df = (
        tracks.cluster_slow_traffic(collinear_df)
        .groupBy("group_id", "group_size")
        .agg(F.min("n_neighbours"), F.max("n_neighbours"))
    )
    assert clusters_df.collect() == [("0", num_reports, 2_400, 4_800)]


def test_position_store_insert_shuffles_batch_once(spark, plans):
    def make_reports(first_id: int, count: int):
        timestamp_expr = f"timestamp_seconds({BASE_EPOCH} + id DIV 2) AS t"
        return spark.range(count).selectExpr(
            f"{first_id} + id AS report_id", timestamp_expr, "'A' AS f_id"
        )

    store = PositionStore(OutputStore(spark), ["report_id", "t", "f_id"])
    store.add_new(make_reports(100, 4), ["report_id"], 0)
    store.add_new(make_reports(0, 8), ["report_id"], 1)
    assert sorted(row.report_id for row in store.reports().collect()) == [
        4,
        6,
        100,
        102,
    ]
    assert plans[-1].count("Exchange") == 1


def test_taxi_times_shuffle_reports_once(spark, plans, awkward_dir):
    airport = Airport(spark, awkward_dir)
    tracks.reduce_tracks(airport.table("positions"), airport.zone_index, queues=False)
    assert plans[-1].count("- Exchange") == plans[-1].count("FileScan") == 1


def test_nearest_target_shuffles_reports_once(spark, awkward_dir):
    assert (
        physical_plan(surface.nearest_target(spark, awkward_dir)).count("- Exchange")
        == 1
    )


def test_nearest_map_vertex_partition_count_scales_with_row_count(
    spark, awkward_dir, monkeypatch
):
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    num_rows = read_table(spark, awkward_dir, "positions").count()
    monkeypatch.setattr(
        "holdshort.session.ROWS_PER_SHUFFLE_TASK", num_rows // num_tasks
    )
    snapped_df = surface.nearest_map_vertex(spark, awkward_dir)
    assert "Aggregate" not in physical_plan(snapped_df).rpartition("Exchange")[2]
    assert snapped_df.rdd.getNumPartitions() >= num_tasks


def test_horizons_are_exported_without_a_sort(spark, awkward_dir):
    datasets.horizon_files_read(spark, awkward_dir)
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 4


@pytest.fixture
def large_tables(spark):
    """Disable automatic size-based broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_stationary_reports(spark, callsign: str, *range_args: int):
    """Build position reports for a stationary target at the second offsets given by ``range_args``."""
    key_exprs = [f"timestamp_seconds({BASE_EPOCH} + id) AS t", f"'{callsign}' AS f_id"]
    zero_exprs = [
        f"0L AS {name}" for name in ("trk", "ssr", "fl", "gs", "heading", "mode_s")
    ]
    return spark.range(*range_args, numPartitions=1).selectExpr(
        "id AS report_id", *key_exprs, "0D AS x", "0D AS y", *zero_exprs
    )


def test_position_store_returns_only_matching_seconds_without_shuffle(
    spark, large_tables
):
    store = PositionStore(OutputStore(spark))
    store.append(make_stationary_reports(spark, "A", -200, 200), 0)
    matched_df = store.sharing_seconds(
        make_stationary_reports(spark, "B", -118, 300, 59), 0
    )
    assert "- Exchange" not in physical_plan(matched_df)
    assert collect_sorted_rows(matched_df, "t") == [
        (second,) for second in range(-118, 200, 59)
    ]


def test_late_reports_revise_movements_without_shuffle_join_on_reports(
    spark, plans, awkward_dir, large_tables
):
    history = MovementHistory(
        OutputStore(spark), Airport(spark, awkward_dir).zone_index
    )
    history.start_from(
        make_stationary_reports(spark, "A", 0, 6_001, 3_000).union(
            make_stationary_reports(spark, "B", 0, 9)
        )
    )
    late_df = history.positions.add_new(
        make_stationary_reports(spark, "A", 1_500, 1_501), ["report_id"], 1
    )
    plans.clear()
    history.revise(late_df, 1)
    assert not [
        plan for plan in plans if "hour:bigint" in plan and "SortMergeJoin" in plan
    ]
    track_intervals = collect_sorted_rows(
        history.table.current(), "f_id", "track_start", "track_end"
    )
    assert track_intervals == [("A", 0, 3_000), ("A", 6_000, 6_000), ("B", 0, 8)]


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_live_taxi_times_summarise_stored_reports_in_one_shuffle(
    spark, awkward_dir, large_tables, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(
        "holdshort.sources.position_store.BROADCAST_KEYS", broadcast_keys
    )
    job = LiveTaxiTimes(OutputStore(spark), Airport(spark, awkward_dir).zones)
    stored_df = job.positions.append(make_stationary_reports(spark, "A", 0, 9), 0)
    plan = physical_plan(
        job._summarise(
            job.positions.sharing_blocks(stored_df, ["f_id"], job.rules.track_gap, 0)
        )
    )
    assert plan.count("- Exchange hashpartitioning(f_id") == 1


def test_queue_detection_tags_reports_once(spark, awkward_dir):
    airport = Airport(spark, awkward_dir)
    queues_df = tracks.detect_queues(airport.table("positions"), airport.zone_index)
    assert physical_plan(queues_df).count("BroadcastHashJoin") == 1
    members_df = tracks.queue_members(airport.table("positions"), airport.zone_index)
    expected = collect_sorted_rows(members_df, "t", "f_id", "queue_name")
    assert (
        expected
        and collect_sorted_rows(queues_df.select("t", "f_id", F.explode("queue")))
        == expected
    )
