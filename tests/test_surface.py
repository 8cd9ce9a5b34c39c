"""Tests for queues and taxi movements, with hand-calculated expected values."""

import pytest
from pyspark.sql import functions as F

from holdshort.operators.polygons import ZoneIndex
from holdshort.plans import movements, tracks
from tests.support import BASE_EPOCH, at, collect_sorted_rows

ARRIVAL = [
    (0, ["air", "rwy_06/24"]),
    (25, ["rwy_06/24"]),
    (55, []),
    (355, ["red_zone_01"]),
]


@pytest.fixture
def movement(table):
    """Return a function that computes one track's taxi movement from (second, zones) or (second, zones, queues) states."""

    def compute_movement(states):
        rows = [
            (f"X_1_{BASE_EPOCH}", at(second), locs, *(queue or [[]]), 0)
            for second, locs, *queue in states
        ]
        schema = "f_id_sep string, t timestamp, locs array<string>, queue array<string>, s_missed long"
        return movements.taxi_movements(table(rows, schema)).first()

    return compute_movement


def test_departure_taxis_from_stand_to_runway(movement):
    stand = ["ramp", "red_zone_03"]
    runway = ["rwy_18R/36L"]
    row = movement(
        [
            (0, stand),
            (70, ["ramp"]),
            (190, [], ["36L"]),
            (490, runway),
            (530, ["air", *runway]),
        ]
    )
    assert (row.f_id, row.movement_type, row.t_taxi, row.rwy, row.red_zone) == (
        "X_1",
        "dep",
        420,
        "18R/36L",
        "03",
    )
    assert row.t_spent == {
        "ramp": 190,
        "red_zone_03": 70,
        "xramp": 120,
        "36L_queue": 300,
        "rwy_18R/36L": 40,
    }


def test_arrival_taxis_from_runway_to_stand(movement):
    row = movement(ARRIVAL)
    assert (row.movement_type, row.t_taxi, row.rwy, row.red_zone) == (
        "arr",
        300,
        "06/24",
        "01",
    )


def test_track_with_arrival_and_departure_has_null_taxi_time(movement):
    row = movement([*ARRIVAL, (800, []), (1_100, ["rwy_06/24"])])
    assert (row.movement_type, row.t_taxi, row.rwy) == ("double", None, None)


@pytest.fixture
def line_up(table):
    """Return positions for five aircraft 150 m apart; the first is in the holding area and the fourth is moving."""
    rows = [
        (at(t), callsign, 150.0 * i, 0.0, 40 if callsign == "D" else 2)
        for t in (0, 1)
        for i, callsign in enumerate("ABCDE")
    ]
    return table(rows, "t timestamp, f_id string, x double, y double, gs long")


def test_queue_ends_before_first_moving_aircraft(table, line_up):
    holding_area = [("24_threshold_a", [(-10, -10), (10, -10), (0, 10)])]
    zone_index = ZoneIndex.build(
        table(
            holding_area, "zone_name string, ring array<struct<x: double, y: double>>"
        )
    )
    members_df = tracks.queue_members(line_up.filter(F.col("t") == at(0)), zone_index)
    assert collect_sorted_rows(members_df) == [
        (0, "A", "24", True),
        (0, "B", "24", False),
        (0, "C", "24", False),
    ]
    assert (
        tracks.queue_members(
            line_up, zone_index, tracks.SurfaceRules(link_distance=149)
        ).count()
        == 2
    )


def test_snapshot_filters_by_callsign(table, line_up):
    timestamps_df = table([(at(1),), (at(1),), (at(7),)], "t timestamp")
    assert collect_sorted_rows(
        tracks.snapshot_at(line_up, timestamps_df, "B"), "t", "f_id", "x"
    ) == [(1, "B", 150.0)]
