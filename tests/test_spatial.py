"""Check spatial operators against brute-force results on every size-dependent code path."""

import math
import random
from functools import partial
from itertools import product
from unittest.mock import Mock

import pytest

from holdshort.operators import crowds, nearest, proximity
from holdshort.operators.graph import connected_components
from holdshort.operators.nearest import nearest_point_join
from holdshort.operators.polygons import ZoneIndex, point_in_polygon_join
from holdshort.operators.proximity import (
    connected_groups,
    find_skewed_timestamps,
    nearest_neighbours,
)
from tests.support import at, sort_rows, collect_sorted_rows

ZONE_SCHEMA = "zone_name string, ring array<struct<x: double, y: double>>"
POINT_SCHEMA = "t timestamp, id string, x double, y double, labels array<string>"
RADIUS = 150.0


def ring_contains_point(ring, x, y) -> bool:
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]]):
        if (
            (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
            and (x - x1) * (x - x2) <= 0
            and (y - y1) * (y - y2) <= 0
        ):
            return True
        inside ^= (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    return inside


@pytest.mark.parametrize(
    "options", [{"cell_budget": 4}, {"cell_budget": 400, "broadcast_entries": 0}, {}]
)
def test_zone_sets_follow_even_odd_rule_and_include_boundaries(table, options):
    rng = random.Random(0)
    zones = [
        (
            f"z{n % 6}",
            [
                (rng.randint(-12, 12), rng.randint(-12, 12))
                for _ in range(rng.randint(3, 9))
            ],
        )
        for n in range(9)
    ]
    zones += [
        (
            "keyhole",
            [
                (-8, -8),
                (8, -8),
                (8, 8),
                (-8, 8),
                (-8, -8),
                (-4, -4),
                (-4, 4),
                (4, 4),
                (4, -4),
                (-4, -4),
            ],
        )
    ]
    zones += [("flat", [(0, 4), (8, 4), (3, 4)]), ("dot", [(1, 1)] * 3)]
    points = [(x / 2, y / 2) for x, y in product(range(-26, 27), repeat=2)]
    expected = [
        (
            x,
            y,
            sorted({name for name, ring in zones if ring_contains_point(ring, x, y)}),
        )
        for x, y in points
    ]
    unmatched_points = [(None, 0.0), (0.0, None), (1e300, -1e300)]
    index = ZoneIndex.build(table(zones, ZONE_SCHEMA), **options)
    result = index.zone_sets(table(points + unmatched_points, "x double, y double"))
    assert collect_sorted_rows(result) == sort_rows(
        expected + [(*point, []) for point in unmatched_points]
    )


def test_point_in_polygon_join_keeps_unmatched_points(table):
    zones_df = table(
        [
            (name, [(0, 0), (size, 0), (0, size)])
            for name, size in (("small", 2), ("large", 9))
        ],
        ZONE_SCHEMA,
    )
    result = point_in_polygon_join(
        table([(1, 1), (9, 9)], "x double, y double"), zones_df
    )
    assert collect_sorted_rows(result) == [
        (1, 1, "large"),
        (1, 1, "small"),
        (9, 9, None),
    ]


@pytest.fixture(scope="module")
def points():
    """Return 1 to 150 points per timestamp on a 30 m grid to cover exact-radius distances, ties and coincident points."""
    rng = random.Random(1)
    rows = [
        (
            t,
            f"{rng.choice('aZé')}{n}",
            30.0 * rng.randint(-extent, extent),
            30.0 * rng.randint(-extent, extent),
            rng.choice([[], [], [], ["q"], ["p", "r"]]),
        )
        for t, (num_points, extent) in enumerate(
            [(1, 5), (2, 0), (8, 9), (40, 3), (150, 35)]
        )
        for n in range(num_points)
    ]
    return rows + [
        (9, f"c{n * 7 % 30}", 150.0 * n + 1.5 * (n > 20), 0.0, ["end"] * (n == 0))
        for n in range(30)
    ]


@pytest.fixture(params=[1_000, 10, 0], ids=["no crowds", "some crowds", "only crowds"])
def located(request, spark, table, points, monkeypatch):
    """Yield the points DataFrame and its skewed timestamps, using tiny batches and chunks to exercise their boundaries."""
    monkeypatch.setattr(crowds, "CHUNK_SITES", 3)
    monkeypatch.setattr(proximity, "CROWD_LIMIT", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    points_df = table([(at(t), *rest) for t, *rest in points], POINT_SCHEMA)
    yield points_df, find_skewed_timestamps(points_df, "t", request.param)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def distances_to_other_points(point, points):
    return [
        (math.dist(point[2:4], p[2:4]), p)
        for p in points
        if p[0] == point[0] and p is not point
    ]


def test_connected_groups_include_transitive_neighbours(located, points):
    adjacency = {
        point[:2]: [
            p
            for distance, p in distances_to_other_points(point, points)
            if distance <= RADIUS
        ]
        for point in points
    }
    expected = []
    for point in points:
        group = [point]
        for member in group:
            group += [p for p in adjacency[member[:2]] if p not in group]
        labels = sorted({label for member in group for label in member[4]})
        expected.append(
            (
                *point[:2],
                min(member[1] for member in group),
                len(group),
                len(adjacency[point[:2]]),
                labels,
            )
        )
    points_df, skewed_timestamps = located
    label_regular = partial(
        proximity.share_labels, ts="t", radius=RADIUS, labels="labels"
    )
    label_skewed = partial(
        crowds.share_labels, ts="t", key="id", radius=RADIUS, labels="labels"
    )
    labelled_df = proximity.apply_with_skew_split(
        points_df, "t", label_regular, label_skewed, skewed_timestamps
    )
    result = connected_groups(points_df, "t", "id", RADIUS, skewed_timestamps).join(
        labelled_df, ["t", "id"]
    )
    assert collect_sorted_rows(
        result, "t", "id", "group_id", "group_size", "n_neighbours", "group_labels"
    ) == sort_rows(expected)


def test_nearest_neighbours_break_ties_by_id(located, points):
    candidates = {
        point[:2]: [
            (d, p[1]) for d, p in distances_to_other_points(point, points) if d < RADIUS
        ]
        for point in points
    }
    points_df, skewed_timestamps = located
    result = collect_sorted_rows(
        nearest_neighbours(points_df, "t", "id", RADIUS, skewed_timestamps),
        "t",
        "id",
        "distance",
        "nearest_id",
    )
    assert result == sort_rows(
        (*key, *min(neighbours)) for key, neighbours in candidates.items() if neighbours
    )


def test_connected_components_of_shuffled_path_graph(table):
    nodes = random.Random(2).sample(range(200), 200)
    edges = [("chain", a, b) for a, b in zip(nodes, nodes[1:])] + [
        ("pair", 7, 9),
        ("pair", 9, 7),
        ("loop", 1, 1),
    ]
    result = connected_components(
        table(edges, "graph string, src int, dst int"), ["graph"]
    )
    assert collect_sorted_rows(result) == [
        *(("chain", node, 0) for node in range(1, 200)),
        ("pair", 9, 7),
    ]


@pytest.mark.parametrize("targets_per_task", [10_000, 70])
def test_nearest_point_join_has_no_distance_limit(table, targets_per_task):
    rng = random.Random(3)
    targets = [
        (n, 2.0 * rng.randint(-20, 20), 2.0 * rng.randint(-20, 20)) for n in range(300)
    ]
    probes = [
        (n, float(rng.randint(-50, 50)), float(rng.randint(-50, 50)))
        for n in range(1_500)
    ] + [(-1, 1e6, 0.0)]
    result = nearest_point_join(
        table(probes, "probe int, x double, y double"),
        table(targets, "target int, x double, y double"),
        ["probe"],
        ["target"],
        targets_per_task,
    )
    expected = [
        (
            n,
            *min(
                (math.sqrt((x - a) ** 2 + (y - b) ** 2), target)
                for target, a, b in targets
            ),
        )
        for n, x, y in probes
    ]
    assert collect_sorted_rows(result, "probe", "distance", "target") == sort_rows(
        expected
    )


def test_nearest_point_join_prunes_distant_partitions(table, monkeypatch):
    """One of ten spatial partitions receives most probes and is split. Probe -1 lies halfway between two partitions."""
    monkeypatch.setattr(nearest, "PROBES_PER_TASK", 7)
    monkeypatch.setattr(
        nearest, "_meetings", search_spy := Mock(wraps=nearest._meetings)
    )
    targets_df = table(
        [(-n, float(n), 0.0) for n in range(100)], "target int, x double, y double"
    )
    probes_df = table(
        [(-1, 59.5, 0.0), *((n, 25.0, 1.0) for n in range(30))],
        "probe int, x double, y double",
    )
    result = nearest_point_join(
        probes_df, targets_df, ["probe"], ["target"], targets_per_task=10
    )
    assert collect_sorted_rows(result) == [
        (-1, -60, 0.5),
        *((n, -25, 1.0) for n in range(30)),
    ]
    assert [call.args[0].count() for call in search_spy.call_args_list] == [31, 1]
