"""Check bucketed and cell-based time joins against nested-loop reference implementations."""

import random
from statistics import fmean

import pytest
from holdshort.operators.intervals import asof_join, interval_anti_join, interval_join
from holdshort.operators.trailing import trailing_means
from tests.support import at, sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def sample_boundary_times(rng, count, max_offset):
    """Sample times in seconds at or near whole minutes to exercise cell boundaries."""
    return [
        60 * rng.randrange(-max_offset // 60, max_offset // 60)
        + rng.choice([-1, 0, 0, 1, 17])
        for _ in range(count)
    ]


@pytest.mark.parametrize("closed", [False, True])
def test_interval_joins(table, closed):
    rng = random.Random(0)
    rows = [(rng.choice("ab"), rng.randrange(-60, 60)) for _ in range(80)] + [(None, 0)]
    intervals = [
        (rng.choice("ab"), start, start + rng.choice([-9, 0, 1, 25]))
        for start in rng.sample(range(-60, 60), 12)
    ]
    intervals += [("a", 55, None), ("b", None, -55), (None, -9, 9)]
    expected_matches = [
        (key, t, start, end)
        for key, t in rows
        for interval_key, start, end in intervals
        if key
        and key == interval_key
        and (start is None or start <= t)
        and (end is None or t < end + closed)
    ]
    left_df = table([(key, at(t)) for key, t in rows], "key string, t timestamp")
    right_df = table(
        [(key, at(a), at(b)) for key, a, b in intervals],
        "key string, start timestamp, end timestamp",
    )
    args = (left_df, right_df, ["key"], "t", "start", "end")
    kwargs = {
        "closed": closed,
        "open_ended": True,
        "bucket": 7,
    }
    assert collect_sorted_rows(interval_join(*args, **kwargs)) == sort_rows(
        expected_matches
    )
    assert collect_sorted_rows(interval_anti_join(*args, **kwargs)) == sort_rows(
        row for row in rows if row not in {match[:2] for match in expected_matches}
    )


def test_asof_join_matches_latest_row_at_or_before_timestamp(table):
    rng = random.Random(1)
    left_rows = [(rng.choice("abc"), rng.randrange(-50, 50)) for _ in range(120)]
    right_rows = [(key, t) for key in "ab" for t in rng.sample(range(-40, 40), 8)]
    expected = [
        (k, t, max(candidates))
        for k, t in left_rows
        if (
            candidates := [
                s for right_key, s in right_rows if right_key == k and s <= t
            ]
        )
    ]
    left_df = table([(key, at(t)) for key, t in left_rows], "key string, t timestamp")
    right_df = table(
        [(key, at(t), t) for key, t in right_rows],
        "key string, since timestamp, value int",
    )
    assert collect_sorted_rows(
        asof_join(left_df, right_df, ["key"], "t", "since", bucket=9),
        "key",
        "t",
        "value",
    ) == sort_rows(expected)


def test_trailing_means_exclude_both_window_bounds(table):
    rng = random.Random(4)
    windows = [0.5, 10, 10.001, 200_000]
    events = [
        (rng.choice([-90_000, 0]) + rng.randrange(-30, 30), rng.uniform(-100, 100))
        for _ in range(120)
    ]
    query_times = [*range(-35, 45), 0, 0, 500_000]
    result = trailing_means(
        table([("k", at(t)) for t in query_times], "key string, asked timestamp"),
        table(
            [("k", at(t), value) for t, value in [*events, (0, None)]],
            "key string, ended timestamp, value double",
        ),
        *(["key"], "asked", "ended", "value", windows),
    )
    actual = collect_sorted_rows(result, "asked", "trailing_means")
    assert [query_time for query_time, _ in actual] == sorted(query_times)
    for query_time, means in actual:
        assert means == pytest.approx(
            [
                fmean([v for t, v in events if query_time - w < t < query_time] or [0])
                for w in windows
            ]
        )
