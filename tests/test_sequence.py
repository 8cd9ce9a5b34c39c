"""Check bucketed sequence operators against sequential per-key reference implementations across bucket sizes."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from holdshort.functions.times import time_bucket
from holdshort.operators import sequence
from holdshort.operators.runs import state_changes
from tests.support import at, sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")
BUCKETS = pytest.mark.parametrize("bucket", [3, 40, 86_400])
GAP = 10


@pytest.fixture(scope="module")
def walks():
    """Return (second, state) sequences by key, with time steps below, at and above the session gap."""
    rng = random.Random(0)

    def generate_series(length, change_probability):
        seconds = accumulate(
            rng.choices([1, 1, 1, 2, 3, GAP - 1, GAP, 50], k=length), initial=-300
        )
        states = accumulate(
            range(length),
            lambda state, _: (
                rng.choice(["a", "b", None])
                if rng.random() < change_probability
                else state
            ),
            initial="a",
        )
        return list(zip(seconds, states))

    return {
        "busy": generate_series(300, 0.5),
        "calm": generate_series(150, 0.03),
        "steady": [(s, "a") for s in range(-99, 99, 2)],
        "lone": [(0, None)],
    }


@pytest.fixture
def events(table, walks):
    return table(
        [(key, at(s), state) for key, series in walks.items() for s, state in series],
        "key string, t timestamp, state string",
    )


def expected_session_starts(seconds):
    starts = seconds[:1]
    for prev_second, second in pairwise(seconds):
        starts.append(starts[-1] if second - prev_second < GAP else second)
    return starts


@BUCKETS
def test_running_aggregates(events, walks, bucket):
    input_df = events.withColumn("one", F.when(F.col("state") == "a", 1))
    result = sequence.with_running_aggregates(
        input_df,
        ["key"],
        time_bucket("t", bucket),
        ["t"],
        {"n": "one"},
        {"top": "state"},
    )
    expected = [
        (
            key,
            second,
            sum(s == "a" for _, s in series[: i + 1]),
            max((s for _, s in series[: i + 1] if s), default=None),
        )
        for key, series in walks.items()
        for i, (second, _) in enumerate(series)
    ]
    assert collect_sorted_rows(result, "key", "t", "n", "top") == sort_rows(expected)


@BUCKETS
def test_lag_lead_and_validity_ranges(events, walks, bucket):
    padding = [(None, None)]
    triples = [
        (key, *rows)
        for key, series in walks.items()
        for rows in zip(padding + series, series, series[1:] + padding)
    ]
    lag_lead_df = sequence.with_lag_and_lead(events, ["key"], "t", ["state"], bucket)
    assert collect_sorted_rows(
        lag_lead_df, "key", "t", "previous.state", "next_time"
    ) == sort_rows((key, row[0], lag[1], lead[0]) for key, lag, row, lead in triples)
    ranges_df = sequence.validity_ranges(events, ["key"], "t", bucket)
    assert collect_sorted_rows(ranges_df, "key", "valid_from", "valid_to") == sort_rows(
        (key, row[0], row[0] if lead[0] is None else lead[0])
        for key, _, row, lead in triples
    )


@BUCKETS
def test_sessionize_splits_at_gap_threshold(events, walks, bucket):
    times = {key: [second for second, _ in series] for key, series in walks.items()}
    expected = [
        (key, *row)
        for key, seconds in times.items()
        for row in zip(seconds, expected_session_starts(seconds))
    ]
    result = sequence.sessionize(events, ["key"], "t", GAP, bucket=bucket)
    assert collect_sorted_rows(result, "key", "t", "session_start") == sort_rows(
        expected
    )


@BUCKETS
def test_sessionize_assigns_nested_intervals_to_same_session(table, bucket):
    rng = random.Random(1)
    intervals = sorted(
        {
            (start, start + rng.choice([0, 0, 3, 90]))
            for start in rng.choices(range(-2_000, 2_000), k=150)
        }
    )
    expected, max_end, session_start = [], None, None
    for start, end in intervals:
        session_start = (
            session_start if max_end is not None and start - max_end < GAP else start
        )
        max_end = end if max_end is None else max(max_end, end)
        expected.append((start, end, session_start))
    df = table(
        [("key", at(start), at(end)) for start, end in intervals],
        "key string, start timestamp, end timestamp",
    )
    assert (
        collect_sorted_rows(
            sequence.sessionize(df, ["key"], "start", GAP, "end", bucket).drop("key")
        )
        == expected
    )


def test_session_summary_ignores_duplicate_timestamps(events, walks):
    expected = []
    for key, series in walks.items():
        seconds = [second for second, _ in series]
        for start, session_rows in groupby(
            zip(expected_session_starts(seconds), seconds), lambda pair: pair[0]
        ):
            times = [second for _, second in session_rows]
            expected.append(
                (
                    key,
                    start,
                    times[-1],
                    len(times),
                    max((b - a for a, b in zip(times, times[1:])), default=0),
                )
            )
    assert collect_sorted_rows(
        sequence.session_summary(events.union(events), ["key"], "t", GAP)
    ) == sort_rows(expected)


@BUCKETS
def test_collapse_bursts_keeps_last_row(events, walks, bucket):
    duplicated_df = events.withColumn("copy", F.explode(F.lit([1, 2])))
    expected = [
        (key, a[0], 2)
        for key, series in walks.items()
        for a, b in zip(series, [*series[1:], (10**6,)])
        if b[0] - a[0] > 2
    ]
    result = sequence.collapse_bursts(duplicated_df, ["key"], "t", ["copy"], 2, bucket)
    assert collect_sorted_rows(result, "key", "t", "copy") == sort_rows(expected)


@BUCKETS
def test_state_changes_include_gap_before_each_run(events, walks, bucket):
    expected = []
    for key, series in walks.items():
        starts = expected_session_starts([second for second, _ in series])
        for prev_row, (second, state), start in zip([None, *series], series, starts):
            missed_seconds = 0 if second == start else second - prev_row[0] - 1
            if second == start or state != prev_row[1]:
                expected.append([key, second, state, start, missed_seconds, 0])
            expected[-1][-1] += missed_seconds
    result = state_changes(events, ["key"], "t", ["state"], GAP, bucket=bucket)
    runs = collect_sorted_rows(
        result, *events.columns, "session_start", "s_last_contact", "s_missed"
    )
    assert runs == sort_rows(map(tuple, expected))
    lagged_df = sequence.with_lag_and_lead(
        result.drop("previous"), ["key", "session_start"], "t", ["state"]
    )
    assert collect_sorted_rows(result, "key", "t", "previous") == collect_sorted_rows(
        lagged_df, "key", "t", "previous"
    )
