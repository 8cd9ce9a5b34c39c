"""Test flight plan audits on hand-written cases."""

from holdshort.functions.times import SECONDS_PER_HOUR
from holdshort.plans.audits import (
    ambiguous_plans,
    candidate_counts,
    plans_at_track_start,
)
from tests.support import BASE_EPOCH, at, collect_sorted_rows

TRACKS = "f_id_sep string, f_id string, track_start timestamp"
PROBES = "t_predict timestamp, obt_predict timestamp"
RANGES = "source long, t_publish timestamp, valid_from timestamp, valid_to timestamp"


def test_keeps_all_tracks_and_joins_only_fresh_plans(table):
    start_offsets = {
        "fresh": 100,
        "tied": 100,
        "stale": 8 * SECONDS_PER_HOUR,
        "nearly": 8 * SECONDS_PER_HOUR - 1,
        "later": -1,
        "unknown": 0,
    }
    tracks_df = table(
        [(name, name, at(t)) for name, t in start_offsets.items()], TRACKS
    )
    update_rows = [(name, at(0), 1) for name in start_offsets if name != "unknown"] + [
        ("tied", at(0), 2),
        ("fresh", at(100), 3),
    ]
    updates_df = table(update_rows, "acid string, t timestamp, sfplid long")
    updates_df = updates_df.selectExpr(
        "*",
        *(f"'x' AS {name}" for name in ("adep", "dest", "actype", "trwy", "depgnr")),
    )
    assert collect_sorted_rows(
        plans_at_track_start(tracks_df, updates_df),
        "f_id",
        "sfplid",
        "plan_age_seconds",
    ) == [
        ("fresh", 3, 0),
        ("later", None, None),
        ("nearly", 1, 8 * SECONDS_PER_HOUR - 1),
        ("stale", None, None),
        ("tied", 2, 100),
        ("unknown", None, None),
    ]


def test_group_becomes_ambiguous_on_second_publication(table):
    ranges = [(1, 0, 100, 200), (1, 10, 150, 250), (2, 5, 0, 160), (2, 5, 300, 300)]
    facts_df = table([(source, *map(at, times)) for source, *times in ranges], RANGES)
    expected = [
        (-1, 155, 0, 0, 0),
        (9, 155, 2, 2, 0),
        (10, 155, 3, 2, 1),
        (10, 200, 1, 1, 0),
        (10, 300, 0, 0, 0),
    ]
    probes_df = table(
        [(at(as_of_time), at(valid_time)) for as_of_time, valid_time, *_ in expected],
        PROBES,
    )
    assert (
        collect_sorted_rows(candidate_counts(probes_df, facts_df, "source")) == expected
    )


def test_skewed_hour_does_not_cause_join_explosion(spark):
    """60,000 predictions and 60,000 overlaps share an hour bucket, but only one prediction falls in the overlaps."""
    probes_df = spark.range(60_000).selectExpr(
        "string(id) AS flt_sep_id",
        "0L AS horizon",
        f"timestamp_seconds({BASE_EPOCH}) AS t_predict",
        f"timestamp_seconds({BASE_EPOCH} + if(id = 0, 0, 60 + id % 3000)) AS obt_predict",
    )
    plans_df = spark.range(120_000).selectExpr(
        f"timestamp_seconds({BASE_EPOCH} - id div 2) AS t_publish",
        f"timestamp_seconds({BASE_EPOCH}) AS valid_from",
        f"timestamp_seconds({BASE_EPOCH} + 60) AS valid_to",
    )
    assert collect_sorted_rows(
        ambiguous_plans(probes_df, plans_df).groupBy("flt_sep_id", "n_plans").count()
    ) == [("0", 2, 60_000)]
