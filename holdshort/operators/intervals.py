"""Keyed joins between timestamps and time intervals, implemented as equi-joins on ``(key, time bucket)``."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.functions.times import SECONDS_PER_DAY, range_contains, time_bucket
from holdshort.operators.dedup import union_all
from holdshort.operators.sequence import with_running_aggregates


def interval_join(
    rows: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    ts: str,
    start: str,
    end: str,
    *,
    closed: bool = False,
    open_ended: bool = False,
    bucket: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Join each row to every interval that has the same key and contains ``ts``.

    The start is inclusive; the end is inclusive only if ``closed``. Each interval is replicated to every time bucket
    it overlaps, so rows are only compared with nearby intervals and a hot key is spread across many tasks. With
    ``open_ended``, a null bound means unbounded on that side; otherwise such intervals match nothing.
    """
    joined = _join_bounded(
        rows, intervals, keys, ts, start, end, closed, bucket, "inner"
    )
    if open_ended:
        joined = joined.unionByName(
            _join_unbounded(rows, intervals, keys, ts, start, end, closed, "inner")
        )
    return joined


def interval_anti_join(
    rows: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    ts: str,
    start: str,
    end: str,
    *,
    closed: bool = False,
    open_ended: bool = False,
    bucket: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Return the rows for which ``interval_join`` finds no matching interval."""
    unmatched = _join_bounded(
        rows, intervals, keys, ts, start, end, closed, bucket, "left_anti"
    )
    return (
        _join_unbounded(unmatched, intervals, keys, ts, start, end, closed, "left_anti")
        if open_ended
        else unmatched
    )


def _join_bounded(
    rows, intervals, keys, ts, start, end, closed, bucket, how
) -> DataFrame:
    buckets = F.explode(
        F.sequence(time_bucket(start, bucket), time_bucket(end, bucket))
    )
    exploded = intervals.filter(F.col(start) <= F.col(end)).withColumn(
        "_span_bucket", buckets
    )
    bucketed = rows.withColumn("_span_bucket", time_bucket(ts, bucket))
    return _join_on_range(
        bucketed, exploded, [*keys, "_span_bucket"], ts, start, end, closed, how
    ).drop("_span_bucket")


def _join_unbounded(rows, intervals, keys, ts, start, end, closed, how) -> DataFrame:
    if not keys:
        raise ValueError("open-ended spans need a key to join on")
    return _join_on_range(
        rows,
        intervals.filter(F.isnull(start) | F.isnull(end)),
        keys,
        ts,
        start,
        end,
        closed,
        how,
    )


def _join_on_range(rows, intervals, keys, ts, start, end, closed, how) -> DataFrame:
    aliases = {key: f"_span_{key}" for key in keys}
    in_range = range_contains(F.col(start), F.col(end), F.col(ts))
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    conditions.append(in_range | (F.col(ts) == F.col(end)) if closed else in_range)
    return rows.join(intervals.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def point_in_time_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], ts: str
) -> DataFrame:
    """Join each row to the version of its key whose ``[valid_from, valid_to)`` interval contains ``ts``."""
    return interval_join(df, versions, keys, ts, "valid_from", "valid_to")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    bucket: int = SECONDS_PER_DAY,
    *,
    how: Literal["inner", "left"] = "inner",
    max_age: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Right rows that are at least ``max_age`` seconds old do not match. Timestamps are deduplicated per key before
    the window is applied, so duplicates do not add to its cost.
    """
    timeline = union_all(
        left.select(*keys, F.col(left_ts).alias("_at"), F.lit(True).alias("_asked")),
        right.select(*keys, F.col(right_ts).alias("_at"), right_ts),
    )
    timestamps = timeline.groupBy(*keys, "_at").agg(
        F.max("_asked").alias("_asked"), F.max(right_ts).alias(right_ts)
    )
    matches = (
        with_running_aggregates(
            timestamps,
            keys,
            time_bucket("_at", bucket),
            ["_at"],
            maxima={right_ts: right_ts},
        )
        .filter("_asked")
        .select(*keys, F.col("_at").alias(left_ts), right_ts)
    )
    if max_age is not None:
        matches = matches.filter(
            F.unix_seconds(left_ts) - F.unix_seconds(right_ts) < max_age
        )
    return left.join(matches.join(right, [*keys, right_ts]), [*keys, left_ts], how)
