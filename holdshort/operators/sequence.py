"""Operators along time that stay parallel when one key holds much of the data.

A window over a whole key would put all its rows in one task. These operators window over ``(key, time
bucket)`` instead and pass one summary row per bucket along the key, so the clock bounds the largest group.
They expect whole seconds, keys that are not null and, unless they say otherwise, one row per key and instant.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdshort.functions.times import (
    SECONDS_PER_DAY,
    add_seconds,
    seconds_between,
    time_bucket,
)
from holdshort.operators.dedup import top_per_key

BUCKET = "_bucket"


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """The frame from the first row up to and including the current one."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """The frame of all rows before the current one."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima, given as ``{result: source column}``, up to and including each row.

    ``bucket`` must never decrease along ``order``. A sum over no values is 0 and a maximum null.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = {name: F.sum(source) for name, source in sums.items()}
    measures |= {name: F.max(source) for name, source in maxima.items()}
    carried = {name: f"_carried_{name}" for name in measures}
    earlier = preceding_frame(Window.partitionBy(*keys).orderBy(BUCKET))
    within = cumulative_frame(Window.partitionBy(*keys, BUCKET).orderBy(*order))

    rows = df.withColumn(BUCKET, bucket)
    carry = (
        rows.groupBy(*keys, BUCKET)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            *keys,
            BUCKET,
            *(F.sum(name).over(earlier).alias(carried[name]) for name in sums),
            *(F.max(name).over(earlier).alias(carried[name]) for name in maxima),
        )
    )
    results = {
        name: F.zeroifnull(measures[name].over(within)) + F.zeroifnull(carried[name])
        for name in sums
    }
    results |= {
        name: F.greatest(measures[name].over(within), carried[name]) for name in maxima
    }
    # The window needs this shuffle anyway, and size estimates are too low for exploded rows to risk a broadcast.
    return (
        rows.join(carry.hint("merge"), [*keys, BUCKET])
        .withColumns(results)
        .drop(BUCKET, *carried.values())
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    columns: Sequence[str] = (),
    bucket: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Add ``previous``, a struct of the key's preceding time and ``columns``, and ``next_time``."""
    rows = df.withColumn(BUCKET, time_bucket(ts, bucket))
    entry = F.struct(ts, *columns)
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    within = Window.partitionBy(*keys, BUCKET).orderBy(ts)
    edges = (
        rows.groupBy(*keys, BUCKET)
        .agg(
            F.min(ts).alias("_first"),
            F.max(ts).alias("_last"),
            *(F.max_by(c, ts).alias(c) for c in columns),
        )
        .select(
            *keys,
            BUCKET,
            F.lag(F.struct(F.col("_last").alias(ts), *columns))
            .over(across)
            .alias("_before"),
            F.lead("_first").over(across).alias("_after"),
        )
    )
    return rows.join(edges, [*keys, BUCKET]).select(
        *df.columns,
        F.coalesce(F.lag(entry).over(within), "_before").alias("previous"),
        F.coalesce(F.lead(ts).over(within), "_after").alias("next_time"),
    )


def validity_ranges(
    df: DataFrame, keys: Sequence[str], ts: str, bucket: int = SECONDS_PER_DAY
) -> DataFrame:
    """Add ``[valid_from, valid_to)``, from each row to the key's next. The last row gets an empty range."""
    return with_lag_and_lead(df, keys, ts, bucket=bucket).select(
        *df.columns,
        F.col(ts).alias("valid_from"),
        F.coalesce("next_time", ts).alias("valid_to"),
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: int,
    until: str | None = None,
    bucket: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Add ``session_start``. A session begins at a key's first row and after ``gap`` seconds or more of silence.

    With ``until``, each row is a span that lasts until that time; spans may overlap or contain each other.
    """
    until = until or ts
    within = Window.partitionBy(*keys, BUCKET).orderBy(ts, until)
    earlier = preceding_frame(Window.partitionBy(*keys).orderBy(BUCKET))

    def if_after_silence(start: str, reach: Column | str) -> Column:
        return F.when(
            F.coalesce(seconds_between(reach, start) >= gap, F.lit(True)), F.col(start)
        )

    rows = (
        df.withColumn(BUCKET, time_bucket(ts, bucket))
        .withColumn(
            "_start", if_after_silence(ts, F.max(until).over(preceding_frame(within)))
        )
        .withColumn("_start", F.max("_start").over(cumulative_frame(within)))
    )
    # If earlier buckets reach past a bucket's last start, they reach past all its starts.
    carry = (
        rows.groupBy(*keys, BUCKET)
        .agg(F.max(until).alias("_reach"), F.max("_start").alias("_open"))
        .withColumn("_reach", F.max("_reach").over(earlier))
        .withColumn("_open", F.max(if_after_silence("_open", "_reach")).over(earlier))
    )
    start = F.coalesce(if_after_silence("_start", "_reach"), "_open")
    return rows.join(carry, [*keys, BUCKET]).select(
        *df.columns, start.alias("session_start")
    )


def session_blocks(
    df: DataFrame, keys: Sequence[str], ts: str, gap: int, *measures: Column
) -> DataFrame:
    """Sessions from an aggregate alone: one row per key and ``block``, a time bucket of ``gap`` seconds.

    A silence of ``gap`` seconds cannot fit inside a block, so each block belongs to one session. Rows hold the
    block's ``first`` and ``last`` time, the ``silence`` before it (null where a session begins), its
    ``session_start`` and the given aggregates. Instants may repeat in the input.
    """
    across = Window.partitionBy(*keys).orderBy("block")
    silence = seconds_between(F.lag("last").over(across), "first")
    return (
        df.groupBy(*keys, time_bucket(ts, gap).alias("block"))
        .agg(F.min(ts).alias("first"), F.max(ts).alias("last"), *measures)
        .withColumn("silence", F.when(silence < gap, silence))
        .withColumn(
            "session_start",
            F.max(F.when(F.isnull("silence"), F.col("first"))).over(
                cumulative_frame(across)
            ),
        )
    )


def session_summary(df: DataFrame, keys: Sequence[str], ts: str, gap: int) -> DataFrame:
    """One row per session, with ``session_start``, ``session_end``, ``n_instants`` and ``longest_gap``."""
    seconds = F.sort_array(F.collect_set(F.unix_seconds(ts)))
    steps = F.zip_with(
        seconds,
        F.slice(seconds, 2, gap),
        lambda earlier, later: F.zeroifnull(later - earlier),
    )
    return (
        session_blocks(
            df,
            keys,
            ts,
            gap,
            F.size(seconds).alias("n"),
            F.array_max(steps).alias("inner_gap"),
        )
        .groupBy(*keys, "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("n").alias("n_instants"),
            F.max(F.greatest("inner_gap", "silence")).alias("longest_gap"),
        )
    )


def collapse_bursts(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    order: Sequence[str],
    gap: int,
    bucket: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Keep the last row of every chain of rows at most ``gap`` seconds apart; ``order`` ranks equal times.

    Rows in the first ``gap`` seconds of a bucket are also shown to the bucket before it.
    """
    if gap > bucket:
        raise ValueError("the bucket must be at least as long as the gap")
    home = time_bucket(ts, bucket)
    pause = seconds_between(
        ts, F.lead(ts).over(Window.partitionBy(*keys, BUCKET).orderBy(ts))
    )
    return (
        top_per_key(df, [*keys, ts], [F.desc(name) for name in order])
        .withColumn(
            BUCKET,
            F.explode(F.sequence(time_bucket(add_seconds(ts, -gap), bucket), home)),
        )
        .withColumn("_ends_burst", F.coalesce(pause > gap, F.lit(True)))
        .filter(F.when(F.col(BUCKET) == home, F.col("_ends_burst")))
        .drop(BUCKET, "_ends_burst")
    )
