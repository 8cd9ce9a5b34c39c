"""Run-length encoding of a state over time, in two stages that avoid shuffling all of a key's rows to one task.

``build_run_segments`` does most of the reduction within ``(key, time bucket)`` groups. ``merge_run_segments`` then
merges the runs and sessions that cross bucket boundaries, using one summary row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdshort.functions.times import SECONDS_PER_DAY, time_bucket
from holdshort.operators.sequence import BUCKET, preceding_frame, cumulative_frame
from holdshort.session import checkpointed


def state_changes(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    state: Sequence[str],
    gap: int,
    cadence: int = 1,
    bucket: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Keep the first row of each session and every row whose ``state`` differs from the previous row.

    Adds ``session_start``; ``s_last_contact``, the seconds since the session's previous row in excess of the expected
    ``cadence``; ``s_missed``, the sum of those seconds over the run, including the gap preceding it; and
    ``previous``, the start and state of the session's previous run, so that downstream steps need no window.
    """
    segments = checkpointed(
        build_run_segments(df, keys, ts, state, gap, cadence, bucket)
    )
    return merge_run_segments(segments, keys, ts, state, gap, cadence)


def build_run_segments(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    state: Sequence[str],
    gap: int,
    cadence: int = 1,
    bucket: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Return the first row of every run within a bucket.

    Adds ``_silence`` (the gap before the run), ``_until`` (its end in epoch seconds) and ``_lost`` (the seconds missed
    within it). An existing ``BUCKET`` column is reused, which avoids a shuffle if the input is partitioned by it.
    """
    window = Window.partitionBy(*keys, BUCKET).orderBy(ts)
    epoch_seconds = F.unix_seconds(ts)
    elapsed = epoch_seconds - F.unix_seconds(F.lag(ts).over(window))
    is_run_start = _is_session_start(elapsed, gap)
    for name in state:
        is_run_start |= ~F.col(name).eqNullSafe(F.lag(name).over(window))
    bucketed = (
        df if BUCKET in df.columns else df.withColumn(BUCKET, time_bucket(ts, bucket))
    )
    boundary_rows = bucketed.withColumns(
        {
            "_silence": elapsed,
            "_starts": is_run_start,
            "_closes": F.lead(ts).over(window).isNull(),
            "_row": F.row_number().over(window),
        }
    ).filter("_starts OR _closes")
    # A run ends at the row before the next run starts, or at the last row of the bucket.
    start_flag = F.col("_starts").cast("int")
    run_end = F.coalesce(
        F.lead(epoch_seconds - start_flag * F.col("_silence")).over(window),
        epoch_seconds,
    )
    num_intervals = F.zeroifnull(
        F.lead(F.col("_row") - start_flag).over(window) - F.col("_row")
    )
    return (
        boundary_rows.withColumns(
            {
                "_until": run_end,
                "_lost": run_end - epoch_seconds - num_intervals * cadence,
            }
        )
        .filter("_starts")
        .drop("_starts", "_closes", "_row")
    )


def merge_run_segments(
    segments: DataFrame,
    keys: Sequence[str],
    ts: str,
    state: Sequence[str],
    gap: int,
    cadence: int = 1,
) -> DataFrame:
    """Merge the output of ``build_run_segments`` across buckets to produce the ``state_changes`` result.

    ``segments`` is read twice, so it should be materialized.
    """
    window = Window.partitionBy(*keys, BUCKET).orderBy(ts)
    elapsed = F.coalesce("_silence", "_edge_silence")
    is_new_session = _is_session_start(elapsed, gap)
    missed_before = F.when(is_new_session, 0).otherwise(elapsed - cadence)
    open_run = F.struct(
        F.col("_open_run").alias(ts),
        *(F.col("_open_state")[name].alias(name) for name in state),
    )
    missed_in_later_buckets = F.when(
        F.col(ts) == F.col("_last_piece"), F.col("_overhang")
    )
    return (
        segments.join(
            _bucket_boundary_state(segments, keys, ts, state, gap, cadence),
            [*keys, BUCKET],
        )
        .filter(F.isnotnull("_silence") | ~F.col("_continues"))
        .select(
            *(
                name
                for name in segments.columns
                if name not in (BUCKET, "_silence", "_lost", "_until")
            ),
            F.coalesce(
                F.max(F.when(is_new_session, F.col(ts))).over(cumulative_frame(window)),
                "_open_session",
            ).alias("session_start"),
            missed_before.alias("s_last_contact"),
            (
                missed_before + F.col("_lost") + F.zeroifnull(missed_in_later_buckets)
            ).alias("s_missed"),
            F.when(
                ~is_new_session,
                F.coalesce(F.lag(F.struct(ts, *state)).over(window), open_run),
            ).alias("previous"),
        )
    )


def _is_session_start(elapsed: Column, gap: int) -> Column:
    return F.coalesce(elapsed >= gap, F.lit(True))


def _bucket_boundary_state(
    segments: DataFrame,
    keys: Sequence[str],
    ts: str,
    state: Sequence[str],
    gap: int,
    cadence: int,
) -> DataFrame:
    """Compute the state each bucket needs from the other buckets with the same key.

    This includes the gap before the bucket, the session and run open at its start, whether its first segment
    ``_continues`` that run, and ``_overhang``: the seconds its last run misses in later buckets.
    """
    window = Window.partitionBy(*keys).orderBy(BUCKET)
    summaries = segments.groupBy(*keys, BUCKET).agg(
        F.min(ts).alias("_first_piece"),
        F.max(ts).alias("_last_piece"),
        F.max("_until").alias("_until"),
        F.min_by(F.struct(*state), ts).alias("_first_state"),
        F.max_by(F.struct(*state), ts).alias("_last_state"),
        F.min_by("_lost", ts).alias("_first_lost"),
        F.max(F.when(F.col("_silence") >= gap, F.col(ts))).alias("_inner_session"),
    )
    elapsed = F.unix_seconds("_first_piece") - F.lag("_until").over(window)
    is_new_session = _is_session_start(elapsed, gap)
    boundary_state = summaries.withColumns(
        {
            "_edge_silence": elapsed,
            "_open_state": F.lag("_last_state").over(window),
            "_continues": ~is_new_session
            & F.col("_first_state").eqNullSafe(F.lag("_last_state").over(window)),
            "_last_session": F.coalesce(
                "_inner_session", F.when(is_new_session, F.col("_first_piece"))
            ),
        }
    )
    has_run_start = ~F.col("_continues") | (
        F.col("_first_piece") < F.col("_last_piece")
    )
    missed_in_open_run = F.when(
        F.col("_continues"), F.col("_edge_silence") - cadence + F.col("_first_lost")
    )
    return (
        boundary_state.withColumns(
            {
                "_open_session": F.max("_last_session").over(preceding_frame(window)),
                "_open_run": F.max(F.when(has_run_start, F.col("_last_piece"))).over(
                    preceding_frame(window)
                ),
            }
        )
        .withColumn(
            "_overhang",
            F.sum(missed_in_open_run).over(Window.partitionBy(*keys, "_open_run")),
        )
        .withColumn("_overhang", F.lead("_overhang").over(window))
        .drop("_until")
    )
