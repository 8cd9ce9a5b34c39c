"""Means over trailing time windows, computed as differences of running totals."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.functions.times import SECONDS_PER_DAY
from holdshort.operators.dedup import union_all
from holdshort.operators.sequence import with_running_aggregates

# Use exact decimals so that subtracting two large totals does not lose precision.
_EXACT_DECIMAL_TYPE = "decimal(38,14)"


def trailing_means(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_ts: str,
    event_ts: str,
    value_col: str,
    window_lengths: Sequence[float],
) -> DataFrame:
    """Add ``trailing_means``, an array with one mean of ``value_col`` per window length in seconds.

    Each window covers the key's events in the open interval ``(probe_ts - length, probe_ts)``.
    An empty window yields 0. The cost is independent of the window length.
    """
    per_second = (
        events.dropna(subset=[event_ts, value_col])
        .groupBy(*keys, F.unix_seconds(event_ts).alias("_second"))
        .agg(
            F.sum(F.col(value_col).cast(_EXACT_DECIMAL_TYPE)).alias("_total"),
            F.count("*").alias("_count"),
        )
    )
    # Boundary 0 is the last second inside every window; boundary i is the last second before window i.
    offsets = [1, *(max(math.ceil(length), 1) for length in window_lengths)]
    boundaries = (
        probes.select(*keys, F.unix_seconds(probe_ts).alias("_probe"))
        .distinct()
        .select("*", F.posexplode(F.lit(offsets)).alias("_edge", "_offset"))
        .select(*keys, "_probe", "_edge", F.expr("_probe - _offset AS _second"))
    )
    running_totals = with_running_aggregates(
        union_all(per_second, boundaries),
        keys,
        F.floor(F.col("_second") / SECONDS_PER_DAY),
        ["_second", F.isnotnull("_probe")],
        sums={"_total": "_total", "_count": "_count"},
    )
    means_sql = f"""
        transform(slice(_edges, 2, {len(window_lengths)}), e ->
            if(_edges[0]._count = e._count, 0D, double(_edges[0]._total - e._total) / (_edges[0]._count - e._count)))
    """
    probe_means = (
        running_totals.filter(F.isnotnull("_probe"))
        .groupBy(*keys, "_probe")
        .agg(
            F.sort_array(F.collect_list(F.struct("_edge", "_total", "_count"))).alias(
                "_edges"
            )
        )
        .select(
            *keys,
            F.timestamp_seconds("_probe").alias(probe_ts),
            F.expr(means_sql).alias("trailing_means"),
        )
    )
    return probes.join(probe_means, [*keys, probe_ts], "left")
