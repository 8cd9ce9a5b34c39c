"""Exact ranks, quantiles and splits of groups that are too large for one task.

Rows are range-partitioned on their sort key and checkpointed to keep the partitioning stable. A row's rank is then
its position within its partition plus the group's row count in preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdshort.operators.lookups import broadcast_if_small
from holdshort.operators.sequence import preceding_frame
from holdshort.session import checkpointed


def _range_partition_with_offsets(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Sort rows, adding the partition ID ``_part`` and the group's preceding (``_earlier``) and ``_total`` weights."""
    sort_key = [*by, *order]
    partitioned = checkpointed(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    ).withColumn("_range", F.struct(*by, "_part"))
    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned.groupBy(*by, "_part")
        .agg(F.sum(weight).alias("_weight"), F.min("_row").alias("_first_row"))
        .select(
            F.struct(*by, "_part").alias("_range"),
            "_first_row",
            F.zeroifnull(
                F.sum("_weight").over(preceding_frame(group_window.orderBy("_part")))
            ).alias("_earlier"),
            F.sum("_weight").over(group_window).alias("_total"),
        )
    )
    return partitioned.join(offsets, "_range")


def with_rank(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, sorted by ``order``, and the group size ``group_rows``."""
    return _range_partition_with_offsets(df, by, order, F.lit(1)).select(
        *df.columns,
        F.expr("_earlier + _row - _first_row AS rank"),
        F.col("_total").alias("group_rows"),
    )


def even_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    steps: Column | int,
    weight: Column | int = 1,
) -> DataFrame:
    """Return each group's non-null count ``n`` and exact ``quantiles`` at 0, 1/steps, ..., 1.

    Quantiles interpolate linearly between sorted values; two steps give minimum, median and maximum.
    ``steps`` may be an expression of the group columns and ``n``. Equal values are pre-aggregated before any shuffle,
    with each row counted ``weight`` times.
    """
    grouped = df.filter(F.isnotnull(value_col)).groupBy(
        *by, F.col(value_col).cast("double").alias("_value")
    )
    counts = grouped.agg(F.sum(F.lit(weight)).alias("count"))
    preceding_window = preceding_frame(Window.partitionBy("_range").orderBy("_value"))
    rank_ranges = _range_partition_with_offsets(
        counts, by, ["_value"], F.col("count")
    ).select(
        *by,
        "_value",
        "count",
        F.col("_total").alias("n"),
        (F.col("_earlier") + F.zeroifnull(F.sum("count").over(preceding_window))).alias(
            "_below"
        ),
    )

    def value_at(rank: Column) -> Column:
        return F.when(
            rank.between(F.col("_below"), F.expr("_below + count - 1")), F.col("_value")
        )

    return (
        rank_ranges.withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .withColumn("_place", F.col("_step") * (F.col("n") - 1) / steps)
        .withColumns(
            {"_low": value_at(F.floor("_place")), "_high": value_at(F.ceil("_place"))}
        )
        .filter("_low IS NOT NULL OR _high IS NOT NULL")
        .groupBy(*by, "n", "_step", "_place")
        .agg(
            F.expr(
                "max(_low) + (_place - floor(_place)) * (max(_high) - max(_low)) AS _quantile"
            )
        )
        .groupBy(*by, "n")
        .agg(F.sort_array(F.collect_list("_quantile")).alias("quantiles"))
    )


def chronological_split(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    fractions: tuple[float, float] = (0.7, 0.85),
) -> DataFrame:
    """Add ``dtype``: TRAIN up to the first fraction of each group in ``order``, VALIDATE up to the second, then TEST.

    ``order`` must be unique within a group. Only the sort keys are shuffled, to find each group's two split
    boundaries; the full rows are compared with those boundaries in their existing partitions.
    """
    sort_key = F.struct(*order)
    validate_rank, test_rank = (
        F.floor(F.col("group_rows") * F.lit(float(fraction))) for fraction in fractions
    )
    bounds = (
        with_rank(df.select(*by, *order), by, order)
        .filter(F.col("rank").isin(validate_rank, test_rank))
        .groupBy(*by)
        .agg(
            F.min(sort_key).alias("_validate_from"), F.max(sort_key).alias("_test_from")
        )
    )
    split = F.when(sort_key >= F.col("_test_from"), "TEST").when(
        sort_key >= F.col("_validate_from"), "VALIDATE"
    )
    return df.join(broadcast_if_small(bounds), list(by)).select(
        *df.columns, split.otherwise("TRAIN").alias("dtype")
    )
