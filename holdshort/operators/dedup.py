"""Deduplication, top-N per key and unions. Every operator here reduces its input before the shuffle."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this as a group limit on both sides of the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def dedup_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Keep the first or last row per key. The ``order_by`` column must be non-null and unique within each key.

    With fixed-width columns this is a hash aggregate, which avoids the two sorts of ``top_per_key``.
    """
    agg_fn = {"first": F.min_by, "last": F.max_by}[keep]
    agg_exprs = [
        agg_fn(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def array_union_agg(array_col: Column | str) -> Column:
    """Aggregate a group's arrays into their sorted union. Intended for arrays of low-cardinality values."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col))))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).distinct()
