"""Lookup joins against tables that are usually, but not always, small enough to broadcast."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdshort.session import checkpointed

BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint and count ``df``, adding a broadcast hint if it has at most ``max_rows`` rows."""
    materialized = checkpointed(df)
    return (
        F.broadcast(materialized) if materialized.count() <= max_rows else materialized
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as one row per model. Raise instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with exact size statistics from a few local rows, such as settings or scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def lookup_join(
    df: DataFrame, dimension: DataFrame, on: str, key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the dimension row whose unique ``key`` equals ``on``. Unmatched rows get nulls.

    The planner broadcasts the dimension if its size statistics allow.
    """
    return df.join(dimension.select(F.col(key).alias(on), *columns), on, "left").select(
        *df.columns, *columns
    )


def membership_flag(
    df: DataFrame, members: DataFrame, on: str, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column for whether ``on`` matches a ``key`` in ``members``, which may contain duplicates."""
    member_keys = members.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, member_keys, on, key, [flag_col]).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
