"""Resumable backfills of a time-sliced table."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.times import time_bucket, filter_time_range
from holdshort.operators.lookups import local_table
from holdshort.session import run_concurrently
from holdshort.sources import files
from holdshort.sources.incremental import BatchTable
from holdshort.sources.store import OutputStore

# An interruption loses at most the in-flight batches: a few jobs of a few slices each.
SLICES_PER_COMMIT = 8
MAX_CONCURRENT_JOBS = 4


@dataclass(frozen=True)
class SliceSpec:
    """Epoch-aligned slices of ``step`` seconds, each computed with the preceding ``lookback`` seconds of input."""

    step: int
    lookback: int

    def home(self, ts: str) -> Column:
        """Return the start, in epoch seconds, of the slice containing ``ts``."""
        return time_bucket(ts, self.step) * self.step

    def spread(self, df: DataFrame, ts: str) -> DataFrame:
        """Replicate each row into its own ``slice`` and every slice whose lookback window contains it."""
        slice_starts = F.sequence(
            self.home(ts),
            F.unix_seconds(ts) + self.lookback,
            F.lit(self.step).cast("long"),
        )
        return df.withColumn("slice", F.explode(slice_starts))


def backfill_slices(
    df: DataFrame,
    ts: str,
    transform: Callable[[DataFrame], DataFrame],
    slicing: SliceSpec,
    store: OutputStore,
    table_name: str,
    schema: str,
    start: datetime | None = None,
    stop: datetime | None = None,
    slices_per_commit: int = SLICES_PER_COMMIT,
) -> DataFrame:
    """Backfill ``table_name`` for every non-empty slice that overlaps ``[start, stop)``, and return the table.

    ``transform`` receives the input for ``slices_per_commit`` slices and returns ``schema`` plus ``slice``, normally
    by calling ``slicing.spread`` as late as possible. Rows from a slice's lookback window are dropped before writing.
    A batch is committed only after its partitions are written, so an interrupted batch is rewritten in full.
    """
    spark, step = store.spark, slicing.step
    commit_log = BatchTable(store, f"{table_name}_finished", "slice long")
    aligned_start = start and _epoch_to_datetime(
        math.floor(start.timestamp() / step) * step
    )
    aligned_stop = stop and _epoch_to_datetime(
        math.ceil(stop.timestamp() / step) * step
    )
    requested = (
        filter_time_range(df, ts, aligned_start, aligned_stop)
        .select(slicing.home(ts).alias("slice"))
        .distinct()
    )
    pending = sorted(
        slice_start
        for (slice_start,) in requested.join(
            commit_log.read(), "slice", "left_anti"
        ).collect()
    )
    path = store.claim(table_name)

    def commit_batch(batch_id: int, slices: Sequence[int]) -> None:
        range_df = filter_time_range(
            df,
            ts,
            _epoch_to_datetime(slices[0]),
            _epoch_to_datetime(slices[-1] + step),
            slicing.lookback,
        )
        input_slices = {
            source
            for target in slices
            for source in range(target, target - slicing.lookback - step, -step)
        }
        input_df = range_df.filter(slicing.home(ts).isin(*input_slices))
        output_df = transform(input_df).filter(
            (F.col("slice") == slicing.home(ts)) & F.col("slice").isin(*slices)
        )
        writer = (
            output_df.hint("rebalance", "slice").sortWithinPartitions("slice", ts).write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", "slice"
        )
        commit_log.append(
            local_table(spark, zip(slices), commit_log.schema).coalesce(1), batch_id
        )

    batches = enumerate(batched(pending, slices_per_commit), commit_log.next_batch())
    run_concurrently(
        spark, [partial(commit_batch, *batch) for batch in batches], MAX_CONCURRENT_JOBS
    )

    schema = f"{schema}, slice long"
    if not files.exists(spark, path):
        return local_table(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .join(commit_log.read(), "slice", "left_semi")
    )


def _epoch_to_datetime(epoch_seconds: int) -> datetime | None:
    """Convert epoch seconds to a UTC datetime, or return ``None`` (unbounded) if the value is out of range."""
    try:
        return datetime.fromtimestamp(epoch_seconds, UTC)
    except (OverflowError, ValueError):
        return None
