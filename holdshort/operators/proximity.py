"""Spatial proximity operators for points that share a timestamp.

Each point must have a timestamp, an identifier that is unique within that timestamp, and non-null ``x`` and ``y``.
Regular timestamps are distributed across the cluster and processed with a numpy sweep, thousands per batch. Skewed
timestamps (more than ``CROWD_LIMIT`` points) use the grid joins in ``crowds`` instead of running in a single task.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StructField, StructType

from holdshort.operators import crowds
from holdshort.operators.lookups import broadcast_if_small
from holdshort.session import checkpointed, repartition_for_rows

CROWD_LIMIT = 2_000


def find_skewed_timestamps(
    rows: DataFrame, ts: str, max_rows: int = CROWD_LIMIT
) -> DataFrame:
    """Return the timestamps with more than ``max_rows`` rows."""
    return rows.groupBy(ts).count().filter(F.col("count") > max_rows).select(ts)


def connected_groups(
    points: DataFrame,
    ts: str,
    key: str,
    radius: float,
    skewed_timestamps: DataFrame | None = None,
    clean: Callable[[DataFrame], DataFrame] = lambda points: points,
) -> DataFrame:
    """Find the connected components at each timestamp, connecting points at most ``radius`` apart.

    Adds ``group_id`` (the component's smallest ``key``), ``group_size`` and ``n_neighbours`` (the point's degree).
    ``skewed_timestamps`` may supply the ``find_skewed_timestamps`` result for a superset of the points that is cheaper
    to count. ``clean`` converts the rows of complete timestamp groups into points, within the same shuffle.
    """
    output_types = {
        "group_id": points.schema[key].dataType,
        "group_size": LongType(),
        "n_neighbours": LongType(),
    }

    def find_components(batch: pa.RecordBatch) -> list:
        src, dst, _ = _find_edges(batch, ts, radius)
        root = _find_component_roots(batch.num_rows, src, dst)
        degree = np.bincount(np.concatenate([src, dst]), minlength=batch.num_rows)
        return [batch[key].take(root), np.bincount(root)[root], degree]

    return apply_with_skew_split(
        points,
        ts,
        lambda df: _map_timestamp_batches(
            clean(df).sortWithinPartitions(ts, key), ts, find_components, output_types
        ),
        lambda skewed_df: crowds.connected_groups(clean(skewed_df), ts, key, radius),
        skewed_timestamps,
    )


def share_labels(points: DataFrame, ts: str, radius: float, labels: str) -> DataFrame:
    """Add ``group_labels``, the sorted union of the ``labels`` arrays in each point's connected component.

    Intended for the non-skewed branch of ``apply_with_skew_split``. Only timestamps with a label are sent to Python.
    """
    labels_type = points.schema[labels].dataType

    def propagate(batch: pa.RecordBatch) -> list:
        src, dst, _ = _find_edges(batch, ts, radius)
        return [
            _propagate_labels(
                batch[labels], _find_component_roots(batch.num_rows, src, dst)
            )
        ]

    flagged = points.withColumn(
        "_labelled", F.max(F.size(labels) > 0).over(Window.partitionBy(ts))
    )
    labelled, unlabelled = (
        flagged.filter(F.col("_labelled") == flag).drop("_labelled")
        for flag in (True, False)
    )
    propagated = _map_timestamp_batches(
        labelled.sortWithinPartitions(ts), ts, propagate, {"group_labels": labels_type}
    )
    return propagated.unionByName(
        unlabelled.withColumn("group_labels", F.array().cast(labels_type))
    )


def propagate_labels_where(
    rows: DataFrame, is_point: Column, ts: str, radius: float, labels: str
) -> DataFrame:
    """Propagate labels as in ``share_labels``, but only among the rows matching ``is_point``.

    Other rows form no edges and get empty ``group_labels``. All rows are processed in a single pass, so the upstream
    plan is evaluated only once.
    """
    labels_type = rows.schema[labels].dataType

    def propagate(batch: pa.RecordBatch) -> list:
        eligible = np.flatnonzero(batch["_linkable"].fill_null(False))
        if not len(eligible):
            return [batch[labels]]
        src, dst, _ = _find_edges(
            batch.select([ts, "x", "y"]).take(eligible), ts, radius
        )
        return [
            _propagate_labels(
                batch[labels],
                _find_component_roots(batch.num_rows, eligible[src], eligible[dst]),
            )
        ]

    has_labels = F.max(is_point & (F.size(labels) > 0)).over(Window.partitionBy(ts))
    flagged = rows.withColumn(
        "_linkable", is_point & has_labels & F.isnotnull(ts)
    ).sortWithinPartitions(ts)
    propagated = _map_timestamp_batches(
        flagged, ts, propagate, {"group_labels": labels_type}
    )
    group_labels = F.when(F.col("_linkable"), F.col("group_labels")).otherwise(
        F.array().cast(labels_type)
    )
    return propagated.withColumn("group_labels", group_labels).drop("_linkable")


def nearest_neighbours(
    points: DataFrame,
    ts: str,
    key: str,
    radius: float,
    skewed_timestamps: DataFrame | None = None,
    clean: Callable[[DataFrame], DataFrame] = lambda points: points,
) -> DataFrame:
    """Return the points that have a neighbour strictly within ``radius``, adding ``nearest_id`` and ``distance``.

    Ties are broken by the smallest ``key``. See ``connected_groups`` for ``skewed_timestamps`` and ``clean``.
    """
    output_types = {"nearest_id": points.schema[key].dataType, "distance": DoubleType()}

    def find_nearest(batch: pa.RecordBatch) -> list:
        src, dst, dist_sq = _find_edges(batch, ts, radius)
        src, dst, dist_sq = (
            np.concatenate([src, dst]),
            np.concatenate([dst, src]),
            np.tile(dist_sq, 2),
        )
        min_dist_sq = np.full(batch.num_rows, np.inf)
        np.minimum.at(min_dist_sq, src, dist_sq)
        is_nearest = dist_sq == min_dist_sq[src]
        nearest_index = np.full(batch.num_rows, batch.num_rows - 1)
        np.minimum.at(nearest_index, src[is_nearest], dst[is_nearest])
        return [batch[key].take(nearest_index), np.sqrt(min_dist_sq)]

    return apply_with_skew_split(
        points,
        ts,
        lambda df: _map_timestamp_batches(
            clean(df).sortWithinPartitions(ts, key), ts, find_nearest, output_types
        ),
        lambda skewed_df: crowds.nearest_neighbours(clean(skewed_df), ts, key, radius),
        skewed_timestamps,
    ).filter(F.col("distance") < radius)


def apply_with_skew_split(
    points: DataFrame,
    ts: str,
    regular_fn: Callable[[DataFrame], DataFrame],
    skewed_fn: Callable[[DataFrame], DataFrame],
    skewed_timestamps: DataFrame | None = None,
) -> DataFrame:
    """Apply ``regular_fn`` to timestamps that fit in one task, partitioned by ``ts``, and ``skewed_fn`` to the rest."""
    skewed_timestamps = broadcast_if_small(
        find_skewed_timestamps(points, ts)
        if skewed_timestamps is None
        else skewed_timestamps
    )
    if skewed_timestamps.isEmpty():
        return regular_fn(repartition_for_rows(points, ts))
    skewed_df = checkpointed(points.join(skewed_timestamps, ts, "left_semi"))
    return regular_fn(
        repartition_for_rows(points.join(skewed_timestamps, ts, "left_anti"), ts)
    ).unionByName(skewed_fn(skewed_df))


def _map_timestamp_batches(
    points: DataFrame,
    ts: str,
    batch_fn: Callable[[pa.RecordBatch], list],
    output_types: Mapping[str, DataType],
) -> DataFrame:
    """Append the columns ``batch_fn`` computes from complete timestamp groups. Partitions must be sorted by ``ts``."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_timestamp(batches, ts):
            yield pa.record_batch(
                [*batch.columns, *batch_fn(batch)], [*batch.schema.names, *output_types]
            )

    schema = StructType(
        [
            *points.schema,
            *(StructField(name, data_type) for name, data_type in output_types.items()),
        ]
    )
    return points.mapInArrow(append_columns, schema.toNullable())


def _rebatch_by_timestamp(
    batches: Iterator[pa.RecordBatch], ts: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch time-sorted input so that no timestamp is split across batches and each batch's edges fit in memory."""
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        timestamps = (
            batch[ts].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        )
        _, group_starts, group_sizes = np.unique(
            timestamps, return_index=True, return_counts=True
        )
        _, split_indices = np.unique(
            np.cumsum(group_sizes**2) // CROWD_LIMIT**2, return_index=True
        )
        for start, end in pairwise(
            np.union1d(group_starts[split_indices], group_starts[-1])
        ):
            yield batch.slice(start, end - start)
        pending = batch.slice(group_starts[-1])
    if pending is not None:
        yield pending


def _find_edges(
    batch: pa.RecordBatch, ts: str, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each edge's row indices and squared length, sweeping along x up to ``radius`` ahead of each point."""
    t = batch[ts].cast(pa.int64()).to_numpy()
    x = batch["x"].to_numpy()
    y = batch["y"].to_numpy()
    order = np.lexsort((x, t))
    t, x, y = t[order], x[order], y[order]
    edges = []
    src = dst = np.arange(len(t))
    while len(src):
        has_next = dst + 1 < len(t)
        src, dst = src[has_next], dst[has_next] + 1
        is_candidate = (t[src] == t[dst]) & (x[dst] - x[src] <= radius)
        src, dst = src[is_candidate], dst[is_candidate]
        dist_sq = (x[dst] - x[src]) ** 2 + (y[dst] - y[src]) ** 2
        within_radius = dist_sq <= radius**2
        edges.append(
            (
                order[src[within_radius]],
                order[dst[within_radius]],
                dist_sq[within_radius],
            )
        )
    return tuple(np.concatenate(arrays) for arrays in zip(*edges))


def _find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's component, using union-find with path compression."""
    root = np.arange(size)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root


def _propagate_labels(labels: pa.ListArray, root: np.ndarray) -> pa.ListArray:
    """Return the sorted, distinct labels of each row's connected component."""
    label_roots = np.repeat(root, pc.list_value_length(labels).fill_null(0).to_numpy())
    pairs = pa.table({"root": label_roots, "label": labels.flatten()})
    pairs = pairs.group_by(["root", "label"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("root", "ascending"), ("label", "ascending")])
    offsets = np.searchsorted(
        pairs["root"].to_numpy(), np.arange(len(root) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pairs["label"].combine_chunks()).take(root)
