"""Exact nearest-neighbour lookup against a set of fixed targets, without a distance limit."""

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from holdshort.operators.dedup import top_per_key, union_all
from holdshort.operators.ranking import with_rank
from holdshort.session import checkpointed

TARGETS_PER_TASK = 500_000
PROBES_PER_TASK = 1_000_000
_MAX_BRUTE_FORCE_PAIRS = 30_000


def nearest_point_join(
    probes: DataFrame,
    targets: DataFrame,
    probe_keys: Sequence[str],
    target_keys: Sequence[str],
    targets_per_task: int = TARGETS_PER_TASK,
) -> DataFrame:
    """Return each probe's keys, the keys of its nearest target and the ``distance`` between them.

    Both sides must have unique keys and non-null ``x`` and ``y``. Ties are broken by the smallest target keys. Up to
    ``targets_per_task`` targets are broadcast. Larger sets are partitioned along ``x`` into strips of that size. Each
    probe searches its nearest strip first, then only the strips that are no farther away than that initial match.
    """
    targets = checkpointed(
        top_per_key(targets.select(*target_keys, "x", "y"), ["x", "y"], target_keys)
    )
    probes = probes.select(*probe_keys, "x", "y")
    fields = [*probes.schema, *(targets.schema[key] for key in target_keys)]
    schema = StructType([*fields, StructField("distance", DoubleType())])
    sort_order = [(key, "ascending") for key in target_keys]

    def match_nearest(points: pa.Table, candidates: pa.Table) -> pa.Table:
        points = points if candidates.num_rows else points.slice(0, 0)
        index, distance = _find_nearest_targets(
            _coordinates(points), _coordinates(candidates)
        )
        matches = candidates.select(target_keys).take(index)
        return pa.table(
            [
                *points.select([*probe_keys, "x", "y"]).columns,
                *matches.columns,
                distance,
            ],
            schema.names,
        )

    if targets.count() <= targets_per_task:
        broadcast_targets = probes.sparkSession.sparkContext.broadcast(
            targets.toArrow().sort_by(sort_order)
        )

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for points in _coalesce_batches(batches):
                yield from match_nearest(points, broadcast_targets.value).to_batches()

        return probes.mapInArrow(match_batches, schema).drop("x", "y")

    strip = F.expr(f"int(rank DIV {targets_per_task}) AS strip")
    strips = checkpointed(
        with_rank(targets, [], ["x", "y"]).select(*targets.columns, strip)
    )

    def search_strips(visits: DataFrame) -> DataFrame:
        cogrouped = _meetings(checkpointed(visits), strips, probe_keys)
        return cogrouped.applyInArrow(
            lambda points, group: match_nearest(points, group.sort_by(sort_order)),
            schema,
        )

    strip_distances = _distances_to_strips(strips)
    first_pass = checkpointed(
        search_strips(probes.withColumn("strip", F.array_min(strip_distances).strip))
    )
    candidate_strips = F.filter(
        F.sort_array(strip_distances),
        lambda s, i: (i > 0) & (s.gap <= F.col("distance")),
    )
    second_pass = search_strips(
        first_pass.select(
            *probes.columns, F.explode(candidate_strips.strip).alias("strip")
        )
    )
    return top_per_key(
        union_all(first_pass, second_pass).drop("x", "y"),
        probe_keys,
        ["distance", *target_keys],
    )


def _distances_to_strips(strips: DataFrame) -> Column:
    """Return an array column of each ``strip`` and the distance (``gap``) from ``(x, y)`` to its bounding box."""
    bounds = F.array(F.min("x"), F.max("x"), F.min("y"), F.max("y"))
    bboxes_json = json.dumps(
        [bbox for _, bbox in sorted(strips.groupBy("strip").agg(bounds).collect())]
    )

    def distance_to_bbox(bbox: Column, strip: Column) -> Column:
        dx = F.greatest(bbox[0] - F.col("x"), F.col("x") - bbox[1], F.lit(0.0))
        dy = F.greatest(bbox[2] - F.col("y"), F.col("y") - bbox[3], F.lit(0.0))
        return F.struct(F.sqrt(dx * dx + dy * dy).alias("gap"), strip.alias("strip"))

    return F.transform(
        F.from_json(F.lit(bboxes_json), "array<array<double>>"), distance_to_bbox
    )


def _meetings(
    visits: DataFrame, strips: DataFrame, probe_keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup probes and targets by strip, salting strips that have too many probes for one task."""
    counts = dict(visits.groupBy("strip").count().collect())
    salt_counts = [
        math.ceil(counts.get(strip, 0) / PROBES_PER_TASK)
        for strip in range(max(counts, default=0) + 1)
    ]
    num_salts = F.get(
        F.from_json(F.lit(json.dumps(salt_counts)), "array<int>"), "strip"
    )
    salted_probes = visits.withColumn("slice", F.pmod(F.hash(*probe_keys), num_salts))
    replicated_targets = strips.where(num_salts > 0).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_probes.groupBy("strip", "slice").cogroup(
        replicated_targets.groupBy("strip", "slice")
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int = 200_000
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``rows`` rows to amortize each pruning step over more points."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _coordinates(table: pa.Table) -> np.ndarray:
    return np.stack([table["x"].to_numpy(), table["y"].to_numpy()])


def _find_nearest_targets(
    points: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each point's nearest target, for coordinates of shape ``(2, n)``.

    The points' bounding box is bisected repeatedly until a brute-force comparison is cheap enough. Each box prunes
    targets whose minimum distance to it exceeds another target's maximum distance. Ties go to the first target.
    """
    index = np.zeros(points.shape[1], np.int64)
    dist_sq = np.zeros(points.shape[1])
    stack = (
        [(np.arange(points.shape[1]), np.arange(targets.shape[1]))]
        if points.size
        else []
    )
    while stack:
        rows, candidates = stack.pop()
        point_xy = points.take(rows, axis=1)
        target_xy = targets.take(candidates, axis=1)
        low = point_xy.min(axis=1, keepdims=True)
        high = point_xy.max(axis=1, keepdims=True)
        min_dist_sq = ((target_xy - target_xy.clip(low, high)) ** 2).sum(axis=0)
        max_dist_sq = (np.maximum(target_xy - low, high - target_xy) ** 2).sum(axis=0)
        candidates = candidates[min_dist_sq <= max_dist_sq.min()]
        axis = int((high - low).argmax())
        in_lower_half = point_xy[axis] <= (low[axis] + high[axis]) / 2
        if (
            len(rows) * len(candidates) > _MAX_BRUTE_FORCE_PAIRS
            and not in_lower_half.all()
        ):
            stack += [
                (rows[in_lower_half], candidates),
                (rows[~in_lower_half], candidates),
            ]
            continue
        target_xy = targets.take(candidates, axis=1)
        pair_dist_sq = (point_xy[0][:, None] - target_xy[0]) ** 2 + (
            point_xy[1][:, None] - target_xy[1]
        ) ** 2
        index[rows], dist_sq[rows] = candidates[
            pair_dist_sq.argmin(axis=1)
        ], pair_dist_sq.min(axis=1)
    return index, np.sqrt(dist_sq)
