"""Exact neighbour queries for skewed timestamps that have too many points for one task.

Points with identical coordinates are aggregated into one weighted site. Sites are packed into chunks of bounded size
per grid cell, and each chunk is compared with its neighbouring chunks. Point pairs are never written out or shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.operators.dedup import array_union_agg, top_n_per_key, union_all
from holdshort.operators.graph import connected_components
from holdshort.session import checkpointed, parallelism

CHUNK_SITES = 2_000
_ROWS_PER_BATCH = 32


def connected_groups(points: DataFrame, ts: str, key: str, radius: float) -> DataFrame:
    """See ``proximity.connected_groups``.

    Cells are small enough that all their points are connected, so components are computed over cells.
    """
    site_keys = [ts, "x", "y"]
    chunks = _chunk_sites(
        checkpointed(_aggregate_sites(points, ts, key)), ts, radius / 1.5
    )
    matches = checkpointed(_compare_chunks(chunks, chunks, ts, 2, radius))
    roots = connected_components(
        matches.withColumnsRenamed({"cell": "src", "other_cell": "dst"}), [ts]
    )
    members = checkpointed(
        points.join(
            matches.groupBy(*site_keys, "cell").agg(
                (F.sum("weight") - 1).alias("n_neighbours")
            ),
            site_keys,
        )
        .join(roots.withColumnRenamed("node", "cell"), [ts, "cell"], "left")
        .withColumn("root", F.coalesce("root", "cell"))
    )
    group_aggs = [F.min(key).alias("group_id"), F.count("*").alias("group_size")]
    groups = checkpointed(members.groupBy(ts, "root").agg(*group_aggs))
    return members.join(groups, [ts, "root"]).drop("cell", "root")


def share_labels(
    points: DataFrame, ts: str, key: str, radius: float, labels: str
) -> DataFrame:
    """See ``proximity.share_labels``. No counts are needed, so chunk comparisons stop at the first pair in range."""
    size = radius / 1.5
    points = checkpointed(points.withColumn("cell", _grid_cell(size)))
    chunks = _chunk_sites(checkpointed(_aggregate_sites(points, ts, key)), ts, size)
    pairs = _join_nearby_chunks(chunks, chunks, ts, 2).filter("cell < other_cell")
    edge_schema = pairs.select(ts, "cell", "other_cell").schema

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            in_range = [
                _any_within_radius(a.values, b.values, radius)
                for a, b in zip(batch["sites"], batch["others"])
            ]
            yield batch.select(edge_schema.names).filter(pa.array(in_range, pa.bool_()))

    roots = connected_components(
        pairs.mapInArrow(find_edges, edge_schema).toDF(ts, "src", "dst"), [ts]
    )
    with_roots = points.join(
        roots.withColumnRenamed("node", "cell"), [ts, "cell"], "left"
    )
    members = checkpointed(with_roots.withColumn("root", F.coalesce("root", "cell")))
    groups = checkpointed(
        members.groupBy(ts, "root").agg(array_union_agg(labels).alias("group_labels"))
    )
    return members.join(groups, [ts, "root"]).drop("cell", "root")


def _any_within_radius(
    sites: pa.StructArray, others: pa.StructArray, radius: float
) -> bool:
    (x, y), (other_x, other_y) = (
        [side.field(name).to_numpy() for name in "xy"] for side in (sites, others)
    )
    slices = (
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, len(x), _ROWS_PER_BATCH)
    )
    return any(
        ((x[rows, None] - other_x) ** 2 + (y[rows, None] - other_y) ** 2).min()
        <= radius**2
        for rows in slices
    )


def nearest_neighbours(
    points: DataFrame, ts: str, key: str, radius: float
) -> DataFrame:
    """See ``proximity.nearest_neighbours``.

    The search radius grows in steps. Sites in dense areas are matched on the fine grids, and those left for the
    coarse grids are far apart, so no step needs a large many-to-many comparison.
    """
    results = [_colocated_neighbours(points, ts, key)]
    sites = checkpointed(_aggregate_sites(points, ts, key))
    unmatched = sites.filter("weight = 1")
    for cutoff in (radius / 256, radius / 16, radius):
        matched = checkpointed(
            _compare_chunks(
                _chunk_sites(unmatched, ts, cutoff),
                _chunk_sites(sites, ts, cutoff),
                ts,
                1,
                cutoff,
            )
            .filter(F.col("squared") < cutoff**2)
            .groupBy(ts, "id")
            .agg(F.min(F.struct("squared", "nearest_id")).alias("best"))
            .select(
                ts, "id", "best.nearest_id", F.sqrt("best.squared").alias("distance")
            )
        )
        results.append(matched.withColumnRenamed("id", key))
        unmatched = unmatched.join(matched, [ts, "id"], "left_anti")
    return points.join(union_all(*results), [ts, key])


def _colocated_neighbours(points: DataFrame, ts: str, key: str) -> DataFrame:
    """For each point that shares its coordinates, return the smallest other key at that location."""
    site_keys = [ts, "x", "y"]
    pairs = (
        top_n_per_key(points, site_keys, [key], 2)
        .groupBy(*site_keys)
        .agg(F.min(key).alias("_a"), F.max(key).alias("_b"))
    )
    nearest_id = F.when(F.col(key) == F.col("_a"), F.col("_b")).otherwise(F.col("_a"))
    colocated = points.join(checkpointed(pairs.filter("_a != _b")), site_keys)
    return colocated.select(
        ts, key, nearest_id.alias("nearest_id"), F.lit(0.0).alias("distance")
    )


def _aggregate_sites(points: DataFrame, ts: str, key: str) -> DataFrame:
    return points.groupBy(ts, "x", "y").agg(
        F.min(key).alias("id"), F.count("*").alias("weight")
    )


def _grid_cell(size: float) -> Column:
    return F.struct(
        F.floor(F.col("x") / size).alias("i"), F.floor(F.col("y") / size).alias("j")
    )


def _chunk_sites(sites: DataFrame, ts: str, size: float) -> DataFrame:
    """Split the sites of each ``cell`` into arrays of about ``CHUNK_SITES``, numbered by ``chunk`` and sorted by id."""
    with_cells = sites.withColumn("cell", _grid_cell(size))
    chunk_counts = with_cells.groupBy(ts, "cell").agg(
        F.ceil(F.count("*") / CHUNK_SITES).alias("n_chunks")
    )
    return checkpointed(
        with_cells.join(checkpointed(chunk_counts), [ts, "cell"])
        .groupBy(ts, "cell", F.pmod(F.xxhash64("id"), F.col("n_chunks")).alias("chunk"))
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "x", "y", "weight"))).alias(
                "sites"
            )
        )
    )


def _join_nearby_chunks(
    left: DataFrame, right: DataFrame, ts: str, rings: int
) -> DataFrame:
    """Join each left chunk (``sites``) to every right chunk (``others``) up to ``rings`` cells away.

    Chunk ids are joined first and the arrays are then joined by chunk, which spreads a dense cell over many tasks.
    """
    right = right.toDF(ts, "other_cell", "other_chunk", "others")
    offsets = range(-rings, rings + 1)
    n_partitions = parallelism(left.sparkSession)
    nearby_cells = ", ".join(
        f"named_struct('i', cell.i + {i}, 'j', cell.j + {j})"
        for i in offsets
        for j in offsets
    )
    return (
        left.select(
            ts, "cell", "chunk", F.expr(f"explode(array({nearby_cells})) AS other_cell")
        )
        .join(right.drop("others"), [ts, "other_cell"])
        .repartition(n_partitions, ts, "cell", "chunk")
        .join(left, [ts, "cell", "chunk"])
        .repartition(n_partitions, ts, "other_cell", "other_chunk")
        .join(right, [ts, "other_cell", "other_chunk"])
        .select(ts, "cell", "other_cell", "sites", "others")
    )


def _compare_chunks(
    left: DataFrame, right: DataFrame, ts: str, rings: int, radius: float
) -> DataFrame:
    """Return one row per left site and right chunk that has a site within ``radius``, up to ``rings`` cells away.

    Each row has the total ``weight`` within the radius, and the ``nearest_id`` at a different location with its
    ``squared`` distance.
    """
    key_columns = [ts, "cell", "other_cell"]
    pairs = _join_nearby_chunks(left, right, ts, rings)
    schema = (
        pairs.select(*key_columns, F.inline("sites"))
        .selectExpr("*", "id AS nearest_id", "0D AS squared")
        .schema
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, nearest, min_sq_dist = _reduce_pairs(
                batch["sites"], batch["others"], radius
            )
            key_arrays = (
                batch.select(key_columns)
                .take(pc.list_parent_indices(batch["sites"]))
                .columns
            )
            result_arrays = [
                weight,
                batch["others"].flatten().field("id").take(nearest),
                min_sq_dist,
            ]
            site_arrays = [
                batch["sites"].flatten().field(name) for name in ("id", "x", "y")
            ]
            yield pa.record_batch(
                [*key_arrays, *site_arrays, *result_arrays], schema.names
            ).filter(weight > 0)

    return pairs.mapInArrow(compare_batches, schema.toNullable())


def _reduce_pairs(
    sites: pa.ListArray, others: pa.ListArray, radius: float
) -> tuple[np.ndarray, ...]:
    """Compare each site with the ``others`` in its row.

    Returns the total weight within ``radius``, the index of the nearest other site and its squared distance.
    """
    x, y = (sites.flatten().field(name).to_numpy() for name in "xy")
    other_x, other_y, other_weight = (
        others.flatten().field(name).to_numpy() for name in ("x", "y", "weight")
    )
    offsets, other_offsets = (
        lists.offsets.to_numpy() - lists.offsets[0].as_py() for lists in (sites, others)
    )
    weight = np.zeros(len(x), np.int64)
    nearest = np.zeros(len(x), np.int64)
    min_sq_dist = np.zeros(len(x))
    for row in range(len(sites)):
        right = slice(other_offsets[row], other_offsets[row + 1])
        for start in range(offsets[row], offsets[row + 1], _ROWS_PER_BATCH):
            left = slice(start, min(start + _ROWS_PER_BATCH, offsets[row + 1]))
            sq_dists = (x[left, None] - other_x[right]) ** 2 + (
                y[left, None] - other_y[right]
            ) ** 2
            weight[left] = (sq_dists <= radius**2) @ other_weight[right]
            sq_dists[sq_dists == 0] = np.inf
            nearest[left], min_sq_dist[left] = right.start + sq_dists.argmin(
                axis=1
            ), sq_dists.min(axis=1)
    return weight, nearest, min_sq_dist
