"""Exact nearest-neighbour search by inner product, implemented as a block matrix join on quantised vectors.

Queries and candidates are packed into blocks, and each pair of blocks forms a tile processed by a single task. The
product of the blocks' int8 codes estimates all scores in a tile, and the quantisation errors bound the error of each
estimate. Only pairs whose upper bound reaches a query's k-th best lower bound are rescored from the original
vectors, so no true neighbour is lost. A heap per query merges the top-k results of its tiles.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.session import parallelism

MAX_CELLS_PER_BATCH = 1 << 20

_QUANTIZATION_LEVELS = 127
_ROUNDING_TOLERANCE = 1e-12
_BLOCK_SCHEMA = "block int, width int, ids binary, vectors binary, codes binary, scales binary, errors binary"
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


class Block(NamedTuple):
    """Vectors sorted by id. Each is approximated by ``scale * codes``, and ``errors`` holds the residual norms."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        scales = np.abs(vectors).max(axis=1) / _QUANTIZATION_LEVELS
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        return cls(
            ids,
            vectors,
            codes,
            scales,
            np.linalg.norm(vectors - scales[:, None] * codes, axis=1),
        )

    @classmethod
    def from_row(cls, row: dict) -> "Block":
        return cls(
            np.frombuffer(row["ids"], np.int64),
            np.frombuffer(row["vectors"]).reshape(-1, row["width"]),
            np.frombuffer(row["codes"], np.int8).reshape(-1, row["width"]),
            np.frombuffer(row["scales"]),
            np.frombuffer(row["errors"]),
        )

    def strips(self, n_rows: int) -> Iterator["Block"]:
        return (
            Block(*(field[start : start + n_rows] for field in self))
            for start in range(0, len(self.ids), n_rows)
        )


def compute_score_bounds(
    queries: Block, candidates: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on the inner products of two blocks, using the Cauchy-Schwarz inequality.

    The codes are cast to a float type wide enough to hold every sum exactly, so that BLAS can multiply them.
    """
    exact_dtype = (
        np.float32
        if queries.codes.shape[1] * _QUANTIZATION_LEVELS**2 < 2**24
        else np.float64
    )
    products = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimates = products * np.outer(queries.scales, candidates.scales)
    query_norms, candidate_norms = (
        np.linalg.norm(block.vectors, axis=1) for block in (queries, candidates)
    )
    query_terms = np.stack(
        [
            queries.errors + _ROUNDING_TOLERANCE * query_norms,
            query_norms + queries.errors,
        ],
        axis=1,
    )
    error_bounds = query_terms @ np.stack([candidate_norms, candidates.errors])
    return estimates - error_bounds, estimates + error_bounds


def _find_tile_top_k(queries: Block, candidates: Block, k: int) -> Iterator[dict]:
    """Yield each query's top ``k`` candidates within a tile, with their exact scores."""
    lower, upper = compute_score_bounds(queries, candidates)
    is_self_match = queries.ids[:, None] == candidates.ids
    lower[is_self_match] = -np.inf
    kth = max(len(candidates.ids) - k, 0)
    rescore_mask = (
        ~(upper < np.partition(lower, kth, axis=1)[:, [kth]]) & ~is_self_match
    )
    for query_id, vector, row_mask in zip(
        queries.ids, queries.vectors, rescore_mask, strict=True
    ):
        shortlist = np.flatnonzero(row_mask)
        # Sum from left to right so that a pair's score does not depend on which tile it is in.
        scores = np.cumsum(candidates.vectors[shortlist] * vector, axis=1)[:, -1]
        top_k = np.argsort(-scores, kind="stable")[:k]
        yield {
            "query_id": query_id,
            "vec_ids": candidates.ids[shortlist[top_k]],
            "scores": scores[top_k],
        }


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge per-tile hits into each query's top ``k`` using a heap. The input must be sorted by query."""
    rows = (row for batch in batches for row in batch.to_pylist())
    neighbours = []
    for query_id, tiles in groupby(rows, lambda row: row["query_id"]):
        hits = (
            (-score, vec_id)
            for tile in tiles
            for score, vec_id in zip(tile["scores"], tile["vec_ids"])
        )
        neighbours += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -neg_score}
            for rank, (neg_score, vec_id) in enumerate(heapq.nsmallest(k, hits), 1)
        ]
        if len(neighbours) >= 10_000:
            yield pa.RecordBatch.from_pylist(neighbours, _NEIGHBOURS_SCHEMA)
            neighbours = []
    yield pa.RecordBatch.from_pylist(neighbours, _NEIGHBOURS_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero embedding.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    return valid_vectors.select(
        F.col("vec_id").cast("long"), vector, F.size(vector).alias("width")
    )


def _compute_block_count(vectors: DataFrame, block_values: int) -> int:
    return max(
        1, math.ceil((vectors.agg(F.sum("width")).first()[0] or 0) / block_values)
    )


def _blocks(
    vectors: DataFrame, n_blocks: int, max_copies: int | None = None
) -> DataFrame:
    """Hash-partition vectors into ``n_blocks`` blocks per width, deduplicating by id.

    If ``max_copies`` is set, a block keeps only the first ``max_copies`` of each group of identical vectors.
    """

    def pack_block(group: pa.Table) -> pa.Table:
        ids = group["vec_id"].to_numpy()
        matrix = (
            group["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(ids), -1)
        )
        labels = np.unique(matrix, axis=0, return_inverse=True)[1].ravel()
        rows = np.lexsort((labels, ids))
        rows = rows[np.unique(ids[rows], return_index=True)[1]]
        if max_copies:
            order = np.argsort(labels[rows], kind="stable")
            sorted_labels = labels[rows][order]
            rows = rows[
                np.sort(
                    order[
                        np.arange(len(rows))
                        - np.searchsorted(sorted_labels, sorted_labels)
                        < max_copies
                    ]
                )
            ]
        fields = Block.quantise(ids[rows], matrix[rows])._asdict()
        keys = {name: group[name][:1] for name in ("block", "width")}
        return pa.table(
            keys | {name: [values.tobytes()] for name, values in fields.items()}
        )

    bucketed = vectors.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    )
    return bucketed.groupBy("block", "width").applyInArrow(pack_block, _BLOCK_SCHEMA)


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 1 << 19
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs require ``vec_id`` and ``embedding``; other columns are ignored. Scores are in double precision and
    ties go to the smaller id. A query never matches its own id or vectors of a different dimension, and a query without
    candidates produces no rows. Rows with a null id are dropped, as are vectors that are null, empty, zero or contain
    a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.

    Each block holds about ``block_values`` vector components. This setting does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = _compute_block_count(queries, block_values)
    n_candidate_blocks = _compute_block_count(candidates, block_values)

    def replicate_blocks(
        blocks: DataFrame, side: str, other_side: str, n_other_blocks: int
    ) -> DataFrame:
        other_block = F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))).alias(
            f"{other_side}_block"
        )
        return blocks.select(
            "width",
            F.col("block").alias(f"{side}_block"),
            other_block,
            F.struct("*").alias(side),
        )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(batch["query"], batch["candidate"], strict=True):
                query_block, candidate_block = (
                    Block.from_row(side.as_py()) for side in tile
                )
                for chunk in query_block.strips(
                    max(1, MAX_CELLS_PER_BATCH // len(candidate_block.ids))
                ):
                    yield pa.RecordBatch.from_pylist(
                        list(_find_tile_top_k(chunk, candidate_block, k)), _HITS_SCHEMA
                    )

    join_keys = ["width", "query_block", "candidate_block"]
    n_partitions = parallelism(queries.sparkSession)
    left = replicate_blocks(
        _blocks(queries, n_query_blocks), "query", "candidate", n_candidate_blocks
    )
    right = replicate_blocks(
        _blocks(candidates, n_candidate_blocks, k + 1),
        "candidate",
        "query",
        n_query_blocks,
    )
    tiles = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    return (
        tiles.mapInArrow(
            search_tiles, "query_id long, vec_ids array<long>, scores array<double>"
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge_top_k(batches, k),
            "query_id long, rank int, vec_id long, score double",
        )
    )
