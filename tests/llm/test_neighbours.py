"""Test that the quantised block join returns the same nearest neighbours as brute-force search."""

import math

import numpy as np
import pytest

from holdshort.llm.neighbours import (
    Block,
    find_nearest_neighbours,
    compute_score_bounds,
)
from tests.llm.corpus import with_colliding_columns
from tests.support import collect_sorted_rows

VECTORS = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def brute_force_knn(rows: list[tuple], query_ids, k: int) -> list[tuple]:
    vectors, neighbours = dict(rows), []
    for query_id in sorted(query_ids):
        query = vectors[query_id]
        scores = [
            (-np.cumsum(np.multiply(query, v))[-1], vec_id)
            for vec_id, v in rows
            if vec_id != query_id and len(v) == len(query)
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize(("width", "survivors"), [(1, 0.05), (64, 0.05), (2_000, 0.15)])
def test_bounds_contain_all_scores_and_prune_most_pairs(width, survivors):
    rng = np.random.default_rng(width)
    queries, candidates = (
        rng.normal(size=(n, width)) * rng.lognormal(size=(n, 1)) for n in (20, 500)
    )
    lower, upper = compute_score_bounds(
        *(
            Block.quantise(np.arange(len(vectors)), vectors)
            for vectors in (queries, candidates)
        )
    )
    scores = queries @ candidates.T
    assert (lower <= scores).all() and (scores <= upper).all()
    assert (upper >= np.sort(lower)[:, [-5]]).mean() < survivors


@pytest.mark.parametrize("block_values", [300, 1 << 19])
def test_matches_brute_force_with_duplicate_near_duplicate_and_invalid_vectors(
    table, block_values
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(450, 16)) * rng.lognormal(size=(450, 1))
    matrix[::3] = 3 * matrix[0]
    matrix[1::9] = matrix[0] + rng.normal(size=(50, 16)) * 1e-5
    rows = list(
        enumerate(
            [*matrix.astype(np.float32).tolist(), [1.0, 2.0], [2.0, 1.0], [5.0]], -50
        )
    )
    edge_case_rows = [
        *enumerate(INVALID_VECTORS, 1_000),
        (None, [9.0, 9.0]),
        rows[0],
        rows[7],
    ]
    vectors_df = with_colliding_columns(
        table([*rows, *edge_case_rows], VECTORS), "block", "width", "score", "rank"
    )

    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0 OR vec_id > 400"),
        vectors_df,
        7,
        block_values,
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(
        rows, [n for n, _ in rows if n % 10 == 0 or n > 400], 7
    )


def test_empty_queries_or_candidates_return_no_rows(table):
    vectors_df = table([(1, [1.0])], VECTORS)
    empty_df = table([], VECTORS)
    assert (
        find_nearest_neighbours(vectors_df, empty_df, 3).collect()
        == find_nearest_neighbours(empty_df, vectors_df, 3).collect()
        == []
    )
