"""Feature selection using a genetic algorithm to find a small, predictive subset."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.columns import ALL_FEATURES, LABEL, Roles
from holdshort.models.design import DesignMatrix, count_within_margin
from holdshort.models.evaluation import TOLERANCES
from holdshort.models.evolution import Evolution, Genome
from holdshort.models.fits import array_literal
from holdshort.models.linear import Ridge
from holdshort.models.products import Block, compute_gram_matrix
from holdshort.session import checkpointed

# Penalty per selected feature, in percentage points of accuracy.
FEATURE_COST = 0.1
FEATURE_SEARCH = Evolution()
SUBSETS_PER_TASK = 10

_INDICATORS_PER_BATCH = 1_024

SubsetScorer = Callable[[Sequence[list[str]]], list[float]]


def genetic_feature_selection(
    train_df: DataFrame,
    validation_df: DataFrame,
    roles: Roles = ALL_FEATURES,
    search: Evolution = FEATURE_SEARCH,
    initial_population: Sequence[Sequence[str]] = (),
) -> tuple[list[tuple[list[str], float]], list[list[str]]]:
    """Evolve feature subsets for a ridge model, optionally starting from ``initial_population``.

    Returns each generation's best subset with its cost, and the final population. The cost is ``FEATURE_COST`` per
    feature minus the percentage of validation errors under two minutes.
    """
    if train_df.isEmpty() or validation_df.isEmpty():
        return [], []
    features = roles.features

    def decode_genome(genome: Genome) -> list[str]:
        return sorted(
            name for name, is_selected in zip(features, genome) if is_selected
        )

    def compute_costs(scorer: SubsetScorer, genomes: list[Genome]) -> list[float]:
        subsets = [decode_genome(genome) for genome in genomes]
        return [
            FEATURE_COST * len(subset) - accuracy if subset else 0.0
            for subset, accuracy in zip(subsets, scorer(subsets))
        ]

    genomes = [
        tuple(int(name in subset) for name in features) for subset in initial_population
    ]
    scorer = _make_subset_scorer(DesignMatrix.learn(train_df, roles), validation_df)
    generations = list(
        search.run([2] * len(features), partial(compute_costs, scorer), genomes)
    )
    best_per_generation = [
        (decode_genome(genome), min_cost) for (min_cost, genome), *_ in generations
    ]
    return best_per_generation, [decode_genome(genome) for _, genome in generations[-1]]


def _make_subset_scorer(design: DesignMatrix, validation_df: DataFrame) -> SubsetScorer:
    """Build a function that fits a ridge model per feature subset and returns each one's validation accuracy."""
    solve_subsets = _make_subset_solver(design, Ridge().alpha)
    encoded_df = checkpointed(
        design.preprocessor.encode(validation_df).select(LABEL, "indices", "values")
    )
    n_rows = encoded_df.count()
    return lambda subsets: (
        100.0
        * count_within_margin(
            encoded_df, solve_subsets(subsets), TOLERANCES["pct_2min"]
        )
        / n_rows
    ).tolist()


def _make_subset_solver(
    design: DesignMatrix, alpha: float
) -> Callable[[Sequence[list[str]]], np.ndarray]:
    """Build a function that distributes feature subsets across executors and returns a row of ridge weights for each.

    Each subset's normal equations come from a submatrix of the full Gram matrix. That matrix is stored as one tile
    per feature pair, so a subset receives only the tiles for its own features.
    """
    preprocessor = design.preprocessor
    # The intercept and label columns have an empty feature name and are included in every subset.
    column_features = np.array(["", *preprocessor.column_features(0), ""])
    cardinalities = dict(
        zip(preprocessor.categories.sizes, preprocessor.block_sizes(0))
    )
    is_indicator = np.arange(len(column_features)) > len(preprocessor.dense_features)

    feature_lookup = array_literal(column_features.tolist(), "array<string>")
    tiles_df = checkpointed(
        compute_gram_matrix(design.encoded, preprocessor.width(0))
        .filter("i <= j")
        .groupBy(
            feature_lookup[F.col("i")].alias("one"),
            feature_lookup[F.col("j")].alias("other"),
        )
        .agg(F.expr("sort_array(collect_list(struct(i, j, total))) AS entries"))
        .select("one", "other", "entries.i", "entries.j", "entries.total")
    )

    def solve_subsets(subsets: Sequence[list[str]]) -> np.ndarray:
        def solve_subset(subset_tiles: pa.Table) -> pa.Table:
            subset = subsets[subset_id := subset_tiles["id"][0].as_py()]
            widest_feature = sorted(
                subset, key=lambda name: cardinalities.get(name, 0)
            )[-1:]
            one_hot_mask = np.isin(column_features, widest_feature) & is_indicator
            selected_mask = np.isin(column_features, ["", *subset])
            remaining_indices = np.flatnonzero(selected_mask & ~one_hot_mask)[:-1]
            weights = _solve_ridge(
                Block.of(subset_tiles, len(column_features)),
                np.flatnonzero(one_hot_mask),
                remaining_indices,
                alpha,
            )
            return pa.table({"id": [subset_id], "weights": [weights]})

        subsets_col = array_literal(
            [["", *subset] for subset in subsets], "array<array<string>>"
        )
        subset_tiles_df = (
            tiles_df.select("*", F.posexplode(subsets_col).alias("id", "names"))
            .filter("array_contains(names, one) AND array_contains(names, other)")
            .select("id", "i", "j", "total")
            .repartition(math.ceil(len(subsets) / SUBSETS_PER_TASK), "id")
        )
        weights_df = subset_tiles_df.groupBy("id").applyInArrow(
            solve_subset, "id long, weights array<double>"
        )
        return np.stack(weights_df.toArrow().sort_by("id")["weights"].to_numpy())

    return solve_subsets


def _solve_ridge(
    gram: Block,
    one_hot_indices: np.ndarray,
    remaining_indices: np.ndarray,
    alpha: float,
) -> np.ndarray:
    """Solve for the ridge weights of one feature's ``one_hot_indices`` and the ``remaining_indices``; others are zero.

    The one-hot columns are mutually exclusive, so their block is diagonal. It is eliminated first using the Schur
    complement, leaving a dense system over the remaining columns only.
    """
    xty = gram.column(-1)
    diagonal = gram.diagonal() + alpha
    lhs = gram.dense(remaining_indices, remaining_indices) + np.diag(
        alpha * (remaining_indices > 0)
    )
    rhs = xty[remaining_indices]
    for batch in np.split(
        one_hot_indices,
        range(_INDICATORS_PER_BATCH, len(one_hot_indices), _INDICATORS_PER_BATCH),
    ):
        cross_terms = gram.dense(batch, remaining_indices)
        lhs -= (cross_terms.T / diagonal[batch]) @ cross_terms
        rhs -= (xty[batch] / diagonal[batch]) @ cross_terms
    weights = np.zeros(gram.size)
    weights[remaining_indices] = np.linalg.solve(lhs, rhs)
    weights[one_hot_indices] = (xty - gram.times(weights))[one_hot_indices] / diagonal[
        one_hot_indices
    ]
    return weights[:-1]
