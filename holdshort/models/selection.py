"""Selection for linear models: penalties by cross-validation, inliers by RANSAC and features by matching pursuit."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.columns import LABEL
from holdshort.models.design import (
    DesignMatrix,
    count_within_margin,
    fit_least_squares,
    linear_predictor,
)
from holdshort.models.encoding import NULL_CATEGORY
from holdshort.models.fits import LabelStats, array_literal
from holdshort.models.linear import Learner, LinearModels, fit_learners
from holdshort.models.products import compute_gram_matrix
from holdshort.operators.dedup import top_n_per_key, union_all
from holdshort.operators.lookups import local_table
from holdshort.operators.ranking import even_quantiles, with_rank
from holdshort.session import checkpointed

# A RANSAC trial only identifies inliers, so it can use a looser tolerance than the final model.
TRIAL_TOLERANCE = 1e-4
# Number of candidate columns that matching pursuit considers for its speculative steps.
SHORTLIST_SIZE = 64

_COLUMNS_PER_BATCH = 1_024


def cross_validate(
    design: DesignMatrix,
    timeline: DataFrame,
    learners: Mapping[str, Learner],
    n_folds: int = 5,
) -> dict[str, float]:
    """Return each learner's validation MSE, averaged over ``n_folds`` folds that are contiguous in time.

    ``timeline`` gives the ``t_predict`` of each ``sample_id``. The result is empty with fewer rows than folds.
    """
    if sum(stats.rows for stats in design.training.values()) < n_folds:
        return {}
    ranked = with_rank(
        timeline.select("horizon", "t_predict", "sample_id"),
        ["horizon"],
        ["t_predict", "sample_id"],
    )
    fold_ids = ranked.selectExpr(
        "sample_id", f"{n_folds} * rank div group_rows AS fold"
    )
    by_fold = DesignMatrix.of(
        design.encoded.drop("fit").join(fold_ids, "sample_id"),
        design.preprocessor,
        "fold",
    )
    held_out = by_fold.encoded.withColumnRenamed("fit", "fold")
    scored = fit_learners(_build_training_folds(by_fold), learners).predict(held_out)
    errors = scored.groupBy("model_name", "fold").agg(
        F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2)).alias("mse")
    )
    return dict(errors.groupBy("model_name").agg(F.avg("mse")).collect())


def _build_training_folds(design: DesignMatrix) -> DesignMatrix:
    """Return a design matrix in which each fit trains on all the other folds, without copying the stored rows."""
    n_rows = sum(stats.rows for stats in design.training.values())
    label_sum = sum(stats.rows * stats.mean for stats in design.training.values())
    training = {
        fit: LabelStats(
            n_rows - held_out.rows,
            (label_sum - held_out.rows * held_out.mean) / (n_rows - held_out.rows),
        )
        for fit, held_out in design.training.items()
    }
    splits = (
        design.vectors.filter(F.col("fit") != fit).withColumn(
            "fit", F.lit(fit).cast("long")
        )
        for fit in training
    )
    return replace(design, training=training, vectors=union_all(*splits))


@dataclass(frozen=True)
class RansacResult:
    """The best ``trial`` model, the model refitted on its inliers, and the residual threshold for an inlier."""

    models: LinearModels
    margin: float

    @property
    def training(self):
        return self.models.training

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for labelled rows, an ``inlier`` flag based on the best trial."""
        scored = self.models.predict_columns(rows)
        if LABEL in scored.columns:
            scored = scored.withColumn(
                "inlier", F.abs(F.col(LABEL) - F.col("trial")) < self.margin
            )
        return scored.drop("trial")


def fit_ransac(
    design: DesignMatrix, n_trials: int = 100, seed: int = 0
) -> RansacResult:
    """Run RANSAC: fit models to minimal random samples, then refit on the largest set of inliers.

    The inlier margin is the labels' median absolute deviation. All trials are fitted together and scored in one pass.
    """
    if not design.training:
        return RansacResult(
            LinearModels.on(design, {"trial": {}, "prediction": {}}), 0.0
        )
    n_rows = design.training[0].rows
    size = design.preprocessor.width(0) + 1
    deviations = design.encoded.withColumn(
        LABEL, F.abs(F.col(LABEL) - _median_label(design.encoded))
    )
    margin = _median_label(deviations) + 1e-6

    # A conservative pre-filter keeps each trial's pool small; its lowest hashes form an exact uniform sample.
    sample_hash = F.pmod(F.xxhash64("sample_id", "trial", F.lit(seed)), 2**53)
    pool = (
        design.encoded.withColumn(
            "trial",
            F.explode(F.sequence(F.lit(1), F.lit(n_trials if size < n_rows else 1))),
        )
        .withColumn("lot", sample_hash)
        .filter(F.col("lot") < 2**53 * (size + 10 * math.sqrt(size) + 50) / n_rows)
    )
    samples = DesignMatrix.of(
        top_n_per_key(pool, ["trial"], ["lot", "sample_id"], size),
        design.preprocessor,
        "trial",
    )
    candidates = np.array(
        list(fit_least_squares(samples, tolerance=TRIAL_TOLERANCE).values())
    )

    best_weights = {
        0: candidates[count_within_margin(design.encoded, candidates, margin).argmax()]
    }
    inliers = design.encoded.filter(
        F.abs(F.col(LABEL) - linear_predictor(best_weights, None)) < margin
    )
    final_weights = (
        fit_least_squares(DesignMatrix.of(inliers, design.preprocessor)) or best_weights
    )
    return RansacResult(
        LinearModels.on(design, {"trial": best_weights, "prediction": final_weights}),
        margin,
    )


def _median_label(rows: DataFrame) -> float:
    return even_quantiles(rows, ["fit"], LABEL, 2).first()["quantiles"][1]


def fit_orthogonal_matching_pursuit(
    design: DesignMatrix, max_steps: int | None = None
) -> tuple[LinearModels, DataFrame]:
    """Run orthogonal matching pursuit and return the model and its selection path.

    By default it selects up to a tenth of the columns. The Gram matrix is computed in one pass and is enough to
    derive every column's covariance with every later residual.
    """
    path, weights = [], {}
    if design.training:
        width = design.preprocessor.width(0)
        path, weights[0] = _run_matching_pursuit(
            compute_gram_matrix(design.encoded, width),
            width,
            max_steps or max(width // 10, 1),
        )
    return LinearModels.on(design, {"greedy": weights}), _describe_path(design, path)


class _Refit(NamedTuple):
    """A least squares fit on the ``chosen`` columns. ``unexplained`` is the residual sum of squares after each one.

    Entry k of ``basis`` combines the first k + 1 chosen columns into a unit vector orthogonal to the earlier ones.
    """

    chosen: list[int]
    basis: list[np.ndarray]
    weights: np.ndarray
    unexplained: list[float]

    def extended(
        self,
        column: int,
        cross_products: np.ndarray,
        sum_squares: float,
        covariance: float,
    ) -> _Refit:
        """Add a column by Gram-Schmidt, given its inner products with the chosen columns, itself and the residual."""
        projections = np.array(
            [
                basis_vector @ cross_products[: len(basis_vector)]
                for basis_vector in self.basis
            ]
        )
        direction = np.append(np.zeros(len(self.chosen)), 1.0)
        for projection, basis_vector in zip(projections, self.basis):
            direction[: len(basis_vector)] -= projection * basis_vector
        norm = math.sqrt(sum_squares - projections @ projections)
        weights = np.append(self.weights, 0.0) + direction / norm * covariance / norm
        rss = self.unexplained[-1] - (covariance / norm) ** 2
        return _Refit(
            [*self.chosen, column],
            [*self.basis, direction / norm],
            weights,
            [*self.unexplained, rss],
        )


def _run_matching_pursuit(
    gram: DataFrame, width: int, max_steps: int
) -> tuple[list[tuple[int, float]], np.ndarray]:
    """Take speculative steps on a shortlist, keeping them while they match Spark's selection from all columns."""
    label_idx = width + 1
    moments = gram.filter(
        F.col("i").isin(0, label_idx) & F.col("j").isin(0, label_idx) & F.expr("i <= j")
    )
    n_rows, label_sum, sum_squares = (row.total for row in sorted(moments.collect()))
    total_ss = sum_squares - label_sum**2 / n_rows
    candidates = _build_candidates(gram, label_idx, n_rows)
    min_score = 1e-14 * total_ss

    refit = _Refit(
        [0], [np.array([n_rows**-0.5])], np.array([label_sum / n_rows]), [total_ss]
    )
    pending = [refit] if total_ss > 1e-12 * sum_squares else []
    while pending:
        for refit, shortlist in zip(
            pending, _find_most_correlated(candidates, pending, label_idx, min_score)
        ):
            if shortlist[:1] != pending[-1].chosen[len(refit.chosen) :][:1]:
                break
        pending = list(
            islice(
                _iter_shortlist_refits(
                    candidates, refit, shortlist, label_idx, min_score
                ),
                max_steps + 1 - len(refit.chosen),
            )
        )
    rmses = (math.sqrt(max(rss, 0.0) / n_rows) for rss in refit.unexplained)
    return list(zip(refit.chosen, rmses))[1:], np.bincount(
        refit.chosen, refit.weights, width + 1
    )


def _build_candidates(gram: DataFrame, label_idx: int, n_rows: float) -> DataFrame:
    """Return one row per non-constant encoded column ``i``.

    Each row has the column's Gram matrix ``entries``, sum of ``squares`` and centred sum of squares (``variation``).
    """
    by_column = gram.filter(F.col("i").between(1, label_idx - 1)).groupBy("i")
    entries = F.expr("sort_array(collect_list(struct(j, total))) AS entries")
    squares = F.expr("sum(if(j = i, total, 0))")
    total = F.expr("sum(if(j = 0, total, 0))")
    stats = by_column.agg(
        entries,
        squares.alias("squares"),
        (squares - total * total / n_rows).alias("variation"),
    )
    return checkpointed(stats.filter("variation > 1e-9 * squares"))


def _filter_candidate_entries(
    candidates: DataFrame, columns: Sequence[int]
) -> DataFrame:
    """Filter each candidate's ``entries`` to ``columns``, which must include the label."""
    mask = array_literal((np.bincount(columns) > 0).tolist(), "array<boolean>")
    return candidates.withColumn(
        "entries", F.filter("entries", lambda entry: mask[entry.j])
    )


def _entries_to_matrix(
    entries: pa.Array | pa.ChunkedArray, columns: Sequence[int]
) -> np.ndarray:
    j, totals = pc.list_flatten(entries).flatten()
    matrix = np.zeros((len(entries), len(columns)))
    rows = np.arange(len(entries)).repeat(pc.list_value_length(entries))
    matrix[rows, pc.index_in(j, pa.array(columns, j.type)).to_numpy()] = np.asarray(
        totals
    )
    return matrix


def _find_most_correlated(
    candidates: DataFrame, refits: Sequence[_Refit], label_idx: int, min_score: float
) -> list[list[int]]:
    """For each successive refit, return the unselected columns most correlated with its residual, above ``min_score``.

    Scores are compared in single precision so that ties are broken by column index rather than by rounding error.
    """
    columns = [label_idx, *refits[-1].chosen]
    sizes = [1 + len(refit.chosen) for refit in refits]
    residual_coefs = np.zeros((len(refits), len(columns)))
    for coefs, refit, size in zip(residual_coefs, refits, sizes):
        coefs[:size] = 1.0, *-refit.weights

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            part
            for batch in batches
            for part in pa.table(batch).to_batches(_COLUMNS_PER_BATCH)
        ):
            i = chunk["i"].to_numpy()
            covariances = (
                residual_coefs @ _entries_to_matrix(chunk["entries"], columns).T
            )
            for step, scores in enumerate(
                np.float32(covariances**2 / chunk["variation"].to_numpy())
            ):
                eligible = np.flatnonzero(
                    (scores > min_score) & ~np.isin(i, columns[: sizes[step]])
                )
                best = eligible[
                    np.lexsort((i[eligible], -scores[eligible]))[:SHORTLIST_SIZE]
                ]
                yield pa.record_batch(
                    {
                        "step": np.full(len(best), step),
                        "i": i[best],
                        "strength": scores[best],
                    }
                )

    scored = _filter_candidate_entries(candidates, columns).mapInArrow(
        score_batches, "step long, i int, strength float"
    )
    top_n = top_n_per_key(
        scored, ["step"], [F.desc("strength"), "i"], SHORTLIST_SIZE
    ).select("step", "place", "i")
    shortlists = [[] for _ in refits]
    for step, _, column in sorted(top_n.collect()):
        shortlists[step].append(column)
    return shortlists


def _iter_shortlist_refits(
    candidates: DataFrame,
    refit: _Refit,
    shortlist: list[int],
    label_idx: int,
    min_score: float,
) -> Iterator[_Refit]:
    """Yield the refit after each greedy step, considering only ``shortlist`` and starting with its first column."""
    if not shortlist:
        return
    sorted_shortlist = sorted(shortlist)
    columns = [*sorted_shortlist, *refit.chosen, label_idx]
    block = (
        _filter_candidate_entries(
            candidates.filter(F.col("i").isin(sorted_shortlist)), columns
        )
        .toArrow()
        .sort_by("i")
    )
    gram = _entries_to_matrix(block["entries"], columns)
    variations = block["variation"].to_numpy()
    prior_indices = range(len(sorted_shortlist), len(columns) - 1)
    added_indices = []
    while True:
        cross_products = gram[:, [*prior_indices, *added_indices]]
        covariances = gram[:, -1] - cross_products @ refit.weights
        scores = np.float32(covariances**2 / variations)
        scores[added_indices] = 0.0
        best = (
            int(scores.argmax())
            if added_indices
            else sorted_shortlist.index(shortlist[0])
        )
        if scores[best] <= min_score:
            return
        added_indices.append(best)
        refit = refit.extended(
            sorted_shortlist[best],
            cross_products[best],
            gram[best, best],
            covariances[best],
        )
        yield refit


def _describe_path(design: DesignMatrix, path: list[tuple[int, float]]) -> DataFrame:
    preprocessor = design.preprocessor
    columns = [(None, None), *((name, None) for name in preprocessor.dense_features)]
    for name, size in zip(preprocessor.categories.sizes, preprocessor.block_sizes(0)):
        columns += [(name, code) for code in range(size)]
    steps = local_table(
        design.encoded.sparkSession,
        [
            (step_no, *columns[column], rmse)
            for step_no, (column, rmse) in enumerate(path, 1)
        ],
        "step_no int, name string, code int, train_rmse double",
    )
    categories = preprocessor.categories.vocabulary.fillna(NULL_CATEGORY, ["value"])
    return steps.join(categories, ["name", "code"], "left").selectExpr(
        "step_no", "name AS feature_name", "value AS category", "train_rmse"
    )
