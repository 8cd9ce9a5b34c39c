"""Linear predictors on MLlib: least squares, ridge, lasso, elastic net, Huber and generalized linear models.

Training rows need a unique ``sample_id``. A solver that does not converge raises ``ConvergenceError``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.columns import ALL_FEATURES, LABEL, Roles
from holdshort.models.design import (
    ROWS_PER_TASK,
    TOLERANCE,
    ConvergenceError,
    DesignMatrix,
    fit_least_squares,
    linear_predictor,
    regress,
    stack_block_diagonal,
    unstack_weights,
    materialize_feature_vectors,
)
from holdshort.models.encoding import Preprocessor
from holdshort.models.fits import LabelStats, fit_id, lookup_by_fit
from holdshort.models.robust import LEAST_SCALE, Setting, huber_weights
from holdshort.operators.dedup import union_all
from holdshort.operators.lookups import local_table
from holdshort.session import run_concurrently

MAX_REWEIGHTINGS = 100
# MLlib only accepts Huber thresholds above 1.
MIN_EPSILON = 1.001

# The Huber solver initialises the weights and scale to 1, and converges best with labels rescaled to this mean.
_UNITS_PER_MEAN = 32
_ANCHOR_EPSILON = 1.35
_ANCHOR_WEIGHT = 10.0


class Learner(Protocol):
    """An estimator that minimises an objective over a design matrix."""

    def fit(self, design: DesignMatrix) -> dict[int, np.ndarray]:
        """Return the weights for each fit, intercept first."""


@dataclass(frozen=True)
class Ridge:
    """Ridge regression: squared error plus ``alpha`` times the squared weights. ``Ridge(0)`` is least squares."""

    alpha: float = 1.0

    def fit(self, design: DesignMatrix) -> dict[int, np.ndarray]:
        # Only the penalty determines collinear weights, which barely affect the objective but matter on unseen rows.
        return fit_least_squares(
            design, self.alpha, tolerance=TOLERANCE / 100 if self.alpha else TOLERANCE
        )


@dataclass(frozen=True)
class ElasticNet:
    """Elastic net regression, equivalent to the lasso when ``l1_ratio`` is 1.

    Minimises half the mean squared error plus ``alpha * (l1_ratio * |w| + (1 - l1_ratio) * w^2 / 2)``.
    """

    alpha: float = 1.0
    l1_ratio: float = 0.5

    def fit(self, design: DesignMatrix) -> dict[int, np.ndarray]:
        l1_penalty = self.alpha * self.l1_ratio
        return fit_least_squares(
            design, self.alpha - l1_penalty, l1_penalty, averaged=True
        )


@dataclass(frozen=True)
class Tweedie:
    """Tweedie GLM that minimises half the mean deviance plus ``alpha * w^2 / 2``.

    Power 0 is the normal distribution; powers from 1 (Poisson) to 2 (gamma) use a log link. MLlib's GLM is limited to
    4,096 features, so log-link models use iteratively reweighted least squares (IRLS) until the root mean square
    change in the log predictions is below ``tolerance``.
    """

    power: float
    alpha: float = 1.0
    tolerance: float = 1e-3

    def fit(self, design: DesignMatrix) -> dict[int, np.ndarray]:
        if self.power == 0 or not design.training:
            return fit_least_squares(design, self.alpha, averaged=True)
        if not design.encoded.filter(F.col(LABEL) <= 0).isEmpty():
            raise ValueError("a log link needs positive labels")

        predictor = lookup_by_fit(
            {fit: math.log(stats.mean) for fit, stats in design.training.items()},
            "double",
            "fit",
        )
        for _ in range(MAX_REWEIGHTINGS):
            mean = F.exp(predictor)
            target = predictor + F.col(LABEL) / mean - 1
            weight = mean ** (2 - self.power)
            weights = fit_least_squares(
                design, self.alpha, target=target, weight=weight, averaged=True
            )
            previous = predictor
            predictor = linear_predictor(weights, "fit")
            squared_deltas = (
                design.encoded.groupBy("fit")
                .agg(F.avg((predictor - previous) ** 2))
                .collect()
            )
            if all(
                squared_delta < self.tolerance**2 for _, squared_delta in squared_deltas
            ):
                return weights
        raise ConvergenceError(
            f"the reweighting did not converge in {MAX_REWEIGHTINGS} steps"
        )


@dataclass(frozen=True)
class Huber:
    """Huber regression with an L2 penalty of ``alpha`` times the squared weights.

    The loss is quadratic for residuals up to ``epsilon`` times the scale and linear beyond that. The scale is
    estimated jointly with the weights (Owen, "A robust hybrid of lasso and ridge regression", 2007).
    Each fit has its own scale, so fits run concurrently rather than stacked. The solver stops once twenty
    iterations improve the loss by less than ``tolerance`` times its initial value.
    """

    alpha: float = 0.0001
    epsilon: float = 1.35
    tolerance: float = 1e-4

    def fit(self, design: DesignMatrix) -> dict[int, np.ndarray]:
        return _fit_hubers(design, [self])[0]


def _fit_hubers(
    design: DesignMatrix, learners: Sequence[Huber]
) -> list[dict[int, np.ndarray]]:
    """Return each learner's weights per fit. Fits that span multiple tasks share their passes over the data."""
    means = {fit: stats.mean for fit, stats in design.training.items()}
    label_scale = max(map(abs, means.values()), default=0) / _UNITS_PER_MEAN or 1.0
    target = (F.col(LABEL) - lookup_by_fit(means, "double", "fit")) / label_scale
    rows = design.vectors.withColumns({"target": target, "weight": F.lit(1.0)})
    settings = [
        Setting(h.alpha * label_scale, max(h.epsilon, MIN_EPSILON), h.tolerance)
        for h in learners
    ]
    small_fits = {
        fit: stats.rows
        for fit, stats in design.training.items()
        if stats.rows <= ROWS_PER_TASK
    }
    large_fits = {
        fit: stats.rows
        for fit, stats in design.training.items()
        if fit not in small_fits
    }

    def unscale_weights(fit: int, weights: np.ndarray) -> np.ndarray:
        centred = _centre_category_weights(
            weights, design.preprocessor.block_sizes(fit)
        )
        return np.append(
            label_scale * centred[0] + means[fit], label_scale * centred[1:]
        )

    widths = {fit: design.preprocessor.width(fit) for fit in large_fits}
    n_dense = len(design.preprocessor.dense_features)
    large_rows = rows.filter(F.col("fit").isin(list(large_fits)))
    jobs = [
        partial(
            huber_weights,
            large_rows,
            sum(large_fits.values()),
            widths,
            n_dense,
            settings,
        ),
        *(
            partial(_fit_small_hubers, rows, small_fits, *setting)
            for setting in settings
        ),
    ]
    large_weights, *small_weights = run_concurrently(rows.sparkSession, jobs)
    return [
        {fit: unscale_weights(fit, (a | b)[fit]) for fit in means}
        for a, b in zip(large_weights, small_weights)
    ]


def _fit_small_hubers(
    rows: DataFrame,
    n_rows: Mapping[int, int],
    alpha: float,
    epsilon: float,
    tolerance: float,
) -> dict[int, np.ndarray]:
    """Solve the fits in ``n_rows`` with MLlib, whose passes are cheaper when a fit needs only one task."""

    def fit_one(fit: int) -> LinearRegressionModel:
        params = {"loss": "huber", "epsilon": epsilon, "regParam": alpha / n_rows[fit]}
        return regress(rows.filter(F.col("fit") == fit), tolerance, **params)

    models = dict(
        zip(
            n_rows,
            run_concurrently(
                rows.sparkSession, [partial(fit_one, fit) for fit in n_rows]
            ),
        )
    )
    weights = {
        fit: np.append(model.intercept, model.coefficients.toArray())
        for fit, model in models.items()
    }
    if stalled_weights := {
        fit: weights[fit] for fit, model in models.items() if model.scale < LEAST_SCALE
    }:
        stalled_rows = rows.filter(F.col("fit").isin(list(stalled_weights)))
        weights |= _fit_least_absolute_deviations(
            stalled_rows, alpha / epsilon, stalled_weights, tolerance / 100
        )
    return weights


def _centre_category_weights(
    weights: np.ndarray, block_sizes: Sequence[int]
) -> np.ndarray:
    """Move each categorical feature's mean weight into the intercept, as the penalty does at the optimum.

    This leaves training predictions unchanged, so the solver stops well before reaching it. It does affect
    predictions for unseen categories.
    """
    centred = weights.copy()
    offset = len(weights) - sum(block_sizes)
    for size in filter(None, block_sizes):
        block_mean = centred[offset : offset + size].mean()
        centred[offset : offset + size] -= block_mean
        centred[0] += block_mean
        offset += size
    return centred


def _fit_least_absolute_deviations(
    rows: DataFrame,
    alpha: float,
    stalled_weights: Mapping[int, np.ndarray],
    tolerance: float,
) -> dict[int, np.ndarray]:
    """Minimise twice the absolute error plus ``alpha * w^2`` for each fit, which is the Huber loss at scale zero.

    With few rows per column the scale collapses to zero, and the solver may stall about 1% short of the optimum.
    To keep the loss smooth, this refit fixes the scale with a heavily weighted anchor row that has no features and
    therefore a constant residual. All fits share that scale, so they can be stacked. Returns the better of the
    refitted weights and ``stalled_weights`` for each fit.
    """
    sizes = {fit: len(weights) for fit, weights in stalled_weights.items()}
    n_rows = rows.count()
    anchor = local_table(
        rows.sparkSession,
        [([], [], LEAST_SCALE, _ANCHOR_WEIGHT * n_rows)],
        "indices array<int>, values array<double>, target double, weight double",
    )
    penalty = alpha * _ANCHOR_EPSILON / (1 + _ANCHOR_WEIGHT) / n_rows
    params = {
        "loss": "huber",
        "fitIntercept": False,
        "epsilon": _ANCHOR_EPSILON,
        "regParam": penalty,
    }
    augmented = materialize_feature_vectors(
        union_all(stack_block_diagonal(rows, sizes), anchor),
        {0: n_rows},
        {0: sum(sizes.values())},
    )
    refit_weights = unstack_weights(regress(augmented, tolerance, **params), sizes)

    def compute_objectives(weights: Mapping[int, np.ndarray]) -> dict[int, float]:
        errors = (
            rows.groupBy("fit")
            .agg(F.sum(F.abs(F.col("target") - linear_predictor(weights, "fit"))))
            .collect()
        )
        return {
            fit: 2 * error + alpha * (weights[fit][1:] ** 2).sum()
            for fit, error in errors
        }

    before = compute_objectives(stalled_weights)
    after = compute_objectives(refit_weights)
    return {
        fit: refit_weights[fit] if after[fit] < before[fit] else stalled_weights[fit]
        for fit in stalled_weights
    }


# Hyperparameters of the production model.
TUNED_HUBER = Huber(alpha=0.4, epsilon=1.0)


@dataclass(frozen=True)
class LinearModels:
    """Weights per model name and fit, intercept first. Models in ``log_link`` exponentiate the linear predictor."""

    preprocessor: Preprocessor
    by: str | None
    training: Mapping[int, LabelStats]
    weights: Mapping[str, Mapping[int, np.ndarray]]
    log_link: Sequence[str] = ()

    @classmethod
    def on(
        cls,
        design: DesignMatrix,
        weights: Mapping[str, Mapping[int, np.ndarray]],
        log_link=(),
    ) -> LinearModels:
        return cls(design.preprocessor, design.by, design.training, weights, log_link)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return a prediction per input row and ``model_name``, without features. ``rows`` may already be encoded."""
        scored = self.predict_columns(rows)
        return scored.unpivot(
            scored.columns[: -len(self.weights)], None, "model_name", "prediction"
        )

    def predict_columns(self, rows: DataFrame) -> DataFrame:
        """Like ``predict``, but with one column per model. Rows whose fit had no training data are dropped."""
        encoded = rows if "indices" in rows.columns else self.preprocessor.encode(rows)
        predictors = {
            name: linear_predictor(weights, self.by)
            for name, weights in self.weights.items()
        }
        predictions = {
            name: F.exp(value) if name in self.log_link else value
            for name, value in predictors.items()
        }
        scorable = encoded.filter(fit_id(self.by).isin(list(self.training)))
        return scorable.withColumns(predictions).drop("indices", "values")


def fit_linear_models(
    train: DataFrame,
    learners: Mapping[str, Learner],
    roles: Roles = ALL_FEATURES,
    by: str | None = None,
) -> LinearModels:
    """Encode ``train`` and train every learner for every fit."""
    return fit_learners(DesignMatrix.learn(train, roles, by), learners)


def fit_learners(design: DesignMatrix, learners: Mapping[str, Learner]) -> LinearModels:
    """Fit the learners concurrently on an already encoded design matrix."""
    hubers = {
        name: learner
        for name, learner in learners.items()
        if isinstance(learner, Huber)
    }
    other_jobs = {
        name: partial(learner.fit, design)
        for name, learner in learners.items()
        if name not in hubers
    }
    jobs = [partial(_fit_hubers, design, list(hubers.values())), *other_jobs.values()]
    huber_results, *other_results = run_concurrently(design.encoded.sparkSession, jobs)
    fitted = dict(
        zip([*hubers, *other_jobs], [*huber_results, *other_results], strict=True)
    )
    log_link = [
        name
        for name, learner in learners.items()
        if isinstance(learner, Tweedie) and learner.power > 0
    ]
    return LinearModels.on(design, {name: fitted[name] for name in learners}, log_link)
