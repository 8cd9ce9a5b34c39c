"""Single-machine reference implementations of feature encoding and linear objectives, to validate the distributed models."""

import numpy as np
import pandas as pd

from holdshort.columns import Roles


def encode(df: pd.DataFrame, train_mask: pd.Series, roles: Roles) -> pd.DataFrame:
    """Build the design matrix for ``df``, fitted on the rows in ``train_mask``. Columns are (feature, category)."""
    columns = {("intercept", ""): np.ones(len(df))}
    for name, n_quantiles in roles.circular.items():
        levels = np.linspace(0, 1, min(n_quantiles, train_mask.sum()))
        knots, x = np.quantile(df[name][train_mask], levels), df[name]
        midrank = (
            np.interp(x, knots, levels) - np.interp(-x, -knots[::-1], -levels[::-1])
        ) / 2
        columns[name, ""] = np.where(
            x <= knots[0], 0, np.where(x >= knots[-1], 1, midrank)
        )
    for name in roles.numeric:
        x = df[name].fillna(df[name][train_mask].median())
        columns[name, ""] = (x - x[train_mask].mean()) / (
            x[train_mask].std(ddof=0) or 1
        )
    for name in roles.categorical:
        x = df[name].map(
            lambda v: (
                "(null)" if pd.isna(v) else v if isinstance(v, str) else str(int(v))
            )
        )
        columns |= {
            (name, category): x == category for category in x[train_mask].unique()
        }
    return pd.DataFrame(columns, df.index).astype(float)


def penalty_mask(n_columns: int) -> np.ndarray:
    return (np.arange(n_columns) > 0).astype(float)


def ridge(
    x: np.ndarray, y: np.ndarray, alpha: float, sample_weight: np.ndarray | float = 1.0
) -> np.ndarray:
    return np.linalg.solve(
        (x.T * sample_weight) @ x + np.diag(alpha * penalty_mask(x.shape[1])),
        (x.T * sample_weight) @ y,
    )


def elastic_net(x: np.ndarray, y: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Fit an elastic net by coordinate descent on centred columns."""
    centred = x[:, 1:] - x[:, 1:].mean(axis=0)
    gram = centred.T @ centred / len(y)
    neg_gradient = centred.T @ y / len(y)
    w = np.zeros(centred.shape[1])
    max_step = np.inf
    while max_step > 1e-4:
        max_step = 0
        for j in np.flatnonzero((w != 0) | (np.abs(neg_gradient) > l1)):
            rho = neg_gradient[j] + gram[j, j] * w[j]
            step = np.sign(rho) * max(abs(rho) - l1, 0) / (gram[j, j] + l2) - w[j]
            w[j], neg_gradient, max_step = (
                w[j] + step,
                neg_gradient - step * gram[j],
                max(max_step, abs(step)),
            )
    return np.r_[y.mean() - x[:, 1:].mean(axis=0) @ w, w]


def log_link(x: np.ndarray, y: np.ndarray, power: int) -> np.ndarray:
    """Fit a Poisson (power 1) or gamma (power 2) GLM with a unit L2 penalty by Newton's method with the exact Hessian."""
    w = np.r_[np.log(y.mean()), np.zeros(x.shape[1] - 1)]
    penalty = penalty_mask(x.shape[1])
    for _ in range(12):
        mean = np.exp(x @ w)
        gradient, curvature = (
            (mean - y, mean) if power == 1 else (1 - y / mean, y / mean)
        )
        w = w - np.linalg.solve(
            (x.T * curvature) @ x / len(y) + np.diag(penalty),
            x.T @ gradient / len(y) + penalty * w,
        )
    return w


def huber_objective(
    x: np.ndarray, y: np.ndarray, w: np.ndarray, alpha: float, epsilon: float
) -> tuple[float, float]:
    """Grid-search the scale for weights ``w`` and return the minimum Huber objective and its scale."""
    scales = np.geomspace(1e-4, 1e3, 500)[:, None]
    abs_residuals = np.abs(y - x @ w)
    losses = (
        scales
        + np.where(
            abs_residuals < epsilon * scales,
            abs_residuals**2 / scales,
            2 * epsilon * abs_residuals - epsilon**2 * scales,
        )
    ).sum(axis=1)
    return losses.min() + alpha * (w[1:] ** 2).sum(), scales[losses.argmin(), 0]


def huber(x: np.ndarray, y: np.ndarray, alpha: float, epsilon: float) -> np.ndarray:
    """Fit a Huber model by iteratively reweighted ridge regression, gradually decreasing the scale."""
    w, scale = ridge(x, y, 1.0), y.std()
    for _ in range(150):
        w = ridge(x, y, alpha, 1 / np.maximum(scale, np.abs(y - x @ w) / epsilon))
        _, best_scale = huber_objective(x, y, w, alpha, epsilon)
        scale = max(best_scale, 0.9 * scale)
    return w


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))
