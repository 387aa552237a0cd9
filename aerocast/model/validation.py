"""Cross-validation of linear models from one triangular factor per fold.

The R factor of a fold's rows ``[1, terms, y]`` holds all that a linear fit or its error depends on. Stacked factors of
two folds give the fit, the third fold's gives that fit's error there. So one pass over the rows serves every fold and every
penalty; what is left is small linear algebra, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Solver = Callable[[np.ndarray], tuple[float, np.ndarray]]


def rmse(factor: np.ndarray, intercept: float, slopes: np.ndarray) -> float:
    """The error of a linear forecast over the rows that ``factor`` stands for."""
    left = factor @ np.concatenate([[-intercept], -slopes, [1.0]])
    return float(np.linalg.norm(left) / abs(factor[0, 0]))


def training_factors(folds: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Per fold, the factor of all rows outside it."""
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")
    return {k: np.linalg.qr(np.vstack([r for other, r in folds.items() if other != k]), mode="r") for k in folds}


def mean_rmse(folds: dict[int, np.ndarray], training: dict[int, np.ndarray], solve: Solver) -> float:
    """The mean, over the folds, of the error on the fold of the model that ``solve`` fits to the others."""
    return float(np.mean([rmse(folds[k], *solve(training[k])) for k in folds]))


def penalized(r: np.ndarray, reg_param: float, l1_share: float, steps: int = 3000, tolerance: float = 1e-7) -> tuple[float, np.ndarray]:
    """The elastic-net fit (intercept, slopes) to the rows behind the factor ``r`` of ``[1, terms, y]``.

    Terms count in units of their standard deviation, and the squared part of the penalty is divided by the label's, which
    is the scale of ``pyspark.ml.regression.LinearRegression``. Without an absolute part the solution is direct;
    otherwise accelerated gradient steps approach it until none of them moves a slope by ``tolerance``.
    """
    n = r[0, 0] ** 2
    centred = r[1:, 1:] / np.sqrt(n)
    spread = np.linalg.norm(centred, axis=0)
    # A constant term differs from its mean by rounding only.
    scale = np.where(spread > 1e-12 * np.abs(r[0, 1:]) / np.sqrt(n), spread, np.inf)
    x, y = centred[:, :-1] / scale[:-1], centred[:, -1]
    if np.isinf(scale[-1]):
        slopes = np.zeros(x.shape[1])
    else:
        gram, moment = x.T @ x, x.T @ y
        gram[np.diag_indices_from(gram)] += reg_param * (1 - l1_share) / scale[-1]
        slopes = _shrunk(gram, moment, reg_param * l1_share, steps, tolerance) if l1_share else np.linalg.solve(gram, moment)
    slopes = slopes / scale[:-1]
    return float((r[0, -1] - r[0, 1:-1] @ slopes) / r[0, 0]), slopes


def _shrunk(gram: np.ndarray, moment: np.ndarray, bar: float, steps: int, tolerance: float) -> np.ndarray:
    """The b that minimizes b'Gb / 2 - m'b + bar * sum |b|."""
    step = 1 / np.linalg.eigvalsh(gram)[-1]
    b = ahead = np.zeros(len(moment))
    pace = 1.0
    for _ in range(steps):
        moved = ahead - step * (gram @ ahead - moment)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * bar, 0)
        if (ahead - new) @ (new - b) > 0:  # the momentum points uphill
            pace = 1.0
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - b)
        change, b, pace = np.abs(new - b).max(), new, faster
        if change < tolerance:
            break
    return b
