"""Huber regression, which is robust to spurious returns from splits and undetected spikes."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from barlab.models.algebra import compute_means_and_norms, orthonormal_basis
from barlab.models.factors import factorize, aggregate_batches
from barlab.models.linear import LinearModel

# The loss is quadratic for residuals up to this magnitude and linear beyond it.
HUBER_THRESHOLD = 0.02
# Multipliers for the outliers' reweighted Hessian, one per candidate step. 1 gives an iteratively
# reweighted least squares step (slow, but guaranteed to descend); near 0 gives a Newton step.
DAMPING_FACTORS = (1.0, 0.3, 0.1, 0.02, 3e-3, 1e-4)
MAX_PASSES = 200


def fit_huber(
    df: DataFrame,
    regressors: Sequence[str],
    target: str,
    threshold: float = HUBER_THRESHOLD,
    tolerance: float = 1e-7,
) -> LinearModel:
    """Minimize the total Huber loss until the estimated relative improvement is within ``tolerance``.

    Each pass over the data evaluates several candidate steps and keeps the best, so the fit usually
    converges in a few passes. ``df`` should be checkpointed or cached.
    """
    columns = [*regressors, target]
    factor = factorize(df, columns)
    if not factor.n_rows:
        return LinearModel()

    # Optimize over centred, orthogonal regressors to keep the linear systems well conditioned.
    means, norms = compute_means_and_norms(factor.triangle)
    basis = orthonormal_basis(factor.over(regressors)) * factor.n_rows**0.5
    centred = factor.triangle[1:, 1:]
    ols_params = np.r_[
        means[-1], (centred[:, :-1] @ basis).T @ centred[:, -1] / factor.n_rows
    ]
    loss_floor = 1e-20 * (norms[-1] ** 2 + factor.n_rows * means[-1] ** 2)

    candidates = [ols_params]
    for _ in range(MAX_PASSES):
        evaluations = _evaluate_huber_loss(
            df, columns, means[:-1], basis, candidates, threshold
        )
        best_index = min(
            range(len(candidates)), key=lambda index: evaluations[index][0]
        )
        loss, neg_grad, inlier_hess, outlier_hess = evaluations[best_index]
        params = candidates[best_index]
        steps = [
            np.linalg.solve(inlier_hess + damping * outlier_hess, neg_grad)
            for damping in DAMPING_FACTORS
        ]
        if neg_grad @ steps[-1] / 2 <= tolerance * loss or loss <= loss_floor:
            weights = basis @ params[1:]
            intercept = float(params[0] - means[:-1] @ weights)
            return LinearModel(
                factor.n_rows, intercept, dict(zip(regressors, weights.tolist()))
            )
        candidates = [params + step for step in steps]
    raise RuntimeError(f"The Huber fit did not converge in {MAX_PASSES} passes")


def _evaluate_huber_loss(
    df: DataFrame,
    columns: Sequence[str],
    means: np.ndarray,
    basis: np.ndarray,
    candidates: Sequence[np.ndarray],
    threshold: float,
) -> list[tuple]:
    """Return (loss, negative gradient, inlier Hessian, reweighted outlier Hessian) per candidate."""

    def evaluate_batch(batch: np.ndarray) -> list[tuple]:
        design = np.column_stack([np.ones(len(batch)), (batch[:, :-1] - means) @ basis])
        evaluations = []
        for params in candidates:
            residuals = batch[:, -1] - design @ params
            clipped = np.clip(residuals, -threshold, threshold)
            is_outlier = clipped != residuals
            inliers = design[~is_outlier]
            outliers = design[is_outlier]
            weighted_outliers = outliers.T * (
                clipped[is_outlier] / residuals[is_outlier]
            )
            loss = clipped @ (residuals - clipped / 2)
            evaluations.append(
                (
                    loss,
                    clipped @ design,
                    inliers.T @ inliers,
                    weighted_outliers @ outliers,
                )
            )
        return evaluations

    def merge_evaluations(left: list[tuple], right: list[tuple]) -> list[tuple]:
        return [tuple(map(np.add, a, b)) for a, b in zip(left, right)]

    return aggregate_batches(df, columns, evaluate_batch, merge_evaluations)[0]
