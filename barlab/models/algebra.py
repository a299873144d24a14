"""The small pieces of linear algebra that run inside tasks.

The *triangle* of some columns is the R of the QR factorization of a column of ones followed by
them. It has one row per column, yet all the sums of products of the rows that it stands for. Its
first row gives the means, and the others stand for the centred columns.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# A column that varies less than this, in absolute terms or relative to its mean, is a constant.
NOISE_TOLERANCE = 1e-12
# A combination of standardized columns that is this much smaller than the largest is a dependency.
RANK_TOLERANCE = 1e-10


def as_matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    """Arrays of ``width`` doubles as the rows of a matrix, with NaN for null."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def compute_r_factor(matrix: np.ndarray) -> np.ndarray:
    """The triangle of the columns of ``matrix``."""
    return np.linalg.qr(np.column_stack([np.ones(len(matrix)), matrix]), mode="r")


def merge_r_factors(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The triangle of the rows behind two triangles together."""
    return np.linalg.qr(np.vstack([first, second]), mode="r")


def compute_means_and_norms(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each column's mean, and the length of the centred column: 0 for a constant."""
    means = triangle[0, 1:] / triangle[0, 0]
    lengths = np.linalg.norm(triangle[1:, 1:], axis=0)
    noise = NOISE_TOLERANCE * abs(triangle[0, 0]) * np.maximum(np.abs(means), 1.0)
    return means, np.where(lengths > noise, lengths, 0.0)


def orthonormal_basis(triangle: np.ndarray) -> np.ndarray:
    """Weights that combine the centred columns into orthonormal ones spanning the same space."""
    _, lengths = compute_means_and_norms(triangle)
    if not lengths.any():
        return np.zeros((len(lengths), 0))
    scales = np.divide(1.0, lengths, out=np.zeros_like(lengths), where=lengths > 0)
    _, sizes, directions = np.linalg.svd(triangle[1:, 1:] * scales, full_matrices=False)
    independent = sizes > RANK_TOLERANCE * sizes[0]
    return scales[:, None] * directions[independent].T / sizes[independent]


def least_squares(triangle: np.ndarray) -> tuple[float, np.ndarray]:
    """The intercept and weights that best fit the last column by the others.

    Among equally good fits, it is the one with the smallest standardized weights.
    """
    if not np.isfinite(triangle).all():
        raise ValueError("Cannot fit rows with missing or infinite values")
    means, _ = compute_means_and_norms(triangle)
    basis = orthonormal_basis(triangle[:, :-1])
    design = triangle[1:, 1:-1]
    target = triangle[1:, -1]
    weights = basis @ np.linalg.lstsq(design @ basis, target, rcond=None)[0]
    return float(means[-1] - means[:-1] @ weights), weights


def root_mean_square_error(
    triangle: np.ndarray, intercept: float, weights: np.ndarray
) -> float:
    """The error of a fit of the last column, over the rows behind ``triangle``."""
    residuals = triangle @ np.concatenate([[-intercept], -weights, [1.0]])
    return float(np.linalg.norm(residuals) / abs(triangle[0, 0]))


# Tasks receive these functions as code, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
