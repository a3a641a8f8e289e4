"""Eigenvectors of a symmetric matrix, computed in single precision and refined to double using matrix products.

The correction and the treatment of clusters follow Ogita and Aishima, "Iterative refinement for symmetric eigenvalue
decomposition", parts I (2018) and II (2019).
"""

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Eigenvalues form a cluster unless their gap exceeds this multiple of the initial approximation's error bound.
_SAFETY_FACTOR = 100
# Convergence is quadratic, so three or four steps are usually enough.
_MAX_STEPS = 20


def compute_refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    if not matrix.any():
        return np.zeros(len(matrix)), np.eye(len(matrix))
    vectors = _solve_eigenvectors(matrix / np.abs(matrix).max())
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(matrix))])
    descending_order = np.argsort(-values, kind="stable")
    return values[descending_order], vectors[:, descending_order]


def approximate_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Return the float32 eigenvectors of the matrix rounded to float32, ordered by ascending eigenvalue."""
    return np.linalg.eigh((matrix / np.abs(matrix).max()).astype(np.float32))[1]


def _solve_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Refine the eigenvectors to separate the eigenvalue clusters, then solve each cluster recursively.

    Each cluster is shifted by its mean eigenvalue to enlarge its relative gaps.
    """
    vectors = approximate_eigenvectors(matrix).astype(np.float64)
    clusters = _cluster_eigenvalues(matrix, vectors)
    for _ in range(_MAX_STEPS):
        correction = _compute_correction(matrix, vectors, clusters)
        vectors += vectors @ correction
        if np.abs(correction).max() < _EPSILON ** (2 / 3):
            break
    for members in np.split(
        np.arange(len(matrix)), np.flatnonzero(np.diff(clusters)) + 1
    ):
        if len(members) > 1:
            basis = vectors[:, members]
            image = matrix @ basis
            shifted = basis.T @ (image - np.vdot(basis, image) / len(members) * basis)
            # If only rounding error remains, the eigenvalue is repeated and any basis is valid.
            if np.abs(shifted + shifted.T).max() > _EPSILON:
                vectors[:, members] = basis @ _solve_eigenvectors(
                    (shifted + shifted.T) / 2
                )
    return vectors


def _compute_residuals(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the orthonormality residual, the matrix projected onto the vectors, and the eigenvalue estimates."""
    residual = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    projected = (projected + projected.T) / 2
    return residual, projected, projected.diagonal() / (1 - residual.diagonal())


def _cluster_eigenvalues(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Assign ascending cluster IDs, grouping adjacent vectors whose eigenvalue gap is too small to divide by."""
    residual, projected, values = _compute_residuals(matrix, vectors)
    error_bound = 2 * (
        np.linalg.norm(projected - np.diag(values), 2)
        + np.abs(values).max() * np.linalg.norm(residual, 2)
    )
    return np.r_[
        0,
        np.cumsum(
            np.diff(values)
            > _SAFETY_FACTOR * max(error_bound, _EPSILON * np.abs(values).max())
        ),
    ]


def _compute_correction(
    matrix: np.ndarray, vectors: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    """Return the first-order correction in the vectors' own basis. Within a cluster it only restores orthogonality."""
    residual, projected, values = _compute_residuals(matrix, vectors)
    is_cross_cluster = clusters != clusters[:, None]
    return np.divide(
        projected + residual * values,
        values - values[:, None],
        out=residual / 2,
        where=is_cross_cluster,
    )
