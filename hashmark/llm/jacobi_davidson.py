"""Matrix-free solver for the largest eigenpairs of a symmetric positive semidefinite matrix.

Implements block Jacobi-Davidson (Sleijpen and van der Vorst, 1996). A matrix product costs one pass over the data
regardless of the number of vectors, so a block's correction equations are solved together, one pass per MINRES step.
Only a few dozen vectors are held in memory; the matrix is never materialized.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Extra block vectors that prevent slow convergence when an eigenvalue lies just below the requested ones.
GUARD_VECTORS = 4
BLOCKS_BEFORE_RESTART = 4
MINRES_STEPS = 4
MAX_SWEEPS = 1000
EPSILON = float(np.finfo(float).eps)

LinearOperator = Callable[[np.ndarray], np.ndarray]


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, with the corresponding unit eigenvectors as columns."""

    values: np.ndarray
    vectors: np.ndarray


def leading_eigenpairs(
    matmat: LinearOperator, dimension: int, n_eigenpairs: int
) -> Eigenpairs:
    """Compute up to ``n_eigenpairs`` leading eigenpairs, to machine precision relative to the largest eigenvalue.

    ``matmat`` multiplies the matrix by a block of column vectors. For reproducibility, the initial block is seeded
    and each eigenvector's largest entry is made positive. Repeated eigenvalues get an arbitrary orthonormal basis
    of their eigenspace.
    """
    n_eigenpairs = min(n_eigenpairs, dimension)
    block_size = n_eigenpairs + GUARD_VECTORS
    tolerance = 16 * EPSILON * np.sqrt(dimension)
    locked_values = np.zeros(0)
    locked = np.zeros((dimension, 0))
    basis = products = locked
    new_vectors = np.random.default_rng(0).standard_normal((dimension, block_size))
    for _ in range(MAX_SWEEPS):
        new_vectors = _orthonormalize(new_vectors, np.hstack([locked, basis]))
        if new_vectors.size:
            basis = np.hstack([basis, new_vectors])
            products = np.hstack([products, matmat(new_vectors)])
        values, basis, products = _rayleigh_ritz(basis, products)
        residuals = _project_out(products - basis * values, locked)
        residual_norms = np.linalg.norm(residuals, axis=0)

        # Lock eigenpairs in descending order, so an interior one that converges early cannot mask a larger one.
        is_converged = residual_norms <= tolerance * np.append(
            locked_values, values
        ).max(initial=0)
        n_conv = int(np.cumprod(is_converged).sum())
        locked_values = np.append(locked_values, values[:n_conv])
        locked = np.hstack([locked, basis[:, :n_conv]])
        if len(locked_values) >= n_eigenpairs:
            return _canonicalize_eigenpairs(locked_values, locked, n_eigenpairs)

        active = slice(n_conv, n_conv + block_size)
        retained = slice(n_conv, n_conv + BLOCKS_BEFORE_RESTART * block_size)
        # An eigenvalue lies within the residual norm of its Ritz value. Shifting to the upper bound biases early
        # iterations towards larger eigenvalues.
        shifts = (values + residual_norms)[active]
        deflation_basis = np.hstack([locked, basis[:, active]])
        new_vectors = _solve_correction_equation(
            matmat, deflation_basis, shifts, residuals[:, active]
        )
        basis = basis[:, retained]
        products = products[:, retained]
    raise ArithmeticError(f"The eigenvectors did not converge in {MAX_SWEEPS} sweeps")


def minres(matmat: LinearOperator, rhs: np.ndarray, n_steps: int) -> np.ndarray:
    """For each column, minimize the residual ``matmat(x) - rhs`` over a Krylov subspace of ``n_steps`` vectors.

    ``matmat`` must be symmetric for each column, but may be indefinite.
    """
    signed_residual = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, signed_residual)
    beta = 0.0
    solution = lanczos_prev = direction = direction_prev = np.zeros_like(rhs)
    cos, cos_prev, sin, sin_prev = 1.0, 1.0, 0.0, 0.0
    for _ in range(n_steps):
        product = matmat(lanczos) - beta * lanczos_prev
        alpha = (product * lanczos).sum(axis=0)
        product -= alpha * lanczos
        beta_next = np.linalg.norm(product, axis=0)

        # Apply the previous two Givens rotations to the new column of the tridiagonal matrix.
        diagonal = cos * alpha - cos_prev * sin * beta
        superdiag = sin * alpha + cos_prev * cos * beta
        second_superdiag = sin_prev * beta
        pivot = np.hypot(diagonal, beta_next)
        cos_prev = cos
        sin_prev = sin
        cos = _safe_divide(diagonal, pivot)
        sin = _safe_divide(beta_next, pivot)

        direction_next = _safe_divide(
            lanczos - superdiag * direction - second_superdiag * direction_prev, pivot
        )
        direction_prev = direction
        direction = direction_next
        solution = solution + cos * signed_residual * direction
        signed_residual = -sin * signed_residual
        lanczos_prev = lanczos
        lanczos = _safe_divide(product, beta_next)
        beta = beta_next
    return solution


def _solve_correction_equation(
    matmat: LinearOperator, basis: np.ndarray, shifts: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -residual``, where ``P`` projects out ``basis``."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        projected = _project_out(vectors, basis)
        return _project_out(matmat(projected) - projected * shifts, basis)

    return minres(
        apply_projected_operator, -_project_out(residuals, basis), MINRES_STEPS
    )


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, the Ritz vectors, and their matrix-vector products."""
    projected_matrix = basis.T @ products
    values, rotation = np.linalg.eigh((projected_matrix + projected_matrix.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _orthonormalize(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``vectors`` against ``basis`` with two-pass Gram-Schmidt, dropping linearly dependent ones."""
    extended_basis = basis
    for vector in vectors.T:
        first_pass = _project_out(vector, extended_basis)
        second_pass = _project_out(
            _safe_divide(first_pass, np.linalg.norm(first_pass)), extended_basis
        )
        # A large drop in norm on the second pass means the first pass left only rounding error.
        if (norm := np.linalg.norm(second_pass)) > 0.5:
            extended_basis = np.column_stack([extended_basis, second_pass / norm])
    return extended_basis[:, basis.shape[1] :]


def _canonicalize_eigenpairs(
    values: np.ndarray, vectors: np.ndarray, n_eigenpairs: int
) -> Eigenpairs:
    order = np.argsort(-values, kind="stable")[:n_eigenpairs]
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in vectors.T[order]]
    return Eigenpairs(values[order], vectors[:, order] * signs)


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive (the recurrence has terminated)."""
    return numerator / np.where(denominator > 0, denominator, np.inf)
