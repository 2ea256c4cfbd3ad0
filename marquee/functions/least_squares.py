"""Non-negative least squares (NNLS) for many rows that share one small Gram matrix.

A row of scores `v` is approximated by `F @ x`, where the other factor matrix `F` is held fixed.
The squared error depends on `F` and `v` only through `gram = F.T @ F` and `target = F.T @ v`, so
the zero entries of a sparse row can be skipped. Rows are solved independently.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = 1e-12

# The active-set method needs a few steps per element. Only cycling from round-off hits this limit.
MAX_STEPS_PER_ELEMENT = 1000

# Entries and rows are processed in batches so temporary arrays do not grow with the task's input.
SLICE_SIZE = 8192


def compute_weighted_sums(
    rows: np.ndarray,
    num_rows: int,
    cols: np.ndarray,
    scores: np.ndarray,
    vectors: np.ndarray,
) -> np.ndarray:
    """Compute the targets: the sparse COO matrix (`rows`, `cols`, `scores`) times `vectors`."""
    dim = vectors.shape[1]
    sums = np.zeros(num_rows * dim)
    for batch in _iter_slices(len(rows)):
        flat_idx = rows[batch, None].astype(np.intp) * dim + np.arange(dim)
        products = (
            vectors.take(cols[batch].astype(np.intp), axis=0) * scores[batch, None]
        )
        np.add.at(sums, flat_idx.ravel(), products.ravel())
    return sums.reshape(num_rows, dim)


def coordinate_descent(
    initial: np.ndarray, targets: np.ndarray, gram: np.ndarray, num_iters: int
) -> np.ndarray:
    """Run `num_iters` passes of non-negative cyclic coordinate descent.

    Uses the update from Cichocki and Phan, "Fast Local Algorithms for Large Scale Nonnegative
    Matrix and Tensor Factorizations" (2009). Coordinates with a zero Gram diagonal are unchanged.
    """
    weights = np.empty(initial.shape)
    for rows in _iter_slices(len(initial)):
        weights[rows] = _coordinate_descent_slice(
            initial[rows], targets[rows], gram, num_iters
        )
    return weights


def _iter_slices(count: int) -> Iterator[slice]:
    return (slice(start, start + SLICE_SIZE) for start in range(0, count, SLICE_SIZE))


def _coordinate_descent_slice(
    initial: np.ndarray, targets: np.ndarray, gram: np.ndarray, num_iters: int
) -> np.ndarray:
    weights = np.array(initial.T, order="C")
    targets = np.ascontiguousarray(targets.T)
    for coord in np.tile(np.flatnonzero(gram.diagonal()), num_iters):
        weights[coord] = 0
        residual = targets[coord] - gram[coord] @ weights
        # Round-off error from cancellation must not reactivate an unused component.
        is_significant = residual > EPSILON * targets[coord]
        weights[coord] = np.where(is_significant, residual / gram[coord, coord], 0)
    return weights.T


def solve_nnls(targets: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Solve NNLS for all rows at once with the Lawson-Hanson active-set method.

    Unlike `coordinate_descent`, it converges in a few steps even for (nearly) collinear components.
    """
    dim = len(gram)
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    gram = gram / np.outer(scale, scale) + np.eye(dim) * EPSILON / 100
    targets = targets / scale
    weights = np.zeros_like(targets)
    at_optimum = np.ones(len(targets), dtype=bool)
    for _ in range(MAX_STEPS_PER_ELEMENT * dim):
        free = weights > 0
        neg_gradient = np.where(free, 0, targets - weights @ gram)
        can_improve = at_optimum & (
            neg_gradient.max(axis=1) > EPSILON * targets.max(axis=1)
        )
        free[can_improve, neg_gradient[can_improve].argmax(axis=1)] = True
        rows = np.flatnonzero(can_improve | ~at_optimum)
        if not len(rows):
            return weights / scale
        weights[rows], at_optimum[rows] = _active_set_step(
            weights[rows], free[rows], targets[rows], gram
        )
    raise ArithmeticError("the least squares of some rows did not converge")


def _active_set_step(
    weights: np.ndarray, free: np.ndarray, targets: np.ndarray, gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Step the free variables towards their unconstrained optimum, stopping if one reaches zero."""
    systems = np.where(free[:, :, None] & free[:, None, :], gram, np.eye(len(gram)))
    optimum = np.linalg.solve(systems, (targets * free)[:, :, None])[:, :, 0]
    infeasible = optimum < 0
    step_limits = np.divide(
        weights, weights - optimum, out=np.ones_like(weights), where=infeasible
    )
    step = step_limits.min(axis=1, keepdims=True)
    updated = np.where(
        infeasible & (step_limits == step), 0, weights + step * (optimum - weights)
    )
    return np.maximum(updated, 0), ~infeasible.any(axis=1)
