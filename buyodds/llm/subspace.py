"""Top eigenpairs of a covariance matrix via Chebyshev-filtered subspace iteration (Zhou and Saad, 2007).

The solver is matrix-free: it only multiplies the matrix by a narrow block of vectors, at one data pass per product.
Each iteration filters the block with a Chebyshev polynomial that is bounded by [-1, 1] on the unwanted part of the
spectrum and has maximal growth above it. QR then re-orthonormalises the basis, and Rayleigh-Ritz extracts approximate
eigenpairs. Pairs whose residuals have converged are locked and deflated from later iterations.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MatMulFn = Callable[[np.ndarray], np.ndarray]

# Maximum relative amplification between directions in the block before the weaker is lost to rounding error.
_MAX_FILTER_GAIN = 1e9
# Eigenvalues below this fraction of the largest are treated as rounding noise.
_ZERO_TOLERANCE = 1e-20
# End the damped interval within this fraction of the distance to the last requested eigenvalue, even if it is repeated.
_DAMPED_FRACTION = 0.95


@dataclass(frozen=True)
class SolverConfig:
    """Solver settings: ``spare`` is the number of oversampling vectors and ``max_degree`` caps passes per iteration.

    A pair converges when its residual is within ``tolerance`` times the geometric mean of its eigenvalue and the
    largest. The block size doubles if an iteration improves the residual by less than 10x, as happens when the block
    splits an eigenvalue cluster.
    """

    spare: int = 20
    max_degree: int = 10
    tolerance: float = 1e-13
    max_rounds: int = 100
    seed: int = 0


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, unit ``vectors[dimension, pair]``, residual norms, and the data pass count."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    passes: int


def compute_top_eigenpairs(
    matmul: MatMulFn, n_dims: int, n_components: int, config: SolverConfig
) -> Eigenpairs:
    """Compute up to ``n_components`` top eigenpairs of a positive semi-definite matrix, omitting zero eigenvalues.

    Each vector's largest-magnitude entry is positive. Raises ``ArithmeticError`` if not converged in ``max_rounds``.
    """
    rng = np.random.default_rng(config.seed)
    operator = _DeflatedOperator(matmul, np.empty((n_dims, 0)))
    n_components = min(n_components, n_dims)
    values = []
    residuals = []
    block = rng.normal(size=(n_dims, min(n_components + config.spare, n_dims)))
    lower_bound, prev_error, degree = 0.0, math.inf, 0
    for _ in range(config.max_rounds):
        ritz_values, block, products = _rayleigh_ritz(operator, block)
        errors = np.linalg.norm(products - block * ritz_values, axis=0)[
            : n_components - len(values)
        ]
        max_eigenvalue = max([*values, ritz_values[0], 0])
        magnitudes = np.abs(ritz_values[: len(errors)])
        is_zero = np.maximum(magnitudes, errors) <= _ZERO_TOLERANCE * max_eigenvalue
        is_converged = is_zero | (
            errors <= config.tolerance * np.sqrt(max_eigenvalue) * np.sqrt(magnitudes)
        )
        n_converged = int(np.cumprod(is_converged).sum())
        values += np.where(is_zero, 0, magnitudes)[:n_converged].tolist()
        residuals += errors[:n_converged].tolist()
        operator.locked = np.hstack([operator.locked, block[:, :n_converged]])
        if len(values) == n_components:
            return _finalise_eigenpairs(
                np.array(values), operator.locked, np.array(residuals), operator.passes
            )
        ritz_values = ritz_values[n_converged:]
        block = block[:, n_converged:]
        products = operator.deflate(products[:, n_converged:])
        has_stalled = (
            not n_converged
            and degree == config.max_degree
            and errors[0] > prev_error / 10
        )
        prev_error = errors[n_converged]
        min_target_value = ritz_values[n_components - len(values) - 1]
        lower_bound = min(lower_bound, _DAMPED_FRACTION * max(ritz_values[-1], 0))
        upper_bound = min(
            ritz_values[-1],
            lower_bound + _DAMPED_FRACTION * (min_target_value - lower_bound),
        )
        damped_interval = lower_bound, max(
            upper_bound,
            lower_bound + max(ritz_values[0], prev_error) / _MAX_FILTER_GAIN,
        )
        block, degree, lower_bound = _apply_chebyshev_filter(
            operator,
            block,
            products,
            damped_interval,
            ritz_values[0],
            config.max_degree,
        )
        if has_stalled:
            remaining_dims = n_dims - len(values) - block.shape[1]
            block = np.hstack(
                [block, rng.normal(size=(n_dims, min(block.shape[1], remaining_dims)))]
            )
    raise ArithmeticError(
        f"Only {len(values)} of {n_components} components were certified in {config.max_rounds} rounds"
    )


@dataclass
class _DeflatedOperator:
    """The matrix restricted to the orthogonal complement of the ``locked`` eigenvectors."""

    multiply: MatMulFn
    locked: np.ndarray
    passes: int = 0

    def deflate(self, block: np.ndarray) -> np.ndarray:
        return block - self.locked @ (self.locked.T @ block)

    def times(self, block: np.ndarray) -> np.ndarray:
        self.passes += 1
        return self.deflate(self.multiply(self.deflate(block)))


def _rayleigh_ritz(
    operator: _DeflatedOperator, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the descending Ritz values for the block's span, the Ritz vectors, and their matrix-vector products."""
    basis = np.linalg.qr(np.hstack([operator.locked, block])).Q[
        :, operator.locked.shape[1] :
    ]
    products = operator.times(basis)
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _apply_chebyshev_filter(
    operator: _DeflatedOperator,
    block: np.ndarray,
    products: np.ndarray,
    damped_interval: tuple[float, float],
    max_ritz_value: float,
    max_degree: int,
) -> tuple[np.ndarray, int, float]:
    """Apply the three-term recurrence and return the filtered block, degree used, and minimum eigenvalue estimate.

    Embeddings are often nearly isotropic, so starting the damped interval at the minimum eigenvalue instead of zero
    saves most passes. An overestimate is self-correcting, because the directions below it appear in the next iteration.
    """
    centre = (damped_interval[1] + damped_interval[0]) / 2
    radius = (damped_interval[1] - damped_interval[0]) / 2
    growth_rate = math.acosh(max((max_ritz_value - centre) / radius, 1.001))
    degree = max(1, min(max_degree, int(math.log(_MAX_FILTER_GAIN) / growth_rate)))
    history = [(block, products)]
    previous = block
    current = (products - centre * block) / radius
    for _ in range(degree - 1):
        history.append((current, operator.times(current)))
        previous, current = (
            current,
            2 * (history[-1][1] - centre * current) / radius - previous,
        )
    return (
        current,
        degree,
        (
            _estimate_min_eigenvalue(*map(np.hstack, zip(*history, strict=True)))
            if degree > 2
            else 0.0
        ),
    )


def _estimate_min_eigenvalue(vectors: np.ndarray, products: np.ndarray) -> float:
    """Return the smallest Ritz value minus its residual norm, reusing products that were already computed."""
    norms = np.maximum(np.linalg.norm(vectors, axis=0), 1)
    basis, singular_values, rotation = np.linalg.svd(
        vectors / norms, full_matrices=False
    )
    is_significant = singular_values > 1e-8 * singular_values[0]
    basis = basis[:, is_significant]
    basis_products = (
        (products / norms)
        @ rotation[is_significant].T
        / singular_values[is_significant]
    )
    values, rotation = np.linalg.eigh(basis.T @ basis_products)
    return max(
        values[0]
        - np.linalg.norm((basis_products - values[0] * basis) @ rotation[:, 0]),
        0.0,
    )


def _finalise_eigenpairs(
    values: np.ndarray, vectors: np.ndarray, residuals: np.ndarray, passes: int
) -> Eigenpairs:
    order = np.argsort(-values, kind="stable")[: np.count_nonzero(values)]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return Eigenpairs(
        values[order], (vectors * signs)[:, order], residuals[order], passes
    )
