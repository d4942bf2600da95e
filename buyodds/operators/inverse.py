"""Compute the diagonal of the inverse of a large correlation matrix without materialising the inverse.

With the Cholesky factorisation ``R = U'U``, block elimination of ``[R | I]`` gives ``[U | inverse(U')]``, and the
diagonal is the column-wise sum of squares of the right half. Each row of tiles is added to those sums and freed as soon
as it is eliminated. This needs half the memory of the matrix, whereas eigendecomposition needs several times as much.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np

_RIDGE_FACTORS = (1, 30, 1000, 30_000)


def compute_inverse_diagonal(
    correlation: np.ndarray, indices: Sequence[int], tile_size: int
) -> np.ndarray:
    """Return the diagonal of the inverse of the submatrix at ``indices``.

    Linearly dependent features get very large values. A ridge term on the order of the rounding error keeps the pivots
    positive, and is increased if the factorisation fails.
    """
    blocks = [
        indices[start : start + tile_size]
        for start in range(0, len(indices), tile_size)
    ]
    rounding_error = 4 * np.finfo(float).eps * math.sqrt(len(indices))
    for factor in _RIDGE_FACTORS:
        try:
            return _run_block_elimination(correlation, blocks, factor * rounding_error)
        except np.linalg.LinAlgError:
            continue
    raise ArithmeticError(
        "The correlations contradict each other by more than rounding explains"
    )


def _run_block_elimination(
    correlation: np.ndarray, blocks: Sequence[Sequence[int]], ridge: float
) -> np.ndarray:
    """Eliminate ``[R | I]`` blockwise. ``tiles[i][j]`` is in the left half if ``j >= i``, otherwise in the right."""
    tiles = [{} for _ in blocks]
    sums_of_squares = [np.zeros(len(block)) for block in blocks]
    for row, column in combinations_with_replacement(range(len(blocks)), 2):
        tiles[row][column] = correlation[np.ix_(blocks[row], blocks[column])]
    for step, block in enumerate(blocks):
        pivot_row = tiles[step]
        identity = np.eye(len(block))
        cholesky_factor, pivot_row[step] = (
            np.linalg.cholesky(pivot_row[step] + ridge * identity),
            identity,
        )
        for column in pivot_row:
            pivot_row[column] = np.linalg.solve(cholesky_factor, pivot_row[column])
        for column in range(step + 1):
            sums_of_squares[column] += (pivot_row[column] ** 2).sum(axis=0)
        for row in range(step + 1, len(blocks)):
            for column in (*range(step + 1), *range(row, len(blocks))):
                tiles[row][column] = (
                    tiles[row].get(column, 0) - pivot_row[row].T @ pivot_row[column]
                )
        pivot_row.clear()
    return np.concatenate(sums_of_squares)
