"""Tiled computation of the Gram matrix (sums of pairwise feature products) from sparse vectors.

The vectors are written once, with a pair of columns (indices and values) per block of features. A tile covers two
blocks, so its scan reads only their columns, and each task accumulates one tile at a time regardless of table width.
No rows are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement
from operator import iadd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buyodds.operators.partitions import reduce_partitions
from buyodds.runtime import run_concurrently, get_parallelism
from buyodds.sources.outputs import OutputFolder

TILE_SIZE = 1024
_PRODUCTS_AT_ONCE = 1 << 20
# Number of multiplications a dense matrix product performs in the time the sparse path takes for one pair of entries.
_DENSE_ADVANTAGE = 200


def compute_gram_matrix(
    vectors_df: DataFrame, width: int, tile: int = TILE_SIZE
) -> np.ndarray:
    """Compute ``X'X`` from sparse ``(indices, vals)`` rows, treating absent entries as zero."""
    spark = vectors_df.sparkSession
    gram = np.zeros((width, width))
    blocks = [slice(start, min(start + tile, width)) for start in range(0, width, tile)]
    if not blocks:
        return gram
    entries_df = vectors_df.selectExpr("arrays_zip(indices, vals) AS entries")
    block_exprs = (
        f"filter(entries, entry -> entry.indices DIV {tile} = {n}) AS block_{n}"
        for n in range(len(blocks))
    )
    blocks_df, num_tasks = entries_df.selectExpr(*block_exprs), get_parallelism(spark)
    if len(blocks) > 1:
        blocks_df = OutputFolder(spark).write_table("blocks", blocks_df)

    def compute_tile(row_block: int, col_block: int) -> None:
        tile_view = gram[blocks[row_block], blocks[col_block]]
        block_pair_df = blocks_df.selectExpr(
            f"block_{row_block} AS left", f"block_{col_block} AS right"
        )
        non_empty_df = block_pair_df.filter(
            "size(left) > 0 AND size(right) > 0"
        ).coalesce(num_tasks)
        accumulate = partial(
            _accumulate_tile,
            blocks[row_block].start,
            blocks[col_block].start,
            tile_view.shape,
        )
        if (
            total := reduce_partitions(
                non_empty_df, num_tasks, accumulate, iadd, tile_view.nbytes
            )
        ) is not None:
            tile_view[:], gram[blocks[col_block], blocks[row_block]] = total, total.T

    run_concurrently(
        spark,
        *(
            partial(compute_tile, *pair)
            for pair in combinations_with_replacement(range(len(blocks)), 2)
        ),
    )
    return gram


def _accumulate_tile(
    first_row: int,
    first_column: int,
    shape: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    total = np.zeros(shape)
    for batch in batches:
        entry_counts = [
            np.asarray(batch[side].value_lengths(), np.int64)
            for side in ("left", "right")
        ]
        if (
            is_dense := _DENSE_ADVANTAGE * (entry_counts[0] @ entry_counts[1])
            > batch.num_rows * total.size
        ):
            row_costs = np.full(batch.num_rows, max(shape))
        else:
            row_costs = entry_counts[0] * entry_counts[1]
        chunk_starts = np.flatnonzero(
            np.diff((row_costs.cumsum() - row_costs) // _PRODUCTS_AT_ONCE, prepend=-1)
        ).tolist()
        for start, stop in zip(
            chunk_starts, [*chunk_starts[1:], batch.num_rows], strict=True
        ):
            chunk = batch[start:stop]
            left = _extract_block_entries(chunk["left"], first_row)
            right = _extract_block_entries(chunk["right"], first_column)
            (_add_dense_product if is_dense else _add_sparse_product)(
                total, left, right
            )
    yield total


def _extract_block_entries(
    entry_lists: pa.ListArray, block_start: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries in COO format: row indices, block-relative column indices and values."""
    indices, values = entry_lists.flatten().flatten()
    return (
        np.repeat(np.arange(len(entry_lists)), entry_lists.value_lengths()),
        indices.to_numpy() - block_start,
        values.to_numpy(),
    )


def _add_dense_product(total: np.ndarray, *sides: tuple[np.ndarray, ...]) -> None:
    matrices = []
    for (rows, cols, values), width in zip(sides, total.shape, strict=True):
        matrices.append(np.zeros((rows[-1] + 1, width)))
        matrices[-1][rows, cols] = values
    total += matrices[0].T @ matrices[1]


def _add_sparse_product(
    total: np.ndarray, left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> None:
    """Multiply each left entry by every right entry in the same row and add the products to ``total``."""
    (left_rows, left_cols, left_values), (right_rows, right_cols, right_values) = (
        left,
        right,
    )
    right_counts = np.bincount(right_rows)
    pair_counts = right_counts[left_rows]
    left_idx = np.repeat(np.arange(len(left_rows)), pair_counts)
    right_idx = (
        np.arange(len(left_idx))
        + (right_counts.cumsum()[left_rows] - pair_counts.cumsum())[left_idx]
    )
    np.add.at(
        total.ravel(),
        left_cols[left_idx] * total.shape[1] + right_cols[right_idx],
        left_values[left_idx] * right_values[right_idx],
    )
