"""Fitted trees stored as flat arrays for vectorised inference, evaluating one tree at a time on a whole batch.

MLlib instead evaluates all trees for one row at a time. The trees do not fit in the CPU cache together, and the row's
sparse vector is searched again at every node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from buyodds.operators.vectors import FeatureSpace, get_batch_entries

MAX_BATCH_CELLS = 1 << 22


class Forest:
    """Evaluates ``StoredTrees.nodes`` on vectors in ``space``. Pass at most ``batch_size`` rows per call."""

    def __init__(self, space: FeatureSpace, nodes: pa.Table):
        ids, left, right, features = (
            nodes[name].to_numpy() for name in ("id", "left", "right", "feature")
        )
        indices, is_leaf = np.arange(len(nodes)), left < 0
        self._space = space
        self._roots = indices[ids == 0]
        self._thresholds = nodes["threshold"].to_numpy()
        self._outputs = nodes["output"].to_numpy()
        # Leaves point to themselves, so every row can be traversed to the maximum depth.
        self._children = np.column_stack(
            [
                np.where(is_leaf, indices, indices - ids + child)
                for child in (right, left)
            ]
        )
        self._used, self._columns = np.unique(
            np.where(is_leaf, 0, features), return_inverse=True
        )
        self.batch_size = max(MAX_BATCH_CELLS // len(self._used), 1)
        self._depth, level = 0, self._roots
        while len(level := self._children[level[~is_leaf[level]]].ravel()):
            self._depth += 1

    def outputs(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the margins of the batch, in tree order."""
        values = self._values(batch)
        row_indices = np.arange(batch.num_rows)
        offsets = self._columns * batch.num_rows
        for root in self._roots:
            node_indices = root
            for _ in range(self._depth):
                goes_left = values.take(
                    offsets.take(node_indices) + row_indices
                ) <= self._thresholds.take(node_indices)
                node_indices = self._children.take(2 * node_indices + goes_left)
            yield np.broadcast_to(self._outputs.take(node_indices), row_indices.shape)

    def margins(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each row's final margin, which is half its log-odds."""
        return sum(self.outputs(batch))

    def _values(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return dense ``values[column, row]`` for the used features, subtracting ``space.gap`` from count features."""
        space, (row_indices, features, entries) = self._space, get_batch_entries(batch)
        # Features that no tree uses map to a dummy last column.
        feature_to_column = np.full(space.width, len(self._used))
        feature_to_column[self._used] = np.arange(len(self._used))
        values = np.full((len(self._used) + 1, batch.num_rows), float(space.gap))
        values[feature_to_column[features], row_indices] = entries
        values[self._used.searchsorted(space.width - space.n_counts) :] -= space.gap
        return values
