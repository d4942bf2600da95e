"""Sparse feature vectors, held in the array columns ``indices`` and ``vals``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buyodds.functions.arrays import sparse_to_dense
from buyodds.functions.literals import typed_array, double, quoted
from buyodds.functions.missing import SENTINEL, finite_or_default

VECTOR_COLUMNS = ("indices", "vals")


@dataclass(frozen=True)
class FeatureSpace:
    """The features' names in vector order, and the value ``gap`` of every entry that a vector does not list.

    The last ``n_counts`` features are whole numbers, of which a row is expected to list few.
    """

    names: tuple[str, ...]
    gap: float = SENTINEL
    n_counts: int = 0

    @property
    def width(self) -> int:
        """The length of a vector."""
        return len(self.names)

    def assemble(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Make vectors from a table with one column per feature, reading null, NaN and infinity as the gap."""
        return rows.selectExpr(
            *map(quoted, keep),
            f"{typed_array(map(str, range(self.width)), 'int')} AS indices",
            f"{typed_array((finite_or_default(quoted(name), self.gap) for name in self.names), 'double')} AS vals",
        )

    def with_vector(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the sparse vector that MLlib reads. Its size follows the listed entries, not the width.

        MLlib takes an unlisted entry for zero. So counts are measured from the gap, which changes neither a tree's
        splits nor a slope, and the other features are written out in full.
        """
        n_full = self.width - self.n_counts
        gap = double(self.gap)
        parted = rows.selectExpr(
            "*", f"filter(indices, place -> place < {n_full}) AS _full"
        )
        full = sparse_to_dense("_full", "slice(vals, 1, size(_full))", n_full, gap)
        counts = f"transform(slice(vals, size(_full) + 1, size(vals)), entry -> entry - {gap})"
        places = f"concat(slice(sequence(0, {n_full}), 1, {n_full}), slice(indices, size(_full) + 1, size(indices)))"
        return parted.withColumn(
            name, build_sparse_vector(self.width, places, f"concat({full}, {counts})")
        ).drop("_full")

    def dense(self, batch: pa.RecordBatch) -> np.ndarray:
        """Inside a task, a batch of vectors as a matrix."""
        rows, features, values = get_batch_entries(batch)
        result = np.full((batch.num_rows, self.width), float(self.gap))
        result[rows, features] = values
        return result


@dataclass(frozen=True)
class SparseBatch:
    """Inside a task, a batch of vectors whose gaps are not written out yet."""

    space: FeatureSpace
    batch: pa.RecordBatch

    def dense(
        self, convert: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """The matrix of ``convert(values, features)``. A feature's gap is converted once, not once per row."""
        rows, features, values = get_batch_entries(self.batch)
        gaps = convert(
            np.full(self.space.width, float(self.space.gap)),
            np.arange(self.space.width),
        )
        result = np.tile(gaps, (self.batch.num_rows, 1))
        result[rows, features] = convert(values, features)
        return result


def build_sparse_vector(width: int, places: str, values: str) -> Column:
    """An MLlib sparse vector from SQL for its ascending places and its values, built in the JVM.

    No function constructs one, and no cast leads to it. But the JSON parser fills any type from its fields.
    """
    fields = f"named_struct('type', 0Y, 'size', {width}, 'indices', {places}, 'values', {values})"
    return F.from_json(
        F.expr(f"to_json(struct({fields} AS v))"), StructType().add("v", VectorUDT())
    )["v"]


def explode_vector_entries(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row ``(*keep, idx, val)`` per listed entry."""
    return rows.selectExpr(
        *map(quoted, keep), "inline(arrays_zip(indices, vals)) AS (idx, val)"
    )


def get_batch_entries(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inside a task, the row number, feature and value of each listed entry."""
    indices = batch["indices"]
    return (
        indices.value_parent_indices().to_numpy(),
        indices.flatten().to_numpy(),
        batch["vals"].flatten().to_numpy(),
    )
