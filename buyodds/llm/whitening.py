"""PCA whitening for embeddings: project onto the top principal components and scale each to unit variance.

The covariance matrix is never materialised. Each pass sends a narrow block Q to the executors and sums ``X'(XQ)`` over
the centred rows X of every cached partition, so memory and network traffic are linear in the dimensions and do not
depend on the row count. Vectors are packed into compact integer matrices once, avoiding row conversion on each pass.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyodds.functions.literals import array_literal, double
from buyodds.functions.missing import is_finite
from buyodds.llm.frames import column, compute_task_count
from buyodds.llm.ragged import to_lists
from buyodds.llm.subspace import SolverConfig, compute_top_eigenpairs
from buyodds.operators.partitions import pinned, reduce_partitions
from buyodds.runtime import create_small_dataframe
from buyodds.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)

DEFAULT_SOLVER_CONFIG = SolverConfig()
_BYTES_PER_TASK = 128 << 20
# A matrix of this many doubles stays in the CPU cache between the steps of a pass.
_ENTRIES_AT_ONCE = 1 << 15
_ENTRY_DTYPES = ("<i1", "<i2", "<i4", "<i8")
_PACKED_SCHEMA = "n_rows bigint, entry_type string, entries binary"
_DIMENSIONS_SCHEMA = "dimension int, total decimal(38, 0), loadings array<double>"
_SUMMARY_SCHEMA = (
    "n bigint, variances array<double>, total_variance double, identity_error double"
)


def quantise_vectors(
    rows: DataFrame,
    scale: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int | None = None,
) -> DataFrame:
    """Return ``(id, vector)`` quantised to the integers ``floor(scale * x)``, so deduplication and sums are exact.

    Rows whose vector is null or has a null or non-finite entry are dropped. Null ids and duplicate rows are kept, and
    other columns are ignored. Shorter vectors, including empty ones, are zero-padded to the maximum length, or to the
    ``dimensions`` of an earlier fit, which avoids a scan and supports streaming. Entries are clamped to 64 bits.
    """
    quantised_df = (
        rows.select(
            column(rows, id_col).alias("id"),
            column(rows, vector_col).cast("array<double>").alias("given"),
        )
        .filter(f"forall(given, x -> {is_finite('x')})")
        .selectExpr(
            "id",
            "size(given) AS length",
            f"transform(given, x -> floor(x * {double(scale)})) AS vector",
        )
    )
    if dimensions is None:
        [(dimensions,)] = quantised_df.selectExpr("nvl(max(length), 0)").collect()
    return quantised_df.selectExpr(
        "id", f"concat(vector, array_repeat(0L, {dimensions} - length)) AS vector"
    )


@dataclass(frozen=True)
class Centroid:
    """The exact mean of ``n`` integer vectors, stored as per-dimension ``sums``."""

    n: int
    sums: tuple[int, ...]

    def subtracted_from(self, matrices: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """Centre each matrix. Subtracting the integer part of the mean first preserves precision for large means."""
        int_part = np.array([float(total // self.n) for total in self.sums])
        frac_part = np.array(
            [
                (total - self.n * int(q)) / self.n
                for total, q in zip(self.sums, int_part, strict=True)
            ]
        )
        return ((matrix - int_part) - frac_part for matrix in matrices)

    def deviation(self, vector_col: str = "vector") -> Column:
        """Return the exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow."""
        divmods = [divmod(total, self.n) for total in self.sums]
        quotients, remainders = (
            array_literal([pair[i] for pair in divmods], "array<bigint>")
            for i in (0, 1)
        )
        # Subtract the integer part of the mean first, so intermediate values overflow only if the result does.
        offset = f"try_subtract(try_multiply({self.n}L, try_subtract(x, {quotients}[place])), {remainders}[place])"
        offsets = f"transform({vector_col}, (x, place) -> {offset})"
        return F.expr(
            f"aggregate({offsets}, 0L, (sum, offset) -> try_add(sum, try_multiply(offset, offset)))"
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: unit-norm ``components[dimension, component]`` and their descending ``variances``.

    ``identity_error`` validates the fit. It is computed in a separate pass as the maximum absolute difference between
    the covariance of the whitened vectors and the identity matrix.
    """

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        vectors_df: DataFrame,
        n_components: int,
        config: SolverConfig = DEFAULT_SOLVER_CONFIG,
    ) -> "Whitening":
        """Fit on the output of ``quantise_vectors``, deduplicated so that repeated vectors cannot bias the components.

        Uses the population covariance (divisor n). Zero-variance directions cannot be whitened and are dropped, so the
        model may have fewer than ``n_components``, and has none given fewer than two distinct vectors. Components with
        equal variance form an arbitrary orthonormal basis.
        """
        if n_components < 1:
            raise ValueError("n_components must be positive")
        [(n_bytes, dimensions)] = vectors_df.selectExpr(
            "sum(8L * size(vector))", "max(size(vector))"
        ).collect()
        if not dimensions:
            return cls(
                Centroid(int(dimensions is not None), ()), np.empty((0, 0)), np.empty(0)
            )
        n_tasks = compute_task_count(vectors_df.sparkSession, n_bytes, _BYTES_PER_TASK)
        distinct_df = vectors_df.select("vector").distinct().coalesce(n_tasks)
        with pinned(
            distinct_df.mapInArrow(partial(_pack_matrices, dimensions), _PACKED_SCHEMA)
        ) as packed_df:
            train_data = _FitList.of(packed_df, n_tasks, dimensions)
            if train_data.centre.n < 2:
                return cls(train_data.centre, np.empty((dimensions, 0)), np.empty(0))
            eigenpairs = compute_top_eigenpairs(
                train_data.covariance_times, dimensions, n_components, config
            )
            logger.info(
                "Certified %d components in %d passes",
                len(eigenpairs.values),
                eigenpairs.passes,
            )
            model = cls(train_data.centre, eigenpairs.vectors, eigenpairs.values)
            total_variance, covariance = train_data.variance_before_and_after(
                model.projection
            )
        identity_error = float(
            np.abs(covariance - np.eye(len(covariance))).max(initial=0)
        )
        return replace(
            model, total_variance=total_variance, identity_error=identity_error
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> "Whitening":
        """Load the whitening model most recently saved in ``folder``."""
        bundle = folder.bundle("whitening")
        summary = bundle.read_table("summary").first()
        rows = sorted(bundle.read_table("dimensions").collect())
        centre = Centroid(summary.n, tuple(int(row.total) for row in rows))
        variances = np.array(summary.variances)
        components = np.array([row.loadings for row in rows]).reshape(
            len(rows), len(variances)
        )
        return cls(
            centre,
            components,
            variances,
            summary.total_variance,
            summary.identity_error,
        )

    def save(self, folder: OutputFolder) -> None:
        """Overwrite the ``whitening`` bundle. Reuse it for later vectors, as refitting may rotate the components."""
        summary = (
            self.centre.n,
            self.variances.tolist(),
            self.total_variance,
            self.identity_error,
        )
        rows = zip(
            range(self.dimensions),
            self.centre.sums,
            self.components.tolist(),
            strict=True,
        )
        with folder.new_bundle("whitening") as bundle:
            bundle.write_table(
                "summary",
                create_small_dataframe(folder.spark, [summary], _SUMMARY_SCHEMA),
            )
            bundle.write_table(
                "dimensions",
                create_small_dataframe(folder.spark, rows, _DIMENSIONS_SCHEMA).coalesce(
                    1
                ),
            )

    @property
    def dimensions(self) -> int:
        """The expected length of input vectors."""
        return len(self.centre.sums)

    @property
    def projection(self) -> np.ndarray:
        """The matrix that maps centred vectors to whitened vectors."""
        return self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vectors_df: DataFrame) -> DataFrame:
        """Add or replace the ``whitened`` array on ``quantise_vectors`` output. Shuffle-free and streaming-safe."""
        centre = self.centre
        projection = self.projection
        n_components = len(self.variances)
        if not projection.size:
            return vectors_df.withColumn("whitened", F.array().cast("array<double>"))

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            parts = [
                rows @ projection
                for rows in centre.subtracted_from(
                    _iter_matrices(vectors, len(projection))
                )
            ]
            return to_lists(
                np.concatenate([projection[:0], *parts]).ravel(),
                np.arange(len(vectors) + 1) * n_components,
            )

        return vectors_df.withColumn("whitened", whiten("vector"))


@dataclass(frozen=True)
class _FitList:
    """The deduplicated training vectors, cached as ``packed`` matrices in at most ``tasks`` partitions."""

    packed: DataFrame
    tasks: int
    centre: Centroid

    @classmethod
    def of(cls, packed: DataFrame, n_tasks: int, dimensions: int) -> "_FitList":
        """Build the training set, computing its exact centroid in one pass."""
        n, *sums = reduce_partitions(
            packed, n_tasks, _exact_column_sums, add, 16 * dimensions
        )
        return cls(packed, n_tasks, Centroid(n, tuple(sums)))

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        return self.mean_of(lambda centred: centred.T @ (centred @ block), block.nbytes)

    def variance_before_and_after(
        self, projection: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the total variance and the covariance of the projected vectors in one pass."""

        def compute_partial_sums(centred: np.ndarray) -> np.ndarray:
            projected = centred @ projection
            return np.append(projected.T @ projected, np.vdot(centred, centred))

        means = self.mean_of(compute_partial_sums, projection.nbytes)
        n_components = projection.shape[1]
        return float(means[-1]), means[:-1].reshape(n_components, n_components)

    def mean_of(
        self, sum_fn: Callable[[np.ndarray], np.ndarray], n_bytes: int
    ) -> np.ndarray:
        """Apply ``sum_fn`` to each centred matrix in one pass, sum the results on the executors and divide by n."""
        centre = self.centre

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            return map(sum_fn, centre.subtracted_from(_unpack_matrices(batches)))

        return (
            reduce_partitions(
                self.packed, self.tasks, summarise_partition, add, n_bytes
            )
            / centre.n
        )


def _pack_matrices(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise each matrix of vectors to one row, using the smallest integer dtype that fits its entries."""
    for rows in (
        rows for batch in batches for rows in _iter_matrices(batch[0], dimensions)
    ):
        magnitude = max(rows.max(), ~rows.min())
        dtype = next(
            dtype for dtype in _ENTRY_DTYPES if magnitude <= np.iinfo(dtype).max
        )
        yield pa.record_batch(
            {
                "n_rows": [len(rows)],
                "entry_type": [dtype],
                "entries": [rows.astype(dtype).tobytes()],
            }
        )


def _unpack_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for n_rows, dtype, entries in (
        row for batch in batches for row in zip(*batch.columns, strict=True)
    ):
        yield np.frombuffer(entries.as_buffer(), dtype.as_py()).reshape(
            n_rows.as_py(), -1
        )


def _exact_column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield each matrix's row count and column sums as Python integers, summing 32-bit halves to avoid overflow."""
    for matrix in _unpack_matrices(batches):
        high, low = (
            half.sum(axis=0).astype(object)
            for half in np.divmod(matrix, np.int64(1 << 32))
        )
        yield np.array([len(matrix), *((high << 32) + low)], object)


def _iter_matrices(vectors: pa.ListArray, dimensions: int) -> Iterator[np.ndarray]:
    """Yield the vectors as matrices of bounded size."""
    if np.any(np.asarray(vectors.value_lengths()) != dimensions):
        raise ValueError(f"The whitening was fitted to vectors of length {dimensions}")
    chunk_size = max(_ENTRIES_AT_ONCE // dimensions, 1)
    for start in range(0, len(vectors), chunk_size):
        yield vectors[start : start + chunk_size].flatten().to_numpy().reshape(
            -1, dimensions
        )
