"""Feature means, standard deviations and correlations, computed in one scan or in tiles for sparse or wide tables."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buyodds.functions.literals import quoted
from buyodds.functions.missing import is_finite
from buyodds.operators.columns import select_columns
from buyodds.operators.gram import TILE_SIZE, compute_gram_matrix
from buyodds.operators.partitions import reduce_partitions
from buyodds.operators.scaled import ScaledVectors, append_columns_to_vectors
from buyodds.operators.vectors import VECTOR_COLUMNS, FeatureSpace
from buyodds.runtime import checkpoint, get_parallelism


def _summarise_batch(values: np.ndarray) -> dict:
    """Compute the scatter matrix (centred cross products) of a batch.

    Each column is divided by ``2 ** exponent`` to avoid overflow and underflow when squaring. Its mean is stored as
    an ``offset`` from its minimum to preserve precision when the mean is large.
    """
    exponent = np.frexp(np.abs(values).max(axis=0, initial=np.finfo(float).tiny))[1]
    centred = values * np.ldexp(1.0, -exponent)
    centred -= (minimum := centred.min(axis=0))
    centred -= (offset := centred.mean(axis=0))
    return {
        "n": len(values),
        "exponent": exponent,
        "low": minimum,
        "offset": offset,
        "scatter": centred.T @ centred,
    }


def _rescale_summary(summary: dict, exponent: np.ndarray) -> dict:
    factor = np.ldexp(1.0, summary["exponent"] - exponent)
    scatter = summary["scatter"] * np.outer(factor, factor)
    return summary | {
        "low": summary["low"] * factor,
        "offset": summary["offset"] * factor,
        "scatter": scatter,
    }


def _merge_summaries(left: dict, right: dict) -> dict:
    exponent = np.maximum(left["exponent"], right["exponent"])
    left = _rescale_summary(left, exponent)
    right = _rescale_summary(right, exponent)
    n = left["n"] + right["n"]
    minimum = np.minimum(left["low"], right["low"])
    delta = (right["low"] - left["low"]) + (right["offset"] - left["offset"])
    return {
        "n": n,
        "exponent": exponent,
        "low": minimum,
        "offset": (left["low"] - minimum) + left["offset"] + delta * right["n"] / n,
        "scatter": left["scatter"]
        + right["scatter"]
        + np.outer(delta, delta) * (left["n"] * right["n"] / n),
    }


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for linear models. Their size depends on the column count, not the row count.

    ``spread`` is the population standard deviation. For a constant column, it and all correlations are 0.
    """

    names: tuple[str, ...]
    mean: np.ndarray
    spread: np.ndarray
    correlation: np.ndarray
    n_rows: int = 0

    @classmethod
    def of_vectors(
        cls,
        df: DataFrame,
        space: FeatureSpace,
        extra_columns: Sequence[str] = (),
        tile_size: int = TILE_SIZE,
    ) -> "Moments":
        """Compute moments of feature vectors and numeric ``extra_columns`` with no missing values, such as a label.

        Each task accumulates at most ``tile_size`` by ``tile_size`` products. Only the result holds the full matrix.
        """
        columns = (*space.names, *extra_columns)
        n_tasks = get_parallelism(df.sparkSession)
        if space.n_counts or len(columns) > tile_size:
            vectors_df = checkpoint(append_columns_to_vectors(df, space, extra_columns))
            return cls._of_scaled(
                columns,
                ScaledVectors.of(vectors_df, FeatureSpace(columns, space.gap)),
                tile_size,
            )

        def summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                yield _summarise_batch(
                    np.column_stack(
                        [
                            space.dense(batch),
                            *(batch[name].to_numpy() for name in extra_columns),
                        ]
                    )
                )

        input_df = select_columns(df, [*VECTOR_COLUMNS, *extra_columns]).coalesce(
            n_tasks
        )
        if (
            summary := reduce_partitions(
                input_df,
                n_tasks,
                summarise_batches,
                _merge_summaries,
                8 * (len(columns) + 2) ** 2,
            )
        ) is None:
            return cls(
                columns,
                np.zeros(len(columns)),
                np.zeros(len(columns)),
                np.zeros((len(columns), len(columns))),
            )
        norms = np.sqrt(summary["scatter"].diagonal())
        scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
        mean, stddev = np.ldexp(
            [summary["low"] + summary["offset"], norms / np.sqrt(summary["n"])],
            summary["exponent"],
        )
        return cls(
            columns,
            mean,
            stddev,
            summary["scatter"] * np.outer(scale, scale),
            summary["n"],
        )

    @classmethod
    def _of_scaled(
        cls, columns: tuple[str, ...], scaled: ScaledVectors, tile_size: int
    ) -> "Moments":
        """Compute moments of scaled vectors, normalising the Gram matrix in place by row as it may take gigabytes."""
        mean = scaled.by_feature(scaled.mean)
        n_rows = scaled.n_rows
        matrix = compute_gram_matrix(scaled.in_feature_order(), len(columns), tile_size)
        norms = np.sqrt(np.maximum(matrix.diagonal() - n_rows * mean**2, 0))
        scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
        for index, products in enumerate(matrix):
            products[:] = (products - n_rows * (mean[index] * mean)) * (
                scale[index] * scale
            )
        return cls(columns, *scaled.raw_statistics(), matrix, n_rows)

    @classmethod
    def of_labelled(
        cls, df: DataFrame, columns: Sequence[str], label_column: str
    ) -> "Moments":
        """Compute moments of the given columns and the label, using only rows with a finite label."""
        return cls.of_columns(
            df.filter(is_finite(f"double({quoted(label_column)})")),
            [*columns, label_column],
        )

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute moments of numeric columns, replacing null, NaN and infinity with the sentinel."""
        space = FeatureSpace(tuple(columns))
        return cls.of_vectors(space.assemble(df), space)

    @property
    def varied(self) -> list[str]:
        """The names of the non-constant columns."""
        return [
            name
            for name, stddev in zip(self.names, self.spread, strict=True)
            if stddev > 0
        ]

    def only(self, columns: Sequence[str]) -> "Moments":
        """Return the moments of a subset of columns without rescanning the data."""
        index_by_name = {name: index for index, name in enumerate(self.names)}
        indices = [index_by_name[name] for name in columns]
        correlation = self.correlation[np.ix_(indices, indices)]
        return Moments(
            tuple(columns),
            self.mean[indices],
            self.spread[indices],
            correlation,
            self.n_rows,
        )

    def correlations_with(self, column: str) -> dict[str, float]:
        """Return each column's Pearson correlation with ``column``."""
        return dict(
            zip(
                self.names,
                self.correlation[self.names.index(column)].tolist(),
                strict=True,
            )
        )
