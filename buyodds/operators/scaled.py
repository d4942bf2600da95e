"""Scaling of sparse feature vectors for numerically stable sums of products, without densifying them.

Centring destroys sparsity, so only features stored in most rows are centred, which at most doubles their entries.
The others are shifted by the fill value (``gap``). Most of their values are then zero, so their mean is smaller than
their standard deviation and can be subtracted later without losing precision. All features are scaled by their range
to avoid overflow when squaring.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.functions.arrays import sparse_to_dense
from buyodds.functions.literals import typed_array, array_literal, double, quoted
from buyodds.operators.vectors import FeatureSpace, explode_vector_entries
from buyodds.sources.outputs import OutputFolder


@dataclass(frozen=True)
class ScaledVectors:
    """Materialised ``rows`` of sparse vectors holding ``(value - origin) / unit``, where omitted entries are zero.

    ``features[position]`` is the original feature index at each vector position. The other arrays are also indexed by
    position. ``mean`` and ``spread`` (the population standard deviation) describe the scaled values.
    """

    rows: DataFrame
    n_rows: int
    features: np.ndarray
    origin: np.ndarray
    unit: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(
        cls,
        vectors_df: DataFrame,
        space: FeatureSpace,
        passthrough_columns: Sequence[str] = (),
    ) -> "ScaledVectors":
        """Scale the vectors of a stored or checkpointed table, retaining ``passthrough_columns``."""
        n_rows = vectors_df.count()
        fill_value = float(space.gap)
        partial_mean_expr = f"sum(val / {max(n_rows, 1)})"
        n_stored, minimum, maximum, partial_mean = _aggregate_per_feature(
            vectors_df,
            space.width,
            "count(*)",
            "min(val)",
            "max(val)",
            partial_mean_expr,
        )
        has_omitted = n_stored < n_rows
        minimum = np.where(
            has_omitted,
            np.minimum(np.where(n_stored > 0, minimum, fill_value), fill_value),
            minimum,
        )
        maximum = np.where(
            has_omitted,
            np.maximum(np.where(n_stored > 0, maximum, fill_value), fill_value),
            maximum,
        )
        is_dense = 2 * n_stored > n_rows
        offset = np.where(
            is_dense,
            np.clip(
                partial_mean + fill_value * (1 - n_stored / max(n_rows, 1)),
                minimum,
                maximum,
            ),
            fill_value,
        )
        scale = np.where(
            minimum < maximum,
            np.ldexp(1.0, np.frexp(maximum / 2 - minimum / 2)[1] - 1),
            1.0,
        )
        feature_order = np.argsort(~is_dense, kind="stable")
        offset = offset[feature_order]
        scale = scale[feature_order]
        scaled_df = _scale_vectors(
            vectors_df,
            passthrough_columns,
            fill_value,
            np.argsort(feature_order),
            int(is_dense.sum()),
            offset,
            scale,
        )
        materialised_df = OutputFolder(vectors_df.sparkSession).write_table(
            "scaled", scaled_df
        )
        mean, mean_square = _aggregate_per_feature(
            materialised_df, space.width, "sum(val)", "sum(val * val)"
        ) / max(n_rows, 1)
        return cls(
            materialised_df,
            n_rows,
            feature_order,
            offset,
            scale,
            mean,
            np.sqrt(np.maximum(mean_square - mean**2, 0)),
        )

    def by_feature(self, values: np.ndarray) -> np.ndarray:
        """Reorder an array indexed by vector position into the original feature order."""
        return values[np.argsort(self.features)]

    def in_feature_order(self) -> DataFrame:
        """Return the scaled vectors with ``indices`` mapped back to feature indices, which leaves them unsorted."""
        feature_lookup = array_literal(self.features.tolist(), "array<int>")
        return self.rows.selectExpr(
            f"transform(indices, place -> {feature_lookup}[place]) AS indices", "vals"
        )

    def raw_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's mean and population standard deviation before scaling."""
        return self.by_feature(self.origin + self.mean * self.unit), self.by_feature(
            self.spread * self.unit
        )


def append_columns_to_vectors(
    vectors_df: DataFrame, space: FeatureSpace, columns: Sequence[str]
) -> DataFrame:
    """Append numeric columns with no missing values to the vectors, and return only the vector columns."""
    indices = typed_array(
        map(str, range(space.width, space.width + len(columns))), "int"
    )
    values = typed_array(map(quoted, columns), "double")
    return vectors_df.selectExpr(
        f"concat(indices, {indices}) AS indices", f"concat(vals, {values}) AS vals"
    )


def _aggregate_per_feature(
    vectors_df: DataFrame, n_features: int, *agg_exprs: str
) -> np.ndarray:
    """Aggregate the stored entries into ``result[aggregate, position]``, with zero for positions without entries."""
    result = np.zeros((len(agg_exprs), n_features))
    for position, *stats in (
        explode_vector_entries(vectors_df)
        .groupBy("idx")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    ):
        result[:, position] = stats
    return result


def _scale_vectors(
    vectors_df: DataFrame,
    passthrough_columns: Sequence[str],
    fill_value: float,
    positions: np.ndarray,
    n_dense: int,
    offset: np.ndarray,
    scale: np.ndarray,
) -> DataFrame:
    """Remap feature indices to ``positions``, densify the first ``n_dense`` positions, and scale all entries."""
    passthrough_exprs = [quoted(name) for name in passthrough_columns]
    position_lookup = array_literal(positions.tolist(), "array<int>")
    offsets, scales = (
        array_literal(values.tolist(), "array<double>") for values in (offset, scale)
    )
    split_df = vectors_df.selectExpr(
        *passthrough_exprs,
        f"zip_with(indices, vals, (idx, val) -> struct({position_lookup}[idx] AS place, val AS val)) AS _entries",
    ).selectExpr(
        *passthrough_exprs,
        f"filter(_entries, entry -> entry.place < {n_dense}).place AS _common_places",
        f"filter(_entries, entry -> entry.place < {n_dense}).val AS _common_vals",
        f"filter(_entries, entry -> entry.place >= {n_dense}) AS _rare",
    )
    return split_df.selectExpr(
        *passthrough_exprs,
        f"concat(slice(sequence(0, {n_dense}), 1, {n_dense}), _rare.place) AS indices",
        f"concat({sparse_to_dense('_common_places', '_common_vals', n_dense, double(fill_value))}, _rare.val) AS vals",
    ).selectExpr(
        *passthrough_exprs,
        "indices",
        f"zip_with(indices, vals, (place, val) -> (val - {offsets}[place]) / {scales}[place]) AS vals",
    )
