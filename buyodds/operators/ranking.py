"""Exact running totals and order statistics over groups of any size.

A window ordered over a whole group runs in one task. To avoid this, values are range-partitioned into slices. Only
the slice totals are sorted across the group, and each slice is then offset by the total of the preceding slices.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.functions.literals import double, quoted
from buyodds.functions.missing import normalise_signed_zero
from buyodds.runtime import get_parallelism

SLICE_COLUMN = "_slice"
_SLICES_PER_TASK = 4
_MAX_SLICES = 16_384


def get_num_slices(spark: SparkSession) -> int:
    """Return a slice count that balances load across tasks, capped to keep the quantile sketch small."""
    return min(_SLICES_PER_TASK * get_parallelism(spark), _MAX_SLICES)


@dataclass(frozen=True)
class Slices:
    """Boundaries that split a numeric column into ranges with roughly equal row counts."""

    column: str
    bounds: tuple[float, ...]

    @classmethod
    def fit(cls, rows: DataFrame, column: str) -> "Slices":
        """Estimate the boundaries in one scan. They affect only load balancing, never the result."""
        return cls.fit_each(rows, [column])[0]

    @classmethod
    def fit_each(cls, rows: DataFrame, columns: Sequence[str]) -> list["Slices"]:
        """Estimate the boundaries of several columns in one scan."""
        n_slices = get_num_slices(rows.sparkSession)
        probabilities = [i / n_slices for i in range(1, n_slices)]
        quantiles = rows.coalesce(n_slices).approxQuantile(
            [quoted(name) for name in columns], probabilities, 0.25 / n_slices
        )
        return [
            cls(name, tuple(sorted({0.0, *filter(math.isfinite, column_quantiles)})))
            for name, column_quantiles in zip(columns, quantiles, strict=True)
        ]

    def on_a_bound(self) -> str:
        """Return a SQL predicate matching the boundaries, which include any value frequent enough to fill two slices."""
        return (
            f"double({quoted(self.column)}) IN ({', '.join(map(double, self.bounds))})"
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, a slice index that is non-decreasing in the column's value."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.bounds, math.inf],
            inputCol="_value",
            outputCol="_bucket",
        )
        bucketed_df = bucketizer.transform(
            rows.selectExpr(
                "*", f"{normalise_signed_zero(quoted(self.column))} AS _value"
            )
        )
        return bucketed_df.selectExpr(
            "* EXCEPT (_value, _bucket)", f"int(_bucket) AS {SLICE_COLUMN}"
        )


def partition_by_clause(columns: Sequence[str]) -> str:
    """Return a window's ``PARTITION BY`` clause, or an empty string if there are no columns."""
    return f"PARTITION BY {', '.join(map(quoted, columns))}" if columns else ""


def compute_slice_offsets(
    sliced_df: DataFrame,
    groups: Sequence[str],
    measures: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Sum each measure per group and slice: ``_within`` the slice, ``_before`` it and as the group ``_total``.

    This is the only step that processes a whole group in one task, aggregated to at most ``get_num_slices`` rows.
    """
    totals_df = sliced_df.groupBy(*groups, SLICE_COLUMN).agg(
        *(F.expr(f"sum({name}) AS {name}_within") for name in measures)
    )
    partition_clause = partition_by_clause(groups)
    running_window = (
        f"{partition_clause} ORDER BY {SLICE_COLUMN} {'DESC' if descending else 'ASC'}"
    )
    full_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return totals_df.selectExpr(
        "*",
        *(
            f"sum({name}_within) OVER ({running_window}) - {name}_within AS {name}_before"
            for name in measures
        ),
        *(
            f"sum({name}_within) OVER ({full_window}) AS {name}_total"
            for name in measures
        ),
    )


def with_running_totals(
    sliced_df: DataFrame,
    groups: Sequence[str],
    order_column: str,
    measures: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add each measure's inclusive cumulative sum (``_running``) and group total (``_total``).

    ``order_column`` must be unique within a group. To avoid a join, each slice is prefixed with an offset row
    holding the totals of the preceding slices.
    """
    offsets_df = compute_slice_offsets(
        sliced_df, groups, measures, descending
    ).selectExpr(
        *map(quoted, groups),
        SLICE_COLUMN,
        "true AS _carried",
        *(f"{name}_before AS {name}" for name in measures),
        *(f"{name}_total AS _{name}_total" for name in measures),
    )
    running_window = f"""{partition_by_clause([*groups, SLICE_COLUMN])}
                 ORDER BY _carried NULLS LAST, {quoted(order_column)} {"DESC" if descending else "ASC"}
                 ROWS UNBOUNDED PRECEDING"""
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .selectExpr(
            *map(quoted, sliced_df.columns),
            "_carried",
            *(
                f"sum({name}) OVER ({running_window}) AS {name}_running"
                for name in measures
            ),
            *(
                f"first(_{name}_total) OVER ({running_window}) AS {name}_total"
                for name in measures
            ),
        )
        .filter("_carried IS NULL")
        .drop("_carried", SLICE_COLUMN)
    )


def get_values_at_ranks(
    sliced_df: DataFrame,
    groups: Sequence[str],
    order_column: str,
    rank_exprs: Sequence[str],
) -> DataFrame:
    """Return exact order statistics as ``(*groups, rank_no, order_column)``, sorting only the slices containing them.

    Each input row represents ``n`` equal values. Each rank is a 1-based SQL expression over the group size
    ``n_total``; an out-of-range rank produces no row. ``rank_no`` is its index in ``rank_exprs``. One row per group
    and rank is broadcast, so the grouping keys must be inherently low-cardinality, such as columns, classes or seeds.
    """
    target_ranks_df = (
        compute_slice_offsets(sliced_df, groups, ["n"])
        .selectExpr(
            "*", f"posexplode(array({', '.join(rank_exprs)})) AS (rank_no, rank)"
        )
        .filter("rank > n_before AND rank <= n_before + n_within")
        .selectExpr(
            *map(quoted, groups), SLICE_COLUMN, "rank_no", "rank - n_before AS rank"
        )
    )
    running_window = f"{partition_by_clause([*groups, SLICE_COLUMN, 'rank_no'])} ORDER BY {quoted(order_column)} ROWS UNBOUNDED PRECEDING"
    return (
        sliced_df.join(F.broadcast(target_ranks_df), [*groups, SLICE_COLUMN])
        .selectExpr("*", f"sum(n) OVER ({running_window}) AS reached")
        .filter("rank > reached - n AND rank <= reached")
        .select(*groups, "rank_no", order_column)
    )
