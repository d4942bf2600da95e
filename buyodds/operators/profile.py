"""Column profiling. The number of Spark jobs does not depend on the number of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.functions.literals import double, quoted
from buyodds.functions.missing import is_finite, null_if_missing, normalise_signed_zero
from buyodds.operators.columns import unpivot_columns
from buyodds.operators.ranking import Slices, get_values_at_ranks
from buyodds.runtime import checkpoint, create_small_dataframe

MAX_DISCRETE_VALUES = 6


def add_missing_feature_rows(stats_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each feature absent from ``stats_df``, which has at most one row per ``feature``."""
    features_df = create_small_dataframe(
        stats_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return features_df.join(stats_df, "feature", "left")


def _count_values(unpivoted_df: DataFrame) -> DataFrame:
    return unpivoted_df.groupBy("feature", "val").agg(F.expr("count(*) AS n"))


def count_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each finite value in the given numeric columns, as ``(feature, val, n)``."""
    unpivoted_df = unpivot_columns(df, columns).filter(is_finite("val"))
    return _count_values(
        unpivoted_df.selectExpr("feature", f"{normalise_signed_zero('val')} AS val")
    )


def count_string_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each non-null value in the given string columns, as ``(feature, val, n)``."""
    return _count_values(
        unpivot_columns(df, columns, data_type="string").filter("val IS NOT NULL")
    )


def _unpivot_with_missing_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_columns(df, columns).selectExpr(
        "feature", f"{normalise_signed_zero(null_if_missing('val'))} AS val"
    )


def _compute_medians(counts_df: DataFrame) -> DataFrame:
    sliced_df = Slices.fit(counts_df, "val").assign(counts_df)
    middle_values_df = get_values_at_ranks(
        sliced_df, ["feature"], "val", ["(n_total + 1) div 2", "n_total div 2 + 1"]
    )
    return middle_values_df.groupBy("feature").agg(
        F.expr("min(val) / 2 + max(val) / 2 AS median_value")
    )


def compute_exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's row, non-missing and distinct counts, coverage, median and mode (the smallest on ties).

    Null, NaN, infinity and the sentinel are treated as missing. All statistics derive from one table of value counts,
    and no task ever holds all the values of a column.
    """
    counts_df = checkpoint(_count_values(_unpivot_with_missing_as_null(df, columns)))
    summary_df = counts_df.groupBy("feature").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(if(val IS NULL, 0, n)) AS n_present"),
        F.expr("count(val) AS n_distinct"),
        F.expr("min(struct(-n, val)) FILTER (WHERE val IS NOT NULL) AS most_frequent"),
    )
    profile_df = summary_df.join(
        _compute_medians(counts_df.filter("val IS NOT NULL")), "feature", "left"
    )
    return add_missing_feature_rows(profile_df, columns).selectExpr(
        "feature",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_rows", "n_present", "n_distinct")
        ),
        "n_present / n_rows AS coverage",
        "median_value",
        "most_frequent.val AS mode_value",
    )


def compute_coverage_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``coverage`` and ``is_varied`` for each column of a non-empty table, without shuffling raw values."""
    agg_exprs = (
        "count(val) / count(*) AS coverage",
        "(min(val) < max(val)) IS TRUE AS is_varied",
    )
    return (
        _unpivot_with_missing_as_null(df, columns)
        .groupBy("feature")
        .agg(*map(F.expr, agg_exprs))
    )


def compute_mode_or_median(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[str, float]]:
    """Return the exact ``mode`` of low-cardinality columns and ``median`` of the rest, omitting all-missing columns."""
    if not columns:
        return {}
    counts_df = checkpoint(
        _count_values(
            _unpivot_with_missing_as_null(df, columns).filter("val IS NOT NULL")
        )
    )
    summary_df = counts_df.groupBy("feature").agg(
        F.expr("min(struct(-n, val)).val AS val"), F.expr("count(*) AS kinds")
    )
    modes = dict(
        summary_df.filter(f"kinds <= {MAX_DISCRETE_VALUES}").drop("kinds").collect()
    )
    medians = dict(
        _compute_medians(
            counts_df.filter(~F.col("feature").isin(list(modes)))
        ).collect()
    )
    return {
        name: (statistic, value)
        for statistic, values in (("mode", modes), ("median", medians))
        for name, value in values.items()
    }


def compute_approx_profile(
    df: DataFrame, columns: Sequence[str], sketch_bits: int = 14, accuracy: int = 2000
) -> DataFrame:
    """Compute an approximate profile in one scan, shuffling only sketches.

    The distinct count has a relative error of about 1%, and the median a relative rank error of ``1 / accuracy``.
    ``continuous`` is exact: it uses a small Theta sketch that counts up to 16 distinct values without error.
    """
    profile_df = (
        _unpivot_with_missing_as_null(df, columns)
        .filter("val IS NOT NULL")
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS n_present"),
            F.expr(
                f"theta_sketch_estimate(theta_sketch_agg(val, 4)) > {MAX_DISCRETE_VALUES} AS continuous"
            ),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(xxhash64(val), {sketch_bits})) AS approx_distinct"
            ),
            F.expr(f"approx_percentile(val, 0.5, {accuracy}) AS approx_median"),
        )
    )
    return add_missing_feature_rows(profile_df, columns).fillna(
        {"n_present": 0, "continuous": False, "approx_distinct": 0}
    )


def compute_mean_drift(
    df: DataFrame, columns: Sequence[str], order: str, early_fraction: float = 0.5
) -> DataFrame:
    """Compute each column's mean of finite values in the early and late rows, and the late-to-early ratio ``coef``.

    The early rows are the first ``floor(n * early_fraction)`` when sorted by the unique numeric column ``order``.
    """
    sort_keys_df = df.selectExpr(f"{quoted(order)} AS place", "1 AS n")
    rank_expr = f"floor(n_total * {double(early_fraction)})"
    cutoffs = get_values_at_ranks(
        Slices.fit(sort_keys_df, "place").assign(sort_keys_df), [], "place", [rank_expr]
    ).collect()
    is_early = F.col(quoted(order)) <= cutoffs[0].place if cutoffs else F.lit(False)
    means_df = (
        unpivot_columns(df.withColumn("_early", is_early), columns, keep=["_early"])
        .filter(is_finite("val"))
        .groupBy("feature")
        .agg(
            F.expr("avg(val) FILTER (WHERE _early) AS early_mean"),
            F.expr("avg(val) FILTER (WHERE NOT _early) AS late_mean"),
        )
    )
    return add_missing_feature_rows(means_df, columns).selectExpr(
        "*", "try_divide(late_mean, early_mean) AS coef"
    )
