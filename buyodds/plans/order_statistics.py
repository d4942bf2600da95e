"""Column profiling jobs for the order table."""

from pyspark.sql import DataFrame, SparkSession

from buyodds.operators import profile
from buyodds.operators.columns import get_columns_of_type
from buyodds.sources.tables import read_table, read_tables


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each finite value in ``label``, ``target`` and every numeric feature."""
    orders_df = read_table(spark, data_dir, "order_features")
    return profile.count_numeric_values(
        orders_df, ["label", "target", *get_columns_of_type(orders_df, "double")]
    )


def text_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each value in the string columns, and flag whether it has a code mapping."""
    orders_df, code_mappings_df = read_tables(
        spark, data_dir, "order_features", "value_codes"
    )
    lookup_df = code_mappings_df.selectExpr(
        "col_name AS feature", "raw_value AS val", "new_code"
    )
    counts_df = profile.count_string_values(
        orders_df, get_columns_of_type(orders_df, "string")
    )
    return counts_df.join(lookup_df, ["feature", "val"], "left").selectExpr(
        "feature", "val", "n", "new_code IS NOT NULL AS mapped"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact coverage, distinct count, median and mode of each numeric feature."""
    orders_df = read_table(spark, data_dir, "order_features")
    return profile.compute_exact_profile(
        orders_df, get_columns_of_type(orders_df, "double")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile very large tables in a single scan, using approximate distinct counts and medians."""
    orders_df = read_table(spark, data_dir, "order_features")
    return profile.compute_approx_profile(
        orders_df, get_columns_of_type(orders_df, "double")
    )


def feature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift by comparing each numeric feature's mean in the later and earlier halves of the orders."""
    orders_df = read_table(spark, data_dir, "order_features")
    return profile.compute_mean_drift(
        orders_df, get_columns_of_type(orders_df, "double"), order="order_id"
    )
