"""Test helpers for computing independent reference results and comparing outputs."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to a pandas DataFrame."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as deterministically sorted tuples, with double columns last in the sort key."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_columns = sorted(
        range(table.num_columns), key=lambda i: "double" in str(table.schema[i].type)
    )
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        records, key=lambda record: [_sort_key(record[i]) for i in sort_columns]
    )


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if value is None or value != value:
        return 0, str(value)
    return 1, value


def _is_close(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return False


def _get_column_types(table: pa.Table) -> list[tuple]:
    def normalise_type(dtype: pa.DataType):
        return [dtype.value_type] if pa.types.is_list(dtype) else dtype

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(labels, scores) -> float:
    """Compute AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def read_text_files(path: str, separator: str = ",") -> pd.DataFrame:
    """Read all CSV files in a directory without using Spark."""
    parts = sorted(Path(path).glob("*.csv"))
    return pd.concat(
        [
            pd.read_csv(part, sep=separator, float_precision="round_trip")
            for part in parts
        ]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily set Spark config options. On exit they revert to their defaults, not their previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
