"""Row-wise encoding of feature columns."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.functions.literals import double, quoted, text
from buyodds.functions.missing import (
    SENTINEL,
    finite_or_default,
    null_if_missing,
    normalise_signed_zero,
)
from buyodds.operators.columns import get_columns_of_type, drop_columns
from buyodds.operators.lookup import Lookup

UNMAPPED_CODE = 1

_COMBINERS = {
    "min": lambda values, sentinel: f"coalesce(array_min(array({', '.join(values)})), {sentinel})",
    "max": lambda values, sentinel: f"coalesce(array_max(array({', '.join(values)})), {sentinel})",
    "sum": lambda values, sentinel: " + ".join(
        f"coalesce({value}, 0D)" for value in values
    ),
}


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Set columns from SQL expressions in one projection. Existing columns keep their position; new ones go last."""
    column_exprs = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
    )


def replace_sentinel_with_null(df: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """Replace the sentinel, NaN and infinity with null in every double column."""
    return with_expressions(
        df,
        {
            name: null_if_missing(quoted(name), sentinel)
            for name in get_columns_of_type(df, "double")
        },
    )


def fill_constant(df: DataFrame, fill_value: float = SENTINEL) -> DataFrame:
    """Replace null, NaN and infinity with ``fill_value`` in every double column."""
    return with_expressions(
        df,
        {
            name: finite_or_default(quoted(name), fill_value)
            for name in get_columns_of_type(df, "double")
        },
    )


def combine_families(
    df: DataFrame,
    prefixes: Sequence[str],
    suffixes: Sequence[str],
    mode: str = "min",
    drop: bool = True,
    sentinel: float = SENTINEL,
) -> DataFrame:
    """Combine each family of ``<prefix><suffix>`` columns into ``<prefix>ttl`` using ``min``, ``max`` or ``sum``.

    Missing values are skipped. If all values in a row are missing, the sum is 0 and the minimum and maximum are the
    sentinel. Prefixes with no matching columns are ignored.
    """
    return combine_columns(
        df, get_family_columns(df.columns, prefixes, suffixes), mode, drop, sentinel
    )


def get_family_columns(
    columns: Collection[str], prefixes: Sequence[str], suffixes: Sequence[str]
) -> dict[str, list[str]]:
    """Map each ``<prefix>ttl`` column to its existing ``<prefix><suffix>`` source columns, omitting empty families."""
    families = {
        f"{prefix}ttl": [
            prefix + suffix for suffix in suffixes if prefix + suffix in columns
        ]
        for prefix in prefixes
    }
    return {
        total_col: member_cols
        for total_col, member_cols in families.items()
        if member_cols
    }


def combine_columns(
    df: DataFrame,
    families: Mapping[str, Sequence[str]],
    mode: str,
    drop: bool = True,
    sentinel: float = SENTINEL,
) -> DataFrame:
    """Combine columns like ``combine_families``, given an explicit mapping of output column to source columns."""
    combined_df = with_expressions(df, _build_total_exprs(families, mode, sentinel))
    source_cols = {name for member_cols in families.values() for name in member_cols}
    return (
        drop_columns(combined_df, source_cols - families.keys())
        if drop
        else combined_df
    )


def build_family_total_exprs(
    df: DataFrame,
    prefixes: Sequence[str],
    suffixes: Sequence[str],
    mode: str,
    sentinel: float = SENTINEL,
) -> dict[str, str]:
    """Return the SQL expressions for the columns that ``combine_families`` adds, keyed by column name."""
    return _build_total_exprs(
        get_family_columns(df.columns, prefixes, suffixes), mode, sentinel
    )


def _build_total_exprs(
    families: Mapping[str, Sequence[str]], mode: str, sentinel: float
) -> dict[str, str]:
    if mode not in _COMBINERS:
        raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(_COMBINERS)}")
    return {
        total_col: _COMBINERS[mode](
            [
                null_if_missing(f"double({quoted(name)})", sentinel)
                for name in member_cols
            ],
            double(sentinel),
        )
        for total_col, member_cols in families.items()
    }


def one_hot_encode(
    df: DataFrame,
    columns: Sequence[str],
    categories: Sequence[float | str],
    drop: bool = True,
) -> DataFrame:
    """Add a 0/1 column ``<column>_<category>`` per column and category. Unlisted or missing values give all zeros."""
    if not columns:
        raise ValueError("Name at least one column to encode")
    literals = {
        value: text(value) if isinstance(value, str) else double(value)
        for value in categories
    }
    indicator_exprs = {
        f"{name}_{value}": f"int({quoted(name)} <=> {literals[value]})"
        for name in columns
        for value in categories
    }
    encoded_df = with_expressions(df, indicator_exprs)
    return drop_columns(encoded_df, columns) if drop else encoded_df


def recode_column(
    df: DataFrame, column: str, mapping: Mapping, default_code: int = UNMAPPED_CODE
) -> DataFrame:
    """Recode a column of any type using a Python dictionary. Return ``df`` unchanged if the column does not exist."""
    if column not in df.columns:
        return df
    code_expr = F.lit(None)
    if mapping:
        map_expr = F.create_map(
            *(F.lit(item) for pair in mapping.items() for item in pair)
        )
        is_floating = dict(df.dtypes)[column] in ("float", "double")
        code_expr = F.try_element_at(
            map_expr,
            F.expr(
                normalise_signed_zero(quoted(column)) if is_floating else quoted(column)
            ),
        )
    return df.withColumn(column, F.coalesce(code_expr, F.lit(default_code)))


def recode_string_columns(
    df: DataFrame,
    mapping_table: DataFrame | Lookup,
    default_code: int = UNMAPPED_CODE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Recode ``columns`` (default: all string columns) using a ``(col_name, raw_value, new_code)`` lookup table.

    Values must match exactly. Unmatched values and nulls get ``default_code``.
    """
    lookup = (
        mapping_table
        if isinstance(mapping_table, Lookup)
        else Lookup.measure(mapping_table)
    )
    for name in get_columns_of_type(df, "string") if columns is None else columns:
        column_lookup = lookup.part(
            f"col_name = {text(name)}", "raw_value AS _raw", "new_code AS _code"
        )
        joined_df = column_lookup.join(
            df.selectExpr("*", f"string({quoted(name)}) AS _raw"), ["_raw"], "left"
        )
        df = with_expressions(
            joined_df, {name: f"coalesce(_code, {default_code})"}
        ).drop("_raw", "_code")
    return df
