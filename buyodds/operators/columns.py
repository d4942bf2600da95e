"""Select, rename and reshape the columns of a feature table. All operators are simple projections."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from buyodds.functions.literals import typed_array, quoted, text

_NAME_MATCHERS = {
    "all": lambda name, patterns: True,
    "prefix": lambda name, patterns: name.startswith(tuple(patterns)),
    "suffix": lambda name, patterns: name.endswith(tuple(patterns)),
    "contains": lambda name, patterns: any(pattern in name for pattern in patterns),
}


def get_columns_of_type(df: DataFrame, data_type: str) -> list[str]:
    """Return the names of the columns of a given type, such as ``double`` or ``string``, in schema order."""
    return [name for name, dtype in df.dtypes if dtype == data_type]


def match_column_names(
    names: Iterable[str], mode: str, patterns: Sequence[str] = ()
) -> list[str]:
    """Return the names matching any literal pattern. ``mode`` is ``all``, ``prefix``, ``suffix`` or ``contains``."""
    if mode not in _NAME_MATCHERS:
        raise ValueError(
            f"Unknown mode {mode!r}; choose from {', '.join(_NAME_MATCHERS)}"
        )
    return [name for name in names if _NAME_MATCHERS[mode](name, patterns)]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order. Dots and spaces in names are treated literally."""
    return df.selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises on an unknown name, which is usually a typo."""
    to_drop = set(names)
    if unknown := to_drop.difference(df.columns):
        raise ValueError(
            f"Cannot drop columns that do not exist: {', '.join(sorted(unknown))}"
        )
    return select_columns(df, (name for name in df.columns if name not in to_drop))


def select_by_name(
    df: DataFrame,
    names: Sequence[str] = (),
    prefixes: Sequence[str] = (),
    suffixes: Sequence[str] = (),
    substrings: Sequence[str] = (),
    excluded_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Select columns by name or pattern, in schema order, omitting any that have an excluded prefix."""
    selected = {
        *names,
        *match_column_names(df.columns, "prefix", prefixes),
        *match_column_names(df.columns, "suffix", suffixes),
        *match_column_names(df.columns, "contains", substrings),
    }.difference(match_column_names(df.columns, "prefix", excluded_prefixes))
    return select_columns(df, (name for name in df.columns if name in selected))


def prefix_columns(
    df: DataFrame, prefix: str, unchanged: Sequence[str] = ()
) -> DataFrame:
    """Mark generated columns by adding ``prefix`` to every column name except those in ``unchanged``."""
    return df.toDF(
        *(name if name in unchanged else prefix + name for name in df.columns)
    )


def align_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match ``schema``, adding missing columns as null and dropping extra ones."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name in existing_cols else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in schema
        )
    )


def align_features(
    df: DataFrame, keep: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns unchanged, then ``feature_cols`` as doubles, adding missing features as null."""
    fields = [
        *(df.schema[name] for name in keep),
        *(StructField(name, DoubleType()) for name in feature_cols),
    ]
    return align_schema(df, StructType(fields))


def pack_columns(
    df: DataFrame, key_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Pack feature names and values into arrays, so the schema is always ``(*key_cols, features, vals)``."""
    return df.selectExpr(
        *map(quoted, key_cols),
        f"{typed_array(map(text, feature_cols), 'string')} AS features",
        f"{typed_array(map(quoted, feature_cols), 'double')} AS vals",
    )


def unpack_columns(
    df: DataFrame, element_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Expand each array column in ``element_names`` into one named column per element, preserving column order."""
    exprs = []
    for column in df.columns:
        if column in element_names:
            exprs += [
                f"{quoted(column)}[{idx}] AS {quoted(name)}"
                for idx, name in enumerate(element_names[column])
            ]
        else:
            exprs.append(quoted(column))
    return df.selectExpr(*exprs)


def unpivot_columns(
    df: DataFrame,
    names: Sequence[str],
    keep: Sequence[str] = (),
    data_type: str = "double",
) -> DataFrame:
    """Unpivot to long format ``(*keep, feature, val)`` so that one aggregation can cover any number of columns."""
    id_cols = [quoted(name) for name in keep]
    exploded_df = df.selectExpr(
        *id_cols,
        f"posexplode({typed_array(map(quoted, names), data_type)}) AS (_place, val)",
    )
    return exploded_df.selectExpr(
        *id_cols, f"{typed_array(map(text, names), 'string')}[_place] AS feature", "val"
    )
