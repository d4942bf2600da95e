"""Required columns for each input table. Extra columns are allowed."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from buyodds.functions.literals import quoted

# Attribute columns of delivered files, and the default attribute columns of the user tables.
ATTRIBUTES = tuple(f"v{number}" for number in range(1, 31))

_USER_COLUMNS = {"usrid": "bigint"}
_LOG_COLUMNS = {"seq": "bigint", "usrid": "bigint", "evt_lbl": "string"}
_WEIGHT_COLUMNS = {"tensor_name": "string", "row_no": "int", "weights": "array<double>"}

REQUIRED_COLUMNS = {
    "train_agg": _USER_COLUMNS,
    "test_agg": _USER_COLUMNS,
    "train_log": _LOG_COLUMNS,
    "test_log": _LOG_COLUMNS,
    "train_flg": {"usrid": "bigint", "flag": "int"},
    "delivery_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "order_features": {"order_id": "bigint", "label": "int", "target": "int"},
    "new_orders": {"order_id": "bigint"},
    "value_codes": {"col_name": "string", "raw_value": "string", "new_code": "int"},
    "scored_rows": {
        "usrid": "bigint",
        "run_name": "string",
        "label": "int",
        "net_score": "double",
        "tree_score": "double",
    },
    "net_weights": _WEIGHT_COLUMNS,
    "hybrid_weights": _WEIGHT_COLUMNS,
    "hybrid_features": {"feature": "string", "idx": "bigint"},
}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_CASTABLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": _INTEGER_TYPES | {"float", "decimal", "void"},
    "array<double>": {"array<float>"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def get_attribute_columns(users: DataFrame) -> tuple[str, ...]:
    """Return the ``v<number>`` columns in numeric order, followed by all other numeric columns except ``usrid``."""
    numbered = sorted(
        (name for name in users.columns if re.fullmatch("v[0-9]+", name)),
        key=lambda name: int(name[1:]),
    )
    numeric = (
        field.name for field in users.schema if isinstance(field.dataType, NumericType)
    )
    return *numbered, *(name for name in numeric if name not in ("usrid", *numbered))


def enforce_schema(
    df: DataFrame, required_columns: Mapping[str, str], table_name: str
) -> DataFrame:
    """Validate ``df`` against the required columns and cast compatible numeric columns to their expected types."""
    actual_types = dict(df.dtypes)
    errors, casts = [], {}
    for name, expected_type in required_columns.items():
        if name not in actual_types:
            errors.append(f"column {name} is absent")
        elif actual_types[name] == expected_type:
            continue
        elif actual_types[name].split("(")[0] in _CASTABLE_TYPES.get(expected_type, ()):
            casts[name] = df[quoted(name)].cast(expected_type)
        else:
            errors.append(
                f"column {name} is {actual_types[name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df
