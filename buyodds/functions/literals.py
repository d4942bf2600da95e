"""Render column names and Python values as SQL identifiers and literals."""

import json
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return a double literal for ``value`` without loss of precision."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return an escaped string literal. Dollar signs are escaped to prevent Spark's ``${name}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def typed_array(exprs: Iterable[str], element_type: str) -> str:
    """Build an array of expressions, cast so that it has the right element type even when empty."""
    return f"CAST(array({', '.join(exprs)}) AS array<{element_type}>)"


def array_literal(values: list, data_type: str) -> str:
    """Render a large, possibly nested numeric array as JSON, which Spark parses once and folds into one literal."""
    return f"from_json('{json.dumps(values)}', '{data_type}')"
