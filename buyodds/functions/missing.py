"""SQL expressions for handling missing numeric values: null, NaN, infinity and sentinels."""

from buyodds.functions.literals import double

# Strings that represent a missing value in text files.
NULL_STRINGS = ("", "NA", "NaN", "null")
SENTINEL = -1.0


def is_finite(value: str) -> str:
    """Check whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def finite_or_default(value: str, default: float) -> str:
    """Replace null, NaN and infinite values with ``default``."""
    return f"if({is_finite(value)}, {value}, {double(default)})"


def null_if_missing(value: str, sentinel: float = SENTINEL) -> str:
    """Replace NaN, infinite and sentinel values with null."""
    return f"if({is_finite(value)} AND {value} != {double(sentinel)}, {value}, NULL)"


def normalise_signed_zero(value: str) -> str:
    """Cast the value to double and normalise -0.0 to 0.0."""
    return f"(double({value}) + 0D)"
