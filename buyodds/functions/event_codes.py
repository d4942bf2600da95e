"""Validate and parse ``module-page-action`` event codes, which have one numeric token per level."""

from buyodds.functions.literals import text

LEVELS = (1, 2, 3)
LEVEL_COLUMNS = ("l1", "l2", "l3")
TOKENS_PER_LEVEL = 4400

# Matches 0..4399 in ASCII digits, with any number of leading zeros.
TOKEN_PATTERN = "0*(?:4[0-3][0-9]{2}|[1-3][0-9]{3}|[0-9]{1,3})"
_CODE_PATTERN = rf"\A{TOKEN_PATTERN}-{TOKEN_PATTERN}-{TOKEN_PATTERN}(?:-|\z)"


def is_valid_code(code: str) -> str:
    """Check whether the code starts with three valid tokens. Extra segments are ignored."""
    return f"({code} RLIKE {text(_CODE_PATTERN)})"


def code_status(code: str) -> str:
    """Classify a code as ``valid``, ``no_code``, ``short`` (fewer than three segments) or ``bad_token``."""
    return f"""CASE WHEN {code} IS NULL THEN 'no_code'
                    WHEN {is_valid_code(code)} THEN 'valid'
                    WHEN size(split({code}, '-', 3)) < 3 THEN 'short'
                    ELSE 'bad_token' END"""


def code_token(code: str, level: int) -> str:
    """Extract the token at the given level from a valid code."""
    return f"try_cast(substring_index(substring_index({code}, '-', {level}), '-', -1) AS int)"


def count_feature_name(level: str, token: str, prefix: str = "") -> str:
    """Build a token's count feature name, such as ``l2_17``. Including the level avoids collisions across levels."""
    return f"concat({text(prefix + 'l')}, {level}, '_', {token})"
