"""Parse delivered TSV files into typed rows, recording a rejection reason for each invalid line."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from buyodds.functions.event_codes import LEVELS, code_token, is_valid_code
from buyodds.functions.literals import typed_array, text
from buyodds.functions.missing import NULL_STRINGS
from buyodds.operators.lookup import Lookup
from buyodds.runtime import checkpoint
from buyodds.sources.schemas import ATTRIBUTES

# Accepted formats for user IDs and decimal numbers in delivered files.
_USER_ID_PATTERN = r"\A[0-9]{1,18}\z"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ATTRIBUTE_PATTERN = f"(?:{'|'.join([_NUMBER_PATTERN, *NULL_STRINGS])})"
_ATTRIBUTES_PATTERN = rf"\A{_ATTRIBUTE_PATTERN}(?:\t{_ATTRIBUTE_PATTERN})*\z"


@dataclass(frozen=True)
class FileFormatSpec:
    """Parsing and validation rules for one type of delivered file.

    ``fields`` lists the required header names other than USRID. ``columns`` are SQL expressions over ``cells``,
    the array of a line's values for those fields. ``is_valid`` is a SQL predicate over ``cells`` and ``columns``.
    """

    suffix: str
    fields: tuple[str, ...]
    is_valid: str
    invalid_reason: str
    columns: tuple[str, ...]
    column_types: str

    @property
    def schema(self) -> str:
        """The schema of the accepted rows."""
        return f"file_name string, line_no bigint, usrid bigint, {self.column_types}"


ATTRIBUTE_FILE_SPEC = FileFormatSpec(
    suffix="_agg.csv",
    fields=tuple(name.upper() for name in ATTRIBUTES),
    is_valid=rf"""array_join(cells, '\t') RLIKE {text(_ATTRIBUTES_PATTERN)}
                  AND arrays_overlap(attributes, array(double('inf'), double('-inf'))) IS NOT TRUE""",
    invalid_reason="bad_number",
    columns=(
        "transform(cells, cell -> nanvl(try_cast(cell AS double), NULL)) AS attributes",
    ),
    column_types="attributes array<double>",
)
LOG_FILE_SPEC = FileFormatSpec(
    suffix="_log.csv",
    fields=("EVT_LBL",),
    is_valid=is_valid_code("cells[0]"),
    invalid_reason="bad_code",
    columns=tuple(f"{code_token('cells[0]', level)} AS l{level}" for level in LEVELS),
    column_types="l1 int, l2 int, l3 int",
)
LABEL_FILE_SPEC = FileFormatSpec(
    suffix="_flg.csv",
    fields=("FLAG",),
    is_valid="cells[0] IN ('0', '1')",
    invalid_reason="bad_flag",
    columns=("try_cast(cells[0] AS int) AS flag",),
    column_types="flag int",
)
FILE_SPECS = (ATTRIBUTE_FILE_SPEC, LABEL_FILE_SPEC, LOG_FILE_SPEC)


@dataclass(frozen=True)
class ParsedLines:
    """Accepted typed rows, and rejected non-empty lines as ``(file_name, line_no, reason, line_text)``."""

    accepted: DataFrame
    rejected: DataFrame


def filter_file_lines(
    lines: DataFrame, kind: FileFormatSpec, side: str | None = None
) -> DataFrame:
    """Filter lines to one file type and, optionally, to the ``train`` or ``test`` split."""
    suffix = f"/{side}{kind.suffix}" if side else kind.suffix
    return lines.filter(f"endswith(file_name, {text(suffix)})")


def _parse_headers(lines: DataFrame, kind: FileFormatSpec) -> DataFrame:
    """Parse each file's header into its field count and the 1-based position of each required field, or null."""

    def position_expr(name: str) -> str:
        return f"int(nullif(array_position(names, {text(name)}), 0))"

    headers_df = lines.filter("line_no = 1").selectExpr(
        "file_name", r"split(regexp_replace(line, '\\A\uFEFF', ''), '\t') AS names"
    )
    return headers_df.selectExpr(
        "file_name",
        "size(names) AS n_fields",
        f"{position_expr('USRID')} AS user_place",
        f"{typed_array(map(position_expr, kind.fields), 'int')} AS places",
        "user_place IS NOT NULL AND forall(places, place -> place IS NOT NULL) AS header_fits",
    )


def parse_lines(lines: DataFrame, kind: FileFormatSpec) -> ParsedLines:
    """Parse and validate each line against its file's header, so column order may differ between files.

    Only header metadata moves between executors. Lines are not shuffled, so one huge file does not cause skew.
    """
    lines = lines.selectExpr(
        "file_name",
        "line_no",
        r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text) AS line",
    )
    data_df = lines.filter("line_no > 1 AND line != ''").selectExpr(
        "*", r"split(line, '\t') AS fields"
    )
    joined_df = Lookup.measure(checkpoint(_parse_headers(lines, kind))).join(
        data_df, ["file_name"], "left"
    )
    cell_exprs = ", ".join(
        f"try_element_at(fields, places[{index}])" for index in range(len(kind.fields))
    )
    reason_expr = f"""CASE WHEN header_fits IS NULL THEN 'no_header'
                      WHEN NOT header_fits THEN 'bad_header'
                      WHEN size(fields) != n_fields THEN 'field_count'
                      WHEN NOT user_cell RLIKE {text(_USER_ID_PATTERN)} THEN 'bad_user'
                      WHEN ({kind.is_valid}) IS NOT TRUE THEN {text(kind.invalid_reason)} END"""
    parsed_df = checkpoint(
        joined_df.selectExpr(
            "*",
            "try_element_at(fields, user_place) AS user_cell",
            f"array({cell_exprs}) AS cells",
        )
        .selectExpr("*", "try_cast(user_cell AS bigint) AS usrid", *kind.columns)
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            *StructType.fromDDL(kind.schema).names,
            "reason",
            "if(reason IS NULL, NULL, line) AS line_text",
        )
    )
    return ParsedLines(
        accepted=parsed_df.filter("reason IS NULL").drop("reason", "line_text"),
        rejected=parsed_df.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line_text"
        ),
    )
