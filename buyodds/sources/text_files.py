"""Read text files in parallel input splits while preserving line order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.functions.literals import quoted, text
from buyodds.functions.missing import NULL_STRINGS
from buyodds.operators.lookup import Lookup
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.schemas import SchemaError
from buyodds.sources.storage import literal_glob

_MALFORMED_LINE_COL = "_misshapen_line"
# Source position of each row. Row IDs are consecutive within an input split.
_POSITION_COLUMNS = {
    "_path": "_metadata.file_path",
    "_split": "_metadata.file_block_start",
    "_row_id": "monotonically_increasing_id()",
}


def _with_position_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _POSITION_COLUMNS.items())
    )


def _stored(df: DataFrame) -> DataFrame:
    return OutputFolder(df.sparkSession).write_table("lines", df)


def _with_line_numbers(df: DataFrame, per_file: bool) -> DataFrame:
    """Add a 1-based ``_line_no``, per file or across all files, to a materialized DataFrame with position columns.

    Only the per-split row counts need to be sorted.
    """
    window_spec = (
        "PARTITION BY _path ORDER BY _split" if per_file else "ORDER BY _path, _split"
    )
    offsets_df = (
        df.groupBy("_path", "_split")
        .agg(F.expr("count(*) AS n"), F.expr("max(_row_id) AS last_id"))
        .selectExpr(
            "_path", "_split", f"sum(n) OVER ({window_spec}) - last_id AS _shift"
        )
    )
    joined_df = Lookup.measure(offsets_df).join(df, ["_path", "_split"], "inner")
    return joined_df.selectExpr("* EXCEPT (_shift)", "_row_id + _shift AS _line_no")


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<delivery>/<file>.csv`` as ``(file_name, line_no, line_text)`` without trimming lines."""
    lines_df = spark.read.text(f"{literal_glob(folder)}/*/*.csv", lineSep="\n")
    return _with_line_numbers(
        _stored(_with_position_columns(lines_df)), per_file=True
    ).selectExpr(
        "url_decode(replace(substring_index(_path, '/', -2), '+', '%2B')) AS file_name",
        "_line_no AS line_no",
        "value AS line_text",
    )


def read_tsv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    key: str,
    default_type: str = "string",
) -> DataFrame:
    """Read a UTF-8 TSV file with a header, or a directory of part files, into a typed DataFrame.

    Column names are lowercased. Columns are cast according to ``types``, falling back to ``default_type``. Missing
    values listed in ``NULL_STRINGS`` become null, except in the ``key`` column. Any other value that cannot be cast,
    or a line with the wrong number of fields, raises a ``SchemaError`` that includes the line. Logs without a ``seq``
    column use the line number instead. The input is parsed once: validation errors are recorded as the typed rows
    are written to shared storage, and all downstream steps read that copy.
    """
    options = {
        "sep": "\t",
        "header": True,
        "quote": "",
        "enforceSchema": False,
        "columnPruning": False,
    }
    names = {
        name: name.lower()
        for name in spark.read.options(**options).csv(literal_glob(path)).columns
    }
    raw_cols = [quoted(name) for name in names]
    reader = spark.read.schema(
        ", ".join(f"{raw_col} string" for raw_col in [*raw_cols, _MALFORMED_LINE_COL])
    )
    raw_df = reader.options(
        **options, columnNameOfCorruptRecord=_MALFORMED_LINE_COL
    ).csv(literal_glob(path))
    columns = []
    error_cases = [
        f"WHEN {_MALFORMED_LINE_COL} IS NOT NULL THEN 'that does not have {len(names)} fields'"
    ]
    if needs_seq := "seq" in types and "seq" not in names.values():
        raw_df = _with_position_columns(raw_df)
        columns = list(_POSITION_COLUMNS)

    for raw_col, name in zip(raw_cols, names.values(), strict=True):
        data_type = types.get(name, default_type)
        # pandas exports integers as floats (1.0) when the column contains missing values.
        int_expr = f"if(endswith({raw_col}, '.0'), left({raw_col}, length({raw_col}) - 2), {raw_col})"
        cast_expr = f"try_cast({int_expr if data_type in ('int', 'bigint') else raw_col} AS {data_type})"
        requires_value = (
            "true"
            if name == key
            else f"{raw_col} NOT IN ({', '.join(map(text, NULL_STRINGS))})"
        )
        error_cases.append(
            f"WHEN {cast_expr} IS NULL AND {requires_value} THEN {text(f'without a usable {name} ({data_type})')}"
        )
        columns.append(f"{cast_expr} AS {quoted(name)}")

    line_expr = rf"left(nvl({_MALFORMED_LINE_COL}, array_join(array({', '.join(raw_cols)}), '\t', '')), 200)"
    validated_df = raw_df.selectExpr("*", f"CASE {' '.join(error_cases)} END AS _fault")
    # Store errors in a column: after an Observation, Spark cannot serialize a model with a training summary for tasks.
    staged_df = _stored(
        validated_df.selectExpr(
            *columns,
            f"if(_fault IS NULL, NULL, concat(_fault, ': ', {line_expr})) AS _fault",
        )
    )
    [(error_count, sample_error)] = staged_df.selectExpr(
        "count(_fault)", "min(_fault)"
    ).collect()
    if error_count:
        raise SchemaError(
            f"{path} has {error_count} bad line(s), such as one {sample_error}"
        )
    typed_df = staged_df.drop("_fault")
    if needs_seq:
        return _with_line_numbers(typed_df, per_file=False).selectExpr(
            "_line_no AS seq", *map(quoted, names.values())
        )
    return typed_df
