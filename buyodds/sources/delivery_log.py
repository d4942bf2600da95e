"""Incremental ingestion of delivered files that applies each line exactly once, regardless of how its file arrives.

Progress is tracked per line, not just per file: the log stores each file's ingested line count, its last line and a
bitmap of ingested lines. Append-only files can therefore be resumed with a simple filter. The bitmap is checked only
for files with gaps in their ingested line numbers.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.operators.lookup import Lookup
from buyodds.runtime import checkpoint
from buyodds.sources.batch_log import BatchLog, TableUpdate, TableSpec
from buyodds.sources.deliveries import FileFormatSpec, parse_lines

_LINE_COLUMNS = ("file_name", "line_no", "line_text")
_WORD = "shiftright(line_no, 6) AS word"
_BIT = "shiftleft(1L, int(line_no & 63))"


def _merge_file_stats(files: DataFrame) -> DataFrame:
    return files.groupBy("file_name").agg(
        F.expr("max(header) AS header"),
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("max(last) AS last"),
    )


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy("file_name", "word").agg(F.expr("bit_or(bits) AS bits"))


QUARANTINE_TABLE = TableSpec(
    "file_name string, line_no bigint, reason string, line_text string"
)
_INTERNAL_TABLES = {
    "files": TableSpec(
        "file_name string, header string, n_lines bigint, last struct<line_no bigint, line_text string>",
        _merge_file_stats,
    ),
    "taken": TableSpec("file_name string, word bigint, bits bigint", _merge_bitmaps),
    "quarantine": QUARANTINE_TABLE,
}


class DeliveryLog(BatchLog):
    """A batch log of the caller's tables, plus ingestion state and a ``quarantine`` table for invalid lines."""

    def __init__(self, spark: SparkSession, root: str, **tables: TableSpec):
        super().__init__(spark, root, tables | _INTERNAL_TABLES)

    def take_in(
        self,
        lines: DataFrame,
        kind: FileFormatSpec,
        build_updates: Callable[[DataFrame], Mapping[str, TableUpdate]],
    ) -> None:
        """Parse new lines and commit the table updates that ``build_updates`` derives from the accepted rows.

        Quarantined lines are retried when the missing data arrives: their header, or the rest of a truncated last
        line. A truncated line that was already accepted cannot be rolled back, so the job fails in that case.
        """
        to_parse_df = new_df = lines.select(*_LINE_COLUMNS)
        if self.has("files"):
            files = Lookup.measure(checkpoint(self.read("files")))
            unseen_df = checkpoint(self._unseen(new_df, files))
            if unseen_df.isEmpty():
                return
            new_df = unseen_df.filter("NOT completed").select(*_LINE_COLUMNS)
            to_parse_df = self._with_earlier_lines(unseen_df, files)
        parsed = parse_lines(to_parse_df, kind)
        stats_exprs = (
            "if(line_no = 1, line_text, NULL) AS header",
            "struct(line_no, line_text) AS last",
        )
        self.commit(
            self.next_batch(),
            files=_merge_file_stats(
                to_parse_df.selectExpr("file_name", *stats_exprs).unionByName(
                    new_df.selectExpr("file_name", "1L AS n_lines"),
                    allowMissingColumns=True,
                )
            ),
            taken=_merge_bitmaps(
                new_df.selectExpr("file_name", _WORD, f"{_BIT} AS bits")
            ),
            quarantine=parsed.rejected,
            **build_updates(parsed.accepted),
        )

    def _unseen(self, lines: DataFrame, files: Lookup) -> DataFrame:
        """Return lines not yet ingested, plus last lines extended since ingestion (flagged as ``completed``)."""
        is_extended = r"""line_no = last.line_no AND startswith(line_text, last.line_text)
                     AND line_text NOT IN (last.line_text, last.line_text || '\r')"""
        candidates_df = (
            files.join(lines, ["file_name"], "left")
            .selectExpr("*", f"({is_extended}) IS TRUE AS completed", _WORD)
            .filter(
                "completed OR (n_lines = last.line_no AND line_no <= n_lines) IS NOT TRUE"
            )
        )
        bitmaps_df = files.part("n_lines != last.line_no", "file_name").join(
            self.read("taken"), ["file_name"], "inner"
        )
        return (
            candidates_df.join(bitmaps_df, ["file_name", "word"], "left")
            .filter(f"completed OR nvl(bits, 0) & {_BIT} = 0")
            .selectExpr(
                *_LINE_COLUMNS,
                "completed",
                "if(completed, last.line_text, NULL) AS earlier_text",
            )
        )

    def _with_earlier_lines(self, unseen_df: DataFrame, files: Lookup) -> DataFrame:
        """Union unseen lines with their stored headers and any quarantined lines whose header has now arrived."""
        quarantine_df = self.read("quarantine")
        new_headers_df = unseen_df.filter("line_no = 1")
        truncated_df = unseen_df.filter("completed AND line_no > 1").withColumn(
            "line_text", F.col("earlier_text")
        )
        if line := truncated_df.join(
            quarantine_df, list(_LINE_COLUMNS), "left_anti"
        ).first():
            raise ValueError(
                f"Line {line.line_no} of {line.file_name} was accepted before it was whole; start anew"
            )
        stored_headers_df = (
            files.table.filter("header IS NOT NULL")
            .join(unseen_df.select("file_name").distinct(), "file_name")
            .join(new_headers_df, "file_name", "left_anti")
        )
        retry_df = Lookup.measure(new_headers_df.select("file_name")).join(
            quarantine_df.filter("reason = 'no_header'"), ["file_name"], "inner"
        )
        return (
            unseen_df.select(*_LINE_COLUMNS)
            .union(stored_headers_df.selectExpr("file_name", "1L", "header"))
            .union(retry_df.select(*_LINE_COLUMNS))
        )
