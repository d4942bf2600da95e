"""Confusion matrices over a stream of labeled predictions."""

from pyspark.sql import DataFrame

from buyodds.operators.thresholds import (
    build_confusion_table,
    build_threshold_histogram,
)
from buyodds.sources.batch_log import TableSpec, upsert_by_key
from buyodds.streaming.live_table import LiveTable

_GROUP_COLUMNS = ("run_name", "model")


class ThresholdMonitor(LiveTable):
    """Confusion matrices at 99 thresholds for a stream of ``(run_name, model, label, score)`` rows.

    The state store holds 100 pairs of positive and negative counts per model run.
    """

    name = "threshold_monitor"
    tables = {
        "histogram": TableSpec(
            "run_name string, model string, passed int, pos bigint, neg bigint, batch_no bigint",
            upsert_by_key([*_GROUP_COLUMNS, "passed"], "batch_no"),
        )
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return build_threshold_histogram(stream_df, _GROUP_COLUMNS)

    def changes(self, batch_df: DataFrame, batch_no: int) -> dict[str, DataFrame]:
        return {"histogram": batch_df.selectExpr("*", f"{batch_no}L AS batch_no")}

    def current(self) -> DataFrame:
        return build_confusion_table(self.log.read("histogram"), _GROUP_COLUMNS)
