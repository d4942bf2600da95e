"""Token counts over a stream of events."""

from pyspark.sql import DataFrame

from buyodds.operators.events import get_invalid_events, token_counts, get_valid_events
from buyodds.sources.batch_log import TableSpec, sum_by_key, upsert_by_key
from buyodds.streaming.live_table import LiveTable

TOKEN_COUNTS = TableSpec(
    "usrid bigint, lvl int, token int, n bigint",
    sum_by_key(["usrid", "lvl", "token"], "n"),
)


class UserCounts(LiveTable):
    """Event counts per user, level and token. Invalid events are quarantined in a separate table.

    User keys never expire, so their counts would outgrow a state store. Instead, each micro-batch logs its partial
    counts, which are summed on read.
    """

    name = "user_counts"
    tables = {
        "counts": TOKEN_COUNTS,
        "invalid_events": TableSpec(
            "seq bigint, usrid bigint, evt_lbl string, status string"
        ),
    }

    def changes(self, batch_df: DataFrame, batch_no: int) -> dict[str, DataFrame]:
        counts_df = token_counts(get_valid_events(batch_df), log_rows=batch_df.count())
        return {"counts": counts_df, "invalid_events": get_invalid_events(batch_df)}

    def current(self) -> DataFrame:
        return self.log.read("counts")


class DailyCounts(LiveTable):
    """Event counts per ``event_time`` date, level and token. Late events update the counts for their event date.

    The state store holds at most 13,200 counters per date, so old dates never need to be evicted.
    """

    name = "daily_counts"
    tables = {
        "counts": TableSpec(
            "event_date date, lvl int, token int, n bigint, batch_no bigint",
            upsert_by_key(["event_date", "lvl", "token"], "batch_no"),
        )
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = (
            get_valid_events(stream_df)
            .filter("event_time IS NOT NULL")
            .selectExpr("*", "date(event_time) AS event_date")
        )
        return token_counts(events_df, ["event_date"])

    def changes(self, batch_df: DataFrame, batch_no: int) -> dict[str, DataFrame]:
        return {"counts": batch_df.selectExpr("*", f"{batch_no}L AS batch_no")}

    def current(self) -> DataFrame:
        return self.log.read("counts").drop("batch_no")
