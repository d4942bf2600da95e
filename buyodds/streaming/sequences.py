"""Maintain each user's most recent events and model score from a stream that may arrive out of order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from buyodds.models.neural.network import Network
from buyodds.models.neural.scoring import score_with_network
from buyodds.operators.events import get_valid_events
from buyodds.operators.sequences import (
    build_sequence_state,
    merge_tails,
    pad_recent_events,
)
from buyodds.sources.batch_log import BatchLog, TableUpdate, TableSpec, upsert_by_key
from buyodds.sources.outputs import OutputFolder
from buyodds.streaming.live_table import LiveTable

# Number of user buckets the state is partitioned into. Each batch reads only the buckets containing its users.
USER_BUCKETS = 16


def build_tails_table(
    order_schema: str = "seq bigint", buckets: int = USER_BUCKETS
) -> TableSpec:
    """Build the table spec for ``build_sequence_state`` output, given the schema of the event ordering columns."""
    event_type = f"struct<{order_schema}, l1 int, l2 int, l3 int>"
    return TableSpec(
        f"usrid bigint, n_events bigint, recent array<{event_type}>",
        merge_tails,
        "usrid",
        buckets,
    )


def merge_event_tails(log: BatchLog, updates_df: DataFrame) -> DataFrame:
    """Merge new sequence state with the log's ``tails`` table, returning only the users with new events."""
    return merge_tails(
        log.read("tails", only=updates_df.select("usrid")).unionByName(updates_df)
    )


def _to_padded_sequences(state_df: DataFrame) -> DataFrame:
    return pad_recent_events(
        state_df.selectExpr("usrid", "n_events", "recent[0].seq AS last_seq", "recent")
    )


class RecentSequences(LiveTable):
    """Maintains each user's event count, maximum ``seq`` and three padded token sequences.

    Each micro-batch is reduced to 40 events per user before the shuffle, which per-key streaming state cannot do.
    """

    name = "recent_sequences"
    tables = {"tails": build_tails_table()}

    def changes(self, batch_df: DataFrame, batch_no: int) -> dict[str, DataFrame]:
        return {"tails": build_sequence_state(get_valid_events(batch_df))}

    def current(self) -> DataFrame:
        return _to_padded_sequences(self.log.read("tails"))


class NetworkScores(LiveTable):
    """Maintains a sequence network score for each distinct user in ``users``, updated when they have new events.

    The user table is written with the first batch. Later batches read only the ``users`` and ``tails`` buckets
    that contain their users.
    """

    name = "live_scores"

    def __init__(
        self,
        folder: OutputFolder,
        network: Network,
        users: DataFrame,
        buckets: int = USER_BUCKETS,
    ):
        scores_schema = "usrid bigint, last_seq bigint, rst double, batch_no bigint"
        self.tables = {
            "users": TableSpec(
                "usrid bigint", lambda df: df.distinct(), "usrid", buckets
            ),
            "tails": build_tails_table(buckets=buckets),
            "scores": TableSpec(scores_schema, upsert_by_key(["usrid"], "batch_no")),
        }
        super().__init__(folder)
        self.score = score_with_network(network)
        self.users = users

    def changes(self, batch_df: DataFrame, batch_no: int) -> dict[str, TableUpdate]:
        def compute_scores(written: Mapping[str, DataFrame]) -> DataFrame:
            updates_df = written["tails"]
            users_df = (
                written["users"]
                if "users" in written
                else self.log.read("users", only=updates_df.select("usrid"))
            )
            sequences_df = _to_padded_sequences(
                merge_event_tails(self.log, updates_df).join(
                    users_df, "usrid", "left_semi"
                )
            )
            scored_df = sequences_df.withColumn("rst", self.score)
            return scored_df.selectExpr(
                "usrid", "last_seq", "rst", f"{batch_no}L AS batch_no"
            )

        initial_load = {} if self.log.has("users") else {"users": self.users}
        return {
            "tails": build_sequence_state(get_valid_events(batch_df)),
            "scores": compute_scores,
            **initial_load,
        }

    def current(self) -> DataFrame:
        return self.log.read("scores").drop("batch_no")
