"""Event log operators: tokenise event codes, count tokens and build the vocabulary that defines the count columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.functions.event_codes import (
    LEVELS,
    code_status,
    code_token,
    count_feature_name,
    is_valid_code,
)
from buyodds.runtime import get_num_grouping_tasks, create_small_dataframe
from buyodds.sources.outputs import OutputFolder

IS_VALID_EVENT = f"usrid IS NOT NULL AND {is_valid_code('evt_lbl')}"
_STATUS_EXPR = f"if(usrid IS NULL, 'no_user', {code_status('evt_lbl')})"


def split_codes(log_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add a ``status`` column and, for ``valid`` events, the tokens ``l1``, ``l2`` and ``l3``.

    With ``strict``, the query fails if a code is null or has fewer than three parts.
    """
    if strict:
        message_expr = (
            "concat('Event code is null or short: ', coalesce(evt_lbl, 'null'))"
        )
        log_df = log_df.filter(
            f"assert_true({code_status('evt_lbl')} NOT IN ('no_code', 'short'), {message_expr}) IS NULL"
        )
    token_exprs = (
        f"if(status = 'valid', {code_token('evt_lbl', level)}, NULL) AS l{level}"
        for level in LEVELS
    )
    return log_df.selectExpr("*", f"{_STATUS_EXPR} AS status").selectExpr(
        "*", *token_exprs
    )


def get_valid_events(log_df: DataFrame) -> DataFrame:
    """Return the events that have a user ID and a well-formed code, with the code replaced by its three tokens."""
    token_exprs = (f"{code_token('evt_lbl', level)} AS l{level}" for level in LEVELS)
    return log_df.filter(IS_VALID_EVENT).selectExpr("* EXCEPT (evt_lbl)", *token_exprs)


def get_invalid_events(log_df: DataFrame) -> DataFrame:
    """Return the events that ``get_valid_events`` filters out, as ``(seq, usrid, evt_lbl, status)``."""
    return log_df.filter(f"({IS_VALID_EVENT}) IS NOT TRUE").selectExpr(
        "seq", "usrid", "evt_lbl", f"{_STATUS_EXPR} AS status"
    )


def explode_event_tokens(
    events_df: DataFrame, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each valid event into three ``(*id_cols, lvl, token)`` rows so that one aggregation covers all levels."""
    stack_args = ", ".join(f"{level}, l{level}" for level in LEVELS)
    return events_df.selectExpr(
        *id_cols, f"stack({len(LEVELS)}, {stack_args}) AS (lvl, token)"
    )


def token_counts(
    events_df: DataFrame,
    key_cols: Sequence[str] = ("usrid",),
    log_rows: int | None = None,
) -> DataFrame:
    """Count events as ``n`` per key, level and token. Partial aggregation limits skew from high-volume users.

    For large logs, the number of tasks scales with the row count to keep per-task memory bounded. Pass ``log_rows``,
    the row count with or without invalid events, to avoid an extra scan.
    """
    if log_rows is None:
        log_rows = 0 if events_df.isStreaming else events_df.count()
    if not (num_tasks := get_num_grouping_tasks(events_df.sparkSession, log_rows)):
        return (
            explode_event_tokens(events_df, key_cols)
            .groupBy(*key_cols, "lvl", "token")
            .agg(F.expr("count(*) AS n"))
        )
    # Salt with the input partition ID so that a hot key stays spread across tasks until it is partially aggregated.
    salted_keys = [*key_cols, "_part"]
    salted_df = events_df.withColumn("_part", F.spark_partition_id()).repartition(
        num_tasks, *salted_keys
    )
    partial_counts_df = (
        explode_event_tokens(salted_df, salted_keys)
        .groupBy(*salted_keys, "lvl", "token")
        .agg(F.expr("count(*) AS n"))
    )
    return (
        partial_counts_df.repartition(num_tasks, *key_cols)
        .groupBy(*key_cols, "lvl", "token")
        .agg(F.expr("sum(n) AS n"))
    )


def compute_token_stats(events_df: DataFrame, log_rows: int | None = None) -> DataFrame:
    """Return each token's feature name, vocabulary ``idx``, and event and distinct user counts; see ``token_counts``."""
    counts_df = token_counts(events_df, log_rows=log_rows)
    stats_df = counts_df.groupBy("lvl", "token").agg(
        F.expr("sum(n) AS n"), F.expr("count(*) AS n_users")
    )
    # The unpartitioned window is safe: there is one row per token and at most 4,400 tokens per level.
    return stats_df.selectExpr(
        "lvl",
        "token",
        f"{count_feature_name('lvl', 'token')} AS feature",
        "row_number() OVER (ORDER BY lvl, token) - 1 AS idx",
        "n AS n_events",
        "n_users",
    )


def estimate_token_reach(events_df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return each token's exact event count and approximate distinct user count.

    Only HyperLogLog sketches are shuffled. The default ``sketch_bits`` gives an error of about 1%.
    """
    return (
        explode_event_tokens(events_df, ["usrid"])
        .groupBy("lvl", "token")
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr(
                f"least(hll_sketch_estimate(hll_sketch_agg(usrid, {sketch_bits})), count(*)) AS approx_users"
            ),
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """The ``(level, token)`` pairs of a training log, in column order. At most 13,200 regardless of log size."""

    entries: tuple[tuple[int, int], ...]

    @classmethod
    def fit(cls, events_df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the distinct tokens of the given valid events."""
        return cls.from_table(explode_event_tokens(events_df).distinct())

    @classmethod
    def load(cls, folder: OutputFolder) -> "Vocabulary":
        """Load the vocabulary saved in ``folder``."""
        return cls.from_table(folder.read_table("vocabulary"))

    @classmethod
    def from_table(cls, tokens_df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from a DataFrame with one row per ``lvl`` and ``token``."""
        return cls(tuple(sorted((row.lvl, row.token) for row in tokens_df.collect())))

    def save(self, folder: OutputFolder) -> None:
        """Save the vocabulary to ``folder``, overwriting any existing one."""
        folder.write_table("vocabulary", self.table(folder.spark).coalesce(1))

    def __len__(self) -> int:
        return len(self.entries)

    def names(self, prefix: str = "") -> list[str]:
        """Return the count feature names in column order."""
        return [f"{prefix}l{level}_{token}" for level, token in self.entries]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a ``(lvl, token, idx)`` DataFrame."""
        rows = [(level, token, idx) for idx, (level, token) in enumerate(self.entries)]
        return create_small_dataframe(spark, rows, "lvl int, token int, idx int")
