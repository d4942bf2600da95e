"""Event log jobs: code parsing, vocabulary building, token counts and sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.functions.event_codes import LEVEL_COLUMNS
from buyodds.operators.columns import align_features
from buyodds.operators.events import (
    explode_event_tokens,
    split_codes,
    token_counts,
    estimate_token_reach,
    compute_token_stats,
    get_valid_events,
)
from buyodds.operators.sequences import assign_event_positions, with_sequences
from buyodds.operators.users import (
    union_train_test,
    deduplicate_users,
    filter_active_users,
    user_ids,
)
from buyodds.plans.user_inputs import SCORING_TABLES, UserInputs
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.tables import read_table, read_tables


def _read_train_test_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_tables(spark, data_dir, "train_log", "test_log")
    return union_train_test(*(log.select("seq", "usrid", "evt_lbl") for log in logs))


def split_event_codes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Split each train and test event code into three tokens, with a validation ``status`` per event.

    If ``strict`` is set, a null or short code fails the query instead of being flagged.
    """
    return split_codes(_read_train_test_logs(spark, data_dir), strict).select(
        "side", "seq", "usrid", *LEVEL_COLUMNS, "status"
    )


def token_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return training tokens with feature indices and usage statistics, saved as ``vocabulary`` for later batches."""
    train_log = read_table(spark, data_dir, "train_log")
    token_stats = compute_token_stats(get_valid_events(train_log), train_log.count())
    return OutputFolder(spark, output_dir).write_table("vocabulary", token_stats)


def approx_token_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per token, to gauge the count table's sparsity before building it."""
    return estimate_token_reach(
        get_valid_events(read_table(spark, data_dir, "train_log"))
    )


def user_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by ``side`` (train or test), user, level and token, omitting zero counts."""
    logs = _read_train_test_logs(spark, data_dir)
    return token_counts(get_valid_events(logs), ["side", "usrid"], logs.count())


def vocabulary_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each token for scoring as ``shared`` (both logs), ``filled`` (train only) or ``dropped`` (test only)."""
    event_counts = (
        explode_event_tokens(
            get_valid_events(_read_train_test_logs(spark, data_dir)), ["side"]
        )
        .groupBy("lvl", "token")
        .agg(
            F.expr("count_if(side = 'train') AS train_events"),
            F.expr("count_if(side = 'test') AS test_events"),
        )
    )
    status_expr = "CASE WHEN train_events = 0 THEN 'dropped' WHEN test_events = 0 THEN 'filled' ELSE 'shared' END"
    return event_counts.selectExpr("*", f"{status_expr} AS fate")


def event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training user's full event history, one row per event, numbered in log order."""
    users, train_log = read_tables(spark, data_dir, "train_agg", "train_log")
    return assign_event_positions(user_ids(users), get_valid_events(train_log))


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest 40 tokens per level, left-padded, as input for the sequence models."""
    inputs = UserInputs(
        spark, data_dir, ["train_agg", "train_log", *SCORING_TABLES], attributes=()
    )

    def build_sequences(side: str) -> DataFrame:
        return with_sequences(
            user_ids(inputs.tables[f"{side}_agg"]), inputs.events(side)
        )

    return union_train_test(build_sequences("train"), build_sequences("test"))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw attributes of train and test users with at least one valid event in the corresponding log."""
    inputs = UserInputs(spark, data_dir, ["train_agg", "train_log", *SCORING_TABLES])

    def get_active_users(side: str) -> DataFrame:
        users = deduplicate_users(
            align_features(inputs.tables[f"{side}_agg"], ["usrid"], inputs.attributes)
        )
        return filter_active_users(users, inputs.events(side))

    return union_train_test(get_active_users("train"), get_active_users("test"))
