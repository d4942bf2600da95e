"""Streaming jobs. Each incrementally processes the files added since its last run with the same ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from buyodds.operators.imputation import Fills
from buyodds.operators.users import user_ids
from buyodds.plans.evaluation import RUN_MODEL_KEYS, unpivot_model_scores
from buyodds.plans.networks import stored_network
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.tables import read_table, stream_table
from buyodds.streaming.counts import DailyCounts, UserCounts
from buyodds.streaming.imputation import ImputedStream
from buyodds.streaming.monitoring import ThresholdMonitor
from buyodds.streaming.sequences import USER_BUCKETS, NetworkScores, RecentSequences


def stream_event_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each user's token counts from the training log."""
    return UserCounts(OutputFolder(spark, output_dir)).catch_up(
        stream_table(spark, data_dir, "train_log")
    )


def stream_daily_token_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily token counts, including late-arriving events, to monitor drift in the count features."""
    return DailyCounts(OutputFolder(spark, output_dir)).catch_up(
        stream_table(spark, data_dir, "train_log")
    )


def stream_recent_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each user's latest 40 tokens for scoring, handling out-of-order events."""
    return RecentSequences(OutputFolder(spark, output_dir)).catch_up(
        stream_table(spark, data_dir, "train_log")
    )


def stream_network_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Rescore test users with the saved neural network as their events arrive.

    State is partitioned by user into ``buckets`` directories. Use a power of two, and increase it with the user count.
    """
    users_df = user_ids(read_table(spark, data_dir, "test_agg"))
    scorer = NetworkScores(
        OutputFolder(spark, output_dir),
        stored_network(spark, data_dir),
        users_df,
        buckets,
    )
    return scorer.catch_up(stream_table(spark, data_dir, "test_log"))


def stream_threshold_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the confusion matrices at 99 thresholds for each campaign and model as outcomes arrive."""
    outcomes_df = unpivot_model_scores(stream_table(spark, data_dir, "scored_rows"))
    metrics_df = ThresholdMonitor(OutputFolder(spark, output_dir)).catch_up(outcomes_df)
    return metrics_df.select(
        *RUN_MODEL_KEYS, "step", "tp", "fp", "fn", "tn", "pass_ratio"
    )


def stream_impute_new_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align incoming orders to the training schema and impute them. Fits and saves ``fills`` if not already saved."""
    folder = OutputFolder(spark, output_dir)
    if not folder.has("fills"):
        Fills.fit(read_table(spark, data_dir, "order_features")).save(folder)
    return ImputedStream(
        folder, stream_table(spark, data_dir, "new_orders"), ["order_id"]
    ).catch_up()
