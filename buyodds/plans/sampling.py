"""Jobs for reproducible random splitting and undersampling of labelled rows."""

from pyspark.sql import DataFrame, SparkSession

from buyodds.models.boosted.tuning import FOLD_SEED
from buyodds.operators.sampling import with_undersampling_flag, with_stratified_folds
from buyodds.plans.user_inputs import SEED, UserInputs, split_users
from buyodds.runtime import checkpoint
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.tables import read_table


def _read_labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return UserInputs(spark, data_dir, ["train_agg", "train_flg"]).user_ids("train")


def train_valid_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Split the labelled users into a training set of exactly 70%, rounded down, and a holdout set."""
    return split_users(_read_labelled_users(spark, data_dir), seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign the labelled users to three folds, stratified by label."""
    return with_stratified_folds(
        checkpoint(_read_labelled_users(spark, data_dir)), "usrid", "flag", seed
    )


def balance_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Flag all minority-class orders and at most three times as many majority-class orders as ``kept``.

    If ``output_dir`` is set, the undersampled orders are written with all their columns to ``balanced_orders``.
    """
    flagged_df = with_undersampling_flag(
        read_table(spark, data_dir, "order_features"),
        "order_id",
        "label",
        max_ratio=3,
        seed=seed,
    )
    if output_dir is not None:
        OutputFolder(spark, output_dir).write_table(
            "balanced_orders", flagged_df.filter("kept").drop("kept")
        )
    return flagged_df.select("order_id", "label", "kept")
