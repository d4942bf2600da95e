"""Jobs that build the per-user tables for model training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from buyodds.functions.arrays import one_hot_label
from buyodds.functions.event_codes import LEVEL_COLUMNS
from buyodds.functions.literals import typed_array, quoted
from buyodds.operators.integrity import build_integrity_report
from buyodds.operators.sequences import with_sequences
from buyodds.operators.users import (
    COUNT_PREFIX,
    SPLITS,
    union_train_test,
    to_dense_counts,
    to_tabular_features,
    to_wide_features,
)
from buyodds.plans.user_inputs import SCORING_TABLES, TRAINING_TABLES, UserInputs
from buyodds.runtime import checkpoint, run_concurrently
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.schemas import ATTRIBUTES


def input_integrity_report(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Validate the five input schemas before training and report duplicate, orphaned and missing records.

    Fails if a user table is missing any of the ``attributes``.
    """
    tables = UserInputs(spark, data_dir, attributes=attributes).tables
    users, logs = (
        {side: tables[f"{side}_{suffix}"] for side in SPLITS}
        for suffix in ("agg", "log")
    )
    return build_integrity_report(users, logs, tables["train_flg"])


def _write_feature_table(
    inputs: UserInputs,
    side: str,
    key_columns: list[str],
    output: OutputFolder,
    name: str,
) -> DataFrame:
    def write_features() -> DataFrame:
        users_df = checkpoint(
            inputs.counted(side).select(
                *key_columns, "attributes", "count_places", "count_values"
            )
        )
        output.write_table(name, to_wide_features(users_df, inputs.layout))
        return to_dense_counts(users_df, inputs.layout.vocabulary)

    return run_concurrently(
        output.spark,
        write_features,
        lambda: inputs.set_aside_invalid_events(output, side),
    )[0]


def user_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table of attributes and token counts per labelled user, with -1 for missing values.

    Writes the table in wide format (one column per feature) to ``user_features`` and quarantines invalid events.
    """
    inputs = UserInputs(spark, data_dir, TRAINING_TABLES)
    return _write_feature_table(
        inputs,
        "train",
        ["usrid", "flag"],
        OutputFolder(spark, output_dir),
        "user_features",
    )


def scoring_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scoring table with the same features, in the same order, as the training table.

    Writes the table in wide format (one column per feature) to ``scoring_features`` and quarantines invalid events.
    """
    inputs = UserInputs(spark, data_dir, [*SCORING_TABLES, "train_log"])
    return _write_feature_table(
        inputs, "test", ["usrid"], OutputFolder(spark, output_dir), "scoring_features"
    )


def perceptron_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zero-imputed sparse feature vectors and one-hot labels for the feed-forward network.

    Feature names are stored in the ``vals`` column metadata under ``feature_names``. Counts are prefixed with ``f_``.
    """
    inputs = UserInputs(spark, data_dir)
    vectors_df = union_train_test(
        inputs.vectors("train", gap=0), inputs.vectors("test", gap=0)
    )
    feature_space = inputs.layout.space(gap=0, count_prefix=COUNT_PREFIX)
    return vectors_df.selectExpr(
        "side",
        "usrid",
        f"{feature_space.width} AS width",
        "indices",
        "vals",
        f"{one_hot_label('flag')} AS label_pair",
    ).withMetadata("vals", {"feature_names": list(feature_space.names)})


def hybrid_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with padded sequences, dense tabular features and a one-hot label."""
    inputs = UserInputs(spark, data_dir)
    users_df = union_train_test(
        *(with_sequences(inputs.counted(side), inputs.events(side)) for side in SPLITS)
    )
    return to_tabular_features(users_df, inputs.layout.vocabulary).selectExpr(
        "side",
        "usrid",
        *LEVEL_COLUMNS,
        "tabular",
        f"{one_hot_label('flag')} AS label_pair",
    )


def write_feature_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the first 1,000 labelled users and their token lists to ``labelled_sample``; return the exported rows."""
    inputs = UserInputs(spark, data_dir, TRAINING_TABLES)
    sample_df = inputs.write_sample(OutputFolder(spark, output_dir), "labelled_sample")
    return sample_df.selectExpr(
        "usrid",
        "flag",
        f"{typed_array(map(quoted, inputs.attributes), 'double')} AS attributes",
        f"{typed_array(inputs.layout.vocabulary.names(), 'bigint')} AS counts",
        *(f"from_json({level}, 'array<int>') AS {level}" for level in LEVEL_COLUMNS),
    )
