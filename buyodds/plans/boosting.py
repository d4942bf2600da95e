"""Jobs that analyse and tune the boosted-tree model on labelled users. ``shards`` sets the number of training tasks."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from buyodds.models.boosted import tuning
from buyodds.models.boosted.model import BoostedModel
from buyodds.models.boosted.settings import BoostingConfig
from buyodds.models.boosted.training import fit_boosted
from buyodds.operators.vectors import FeatureSpace
from buyodds.plans.user_inputs import SEED, TRAINING_TABLES, UserInputs, split_users
from buyodds.runtime import create_small_dataframe
from buyodds.sources.outputs import OutputFolder

MAX_TREES = BoostingConfig.max_trees
# No row or column subsampling, with early stopping on log-loss.
LOGLOSS_PRESET = BoostingConfig(
    max_trees=300,
    stop_on="logloss",
    row_share=1.0,
    column_share=1.0,
    min_child_weight=1.0,
)
DEPTH_AND_WEIGHT_GRID = {"max_depth": [3, 5], "positive_weight": [1, 3]}
TRIAL_LOG = "trial_log"


def _load_split_vectors(
    spark: SparkSession, data_dir: str, seed: int
) -> tuple[DataFrame, FeatureSpace]:
    inputs = UserInputs(spark, data_dir, TRAINING_TABLES)
    return split_users(inputs.vectors("train"), seed), inputs.space()


def write_importances(folder: OutputFolder, model: BoostedModel) -> DataFrame:
    """Write a model's feature importances to the ``feature_importance`` CSV in descending order, and return them."""
    importances = model.importances(folder.spark)
    folder.write_text(
        "feature_importance",
        importances.coalesce(1).sortWithinPartitions("place").drop("place"),
    )
    return importances


def boosted_learning_curve(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    max_trees: int = MAX_TREES,
    shards: int = 0,
) -> DataFrame:
    """Return training and holdout AUC and log-loss per round, stopping after 30 rounds without AUC improvement."""
    users, feature_space = _load_split_vectors(spark, data_dir, seed)
    run = fit_boosted(
        users,
        "usrid",
        "flag",
        feature_space,
        BoostingConfig(max_trees, shards=shards, seed=seed),
    )
    return run.learning_curve(users, "flag", same_rows=True)


def boosted_logloss_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    max_trees: int = LOGLOSS_PRESET.max_trees,
    shards: int = 0,
) -> DataFrame:
    """Train with early stopping on holdout log-loss and score the labelled users. Writes ``learning_curve``."""
    users, feature_space = _load_split_vectors(spark, data_dir, seed)
    config = replace(LOGLOSS_PRESET, max_trees=max_trees, shards=shards, seed=seed)
    run = fit_boosted(users, "usrid", "flag", feature_space, config)
    curve = run.learning_curve(users, "flag", ["logloss"], same_rows=True)
    OutputFolder(spark, output_dir).write_table("learning_curve", curve.coalesce(1))
    scored = run.model.with_score(users, "rst")
    return scored.selectExpr(
        "usrid", "flag", "held_out", f"{run.best_round} AS best_round", "rst"
    )


def boosted_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    max_trees: int = MAX_TREES,
    shards: int = 0,
) -> DataFrame:
    """Rank all attribute and count features by their share of the model's gain. Writes ``feature_importance``."""
    users, feature_space = _load_split_vectors(spark, data_dir, seed)
    model = fit_boosted(
        users,
        "usrid",
        "flag",
        feature_space,
        BoostingConfig(max_trees, shards=shards, seed=seed),
    ).model
    return write_importances(OutputFolder(spark, output_dir), model)


def boosted_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    setting: str = "positive_weight",
    values: Sequence[float] = (0.1, 0.5, 3.0),
    seed: int = SEED,
    max_trees: int = MAX_TREES,
    shards: int = 0,
) -> DataFrame:
    """Compute holdout AUC for each value of one hyperparameter, using the same split for all trials.

    ``setting`` can be any ``BoostingConfig`` field and defaults to the positive class weight. Sweep ``seed`` to see
    how much of a difference is due to random variation.
    """
    configs = tuning.candidates(
        BoostingConfig(max_trees, shards=shards, seed=seed), {setting: values}
    )
    users, feature_space = _load_split_vectors(spark, data_dir, seed)
    trials = tuning.holdout_trials(users, "usrid", "flag", feature_space, configs)
    [(n_train, n_holdout)] = users.selectExpr(
        "count_if(NOT held_out)", "count_if(held_out)"
    ).collect()
    size_exprs = f"{n_train}L AS n_fit", f"{n_holdout}L AS n_held_out"
    return tuning.trial_table(spark, trials, [setting]).selectExpr(
        setting, *size_exprs, "mean_auc AS auc", "is_best"
    )


def boosted_child_weight_sweep(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    max_trees: int = MAX_TREES,
    shards: int = 0,
) -> DataFrame:
    """Compute holdout AUC for ``min_child_weight`` 1 to 5, to see how small a leaf can be before it overfits."""
    return boosted_parameter_sweep(
        spark, data_dir, "min_child_weight", (1, 2, 3, 4, 5), seed, max_trees, shards
    )


def boosted_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    max_trees: int = MAX_TREES,
    shards: int = 0,
) -> DataFrame:
    """Compute three-fold cross-validated AUC for each combination of tree depth and positive class weight.

    Trials are recorded in ``trial_log`` so that an interrupted search can resume. The best combination is refitted
    on the full training split and saved as ``model``, along with its holdout ``learning_curve`` and its
    ``feature_importance``.
    """
    users, feature_space = _load_split_vectors(spark, data_dir, seed)
    configs = tuning.candidates(
        BoostingConfig(max_trees, shards=shards, seed=seed), DEPTH_AND_WEIGHT_GRID
    )
    folder = OutputFolder(spark, output_dir)
    run, trials = tuning.tune_and_fit(
        users, "usrid", "flag", feature_space, configs, folder.subfolder(TRIAL_LOG)
    )
    curve = create_small_dataframe(
        spark, enumerate(run.figures, 1), "round_no int, held_out_auc double"
    )
    folder.write_bundle(
        "model",
        run.model.save,
        lambda bundle: write_importances(bundle, run.model),
        lambda bundle: bundle.write_table("learning_curve", curve.coalesce(1)),
    )
    results = tuning.trial_table(spark, trials, list(DEPTH_AND_WEIGHT_GRID))
    return results.withColumn("positive_weight", results["positive_weight"].cast("int"))
