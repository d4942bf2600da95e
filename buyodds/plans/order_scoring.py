"""Order risk scoring with a persisted ML pipeline, and hyperparameter tuning for its classifier."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from buyodds.models.classifiers import Classifier, as_estimator, positive_score
from buyodds.models.search import FOLD_SEED, Outcome, Study, best_of, grid_candidates
from buyodds.operators import roc
from buyodds.operators.columns import get_columns_of_type, pack_columns, select_columns
from buyodds.operators.encoding import fill_constant
from buyodds.operators.sampling import filter_by_classes, with_holdout
from buyodds.operators.screening import build_screening_report
from buyodds.plans.order_columns import LENDERS
from buyodds.plans.user_inputs import SEED
from buyodds.runtime import run_concurrently, create_small_dataframe, spread
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.tables import read_table, read_tables
from buyodds.stages.cleaning import FamilyCombiner, MissingValueImputer, TextRecoder
from buyodds.stages.learning import FeatureSelector, FittedWhere

DEFAULT_GBT_CONFIG = {
    "type": "GBTClassifier",
    "maxIter": 40,
    "maxDepth": 5,
    "stepSize": 0.1,
}
# An initial parameter grid, followed by a superset of it.
TREE_GRIDS = (
    {"maxIter": [20, 40], "maxDepth": [5]},
    {"maxIter": [20, 40], "maxDepth": [3, 5]},
)
_NON_FEATURE_COLUMNS = ["order_id", "label", "target", "held_out"]
_MODEL, _RUN = "order_model", "run"


def build_preprocessing_stages(code_mappings_df: DataFrame) -> list[Estimator]:
    """Build the stages that encode strings, aggregate column families, impute missing values and select features."""
    return [
        TextRecoder(code_mappings_df, excludedCols=_NON_FEATURE_COLUMNS),
        FamilyCombiner(
            prefixes=["als_week_", "als_month_"], suffixes=LENDERS, mode="sum"
        ),
        FamilyCombiner(
            prefixes=["sl_phone_", "sl_card_"], suffixes=LENDERS, mode="min"
        ),
        MissingValueImputer(excludedCols=_NON_FEATURE_COLUMNS),
        FeatureSelector(excludedCols=_NON_FEATURE_COLUMNS),
    ]


def order_feature_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode, aggregate and impute the labelled orders, then drop constant, uncorrelated and collinear features.

    Writes ``prepared_orders`` (one column per feature), ``fills`` (the imputation values), ``dropped_features``, and
    the fitted ``preparation`` pipeline, which produces the same features for new orders.
    """
    orders_df, code_mappings_df = read_tables(
        spark, data_dir, "order_features", "value_codes"
    )
    folder = OutputFolder(spark, output_dir)
    key_cols = ["order_id", "label"]
    labelled_df = filter_by_classes(orders_df, "label")
    preprocessor = Pipeline(stages=build_preprocessing_stages(code_mappings_df)).fit(
        labelled_df
    )
    *_, imputer, selector = preprocessor.stages
    dropped_df = build_screening_report(spark, selector.verdicts).filter(
        "verdict != 'kept'"
    )
    reason_expr = "replace(verdict, 'correlation', 'uncorrelated') AS reason"
    features_df = select_columns(
        preprocessor.transform(labelled_df), [*key_cols, *selector.kept]
    )
    prepared_df, *_ = run_concurrently(
        spark,
        lambda: folder.write_table("prepared_orders", features_df),
        lambda: folder.write_table(
            "dropped_features",
            dropped_df.selectExpr("feature", reason_expr, "nvl(vif, r) AS figure"),
        ),
        lambda: imputer.fills.only(selector.kept).save(folder),
        lambda: folder.write_model("preparation", preprocessor),
    )
    return pack_columns(prepared_df, key_cols, selector.kept)


def fit_order_model(
    orders_df: DataFrame,
    code_mappings_df: DataFrame,
    classifier: Classifier,
    seed: int,
    model_dir: str,
    shards: int = 0,
) -> tuple[PipelineModel, DataFrame]:
    """Fit preprocessing on all labelled orders and the classifier on a random 70%, and save them as one pipeline.

    The classifier reads ``features`` and ``label``. Overwrites any existing model in ``model_dir``. Returns the
    model and the labelled orders with their ``held_out`` flag.
    """
    split_df = with_holdout(filter_by_classes(orders_df, "label"), "order_id", seed)
    [seeded_candidate] = grid_candidates(as_estimator(classifier), {}, seed)
    classifier_stage = FittedWhere(
        seeded_candidate.classifier,
        condition="NOT held_out",
        keyCol="order_id",
        shards=shards,
    )
    model = Pipeline(
        stages=[*build_preprocessing_stages(code_mappings_df), classifier_stage]
    ).fit(split_df)
    OutputFolder(orders_df.sparkSession, model_dir).write_model(_MODEL, model)
    return model, split_df


def load_order_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the model last saved to ``model_dir`` by ``fit_order_model`` or ``order_scoring_job``."""
    folder = OutputFolder(spark, model_dir)
    return (folder if folder.has(_MODEL) else folder.bundle(_RUN)).read_model(_MODEL)


def score_orders(
    model: PipelineModel, orders_df: DataFrame, keep: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Score raw orders as ``(*keep, features, vals, risk)``. Missing columns read as null; extra ones are ignored."""
    *cleaning_stages, selector, classifier = model.stages
    prepared_df = PipelineModel([*cleaning_stages, selector]).transform(orders_df)
    scored_df = classifier.transform(
        select_columns(prepared_df, [*keep, *selector.kept, selector.getOutputCol()])
    )
    packed_df = pack_columns(
        scored_df.withColumn("_risk", positive_score(classifier)),
        [*keep, "_risk"],
        selector.kept,
    )
    return packed_df.selectExpr("* EXCEPT (_risk)", "_risk AS risk")


def order_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifier: Classifier = DEFAULT_GBT_CONFIG,
    seed: int = SEED,
    shards: int = 0,
) -> DataFrame:
    """Fit and save the end-to-end risk pipeline, reload it, and score the labelled and new orders.

    The ``run`` bundle contains ``order_model``, the returned ``scores``, ``new_order_risks``, the feature selection
    results in ``verdicts``, and a ``held_out_summary`` with AUC and KS.
    """
    orders_df, code_mappings_df, new_orders_df = read_tables(
        spark, data_dir, "order_features", "value_codes", "new_orders"
    )
    with OutputFolder(spark, output_dir).new_bundle(_RUN) as bundle:
        _, labelled_df = fit_order_model(
            orders_df, code_mappings_df, classifier, seed, bundle.root, shards
        )
        model = load_order_model(spark, bundle.root)
        labelled_scores_df = score_orders(
            model, spread(labelled_df), ["order_id", "label", "held_out"]
        )
        new_scores_df = score_orders(
            model, new_orders_df.dropDuplicates(["order_id"])
        ).selectExpr("'new' AS side", "*")
        combined_df = labelled_scores_df.selectExpr("'train' AS side", "*").unionByName(
            new_scores_df, allowMissingColumns=True
        )
        scores_df = bundle.write_table("scores", combined_df)
        holdout_df = scores_df.filter("held_out").selectExpr("label", "risk AS score")
        run_concurrently(
            spark,
            lambda: bundle.write_table("held_out_summary", roc.auc_ks(holdout_df)),
            lambda: bundle.write_table(
                "new_order_risks",
                scores_df.filter("side = 'new'").select("order_id", "risk"),
            ),
            lambda: bundle.write_table(
                "verdicts",
                build_screening_report(spark, model.stages[-2].verdicts).coalesce(1),
            ),
        )
    return scores_df


def saved_order_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new orders with the model saved in the output folder, without reading labelled orders or code mappings.

    If no saved model exists, one is fitted and saved first.
    """
    folder = OutputFolder(spark, output_dir)
    if not (folder.has(_MODEL) or folder.has(_RUN)):
        fit_order_model(
            *read_tables(spark, data_dir, "order_features", "value_codes"),
            DEFAULT_GBT_CONFIG,
            SEED,
            folder.root,
        )
    new_orders_df = read_table(spark, data_dir, "new_orders").dropDuplicates(
        ["order_id"]
    )
    return score_orders(load_order_model(spark, folder.root), new_orders_df).select(
        "order_id", "risk"
    )


def search_and_refit(
    rows: DataFrame,
    key: str,
    label: str,
    classifier: Classifier,
    grids: Sequence[Mapping[str, Sequence]],
    seed: int,
    output_dir: str | None,
    shards: int = 0,
) -> list[Outcome]:
    """Cross-validate each grid in order on the same three folds, and return each distinct candidate with its trials.

    Each trial is persisted to ``trial_log`` on completion and is never rerun. The ``best`` bundle contains the best
    candidate's ``parameters`` with its mean AUC, and its ``model``, refitted on all labelled rows.
    """
    spark = rows.sparkSession
    folder = OutputFolder(rows.sparkSession, output_dir)
    candidates_per_grid = [
        grid_candidates(as_estimator(classifier), grid, seed) for grid in grids
    ]
    with Study.open(
        rows, key, label, folder.subfolder("trial_log"), seed, shards=shards
    ) as study:
        search_results = [
            study.search(candidates) for candidates in candidates_per_grid
        ]
        # Break ties by candidate order in the last grid.
        outcomes = list(
            {
                outcome.candidate.description: outcome
                for result in reversed(search_results)
                for outcome in result
            }.values()
        )
        best = best_of(outcomes)
        with folder.new_bundle("best") as bundle:
            report_rows = [(best.trials[0].parameters, best.mean_auc)]
            bundle.write_table(
                "parameters",
                create_small_dataframe(
                    spark, report_rows, "parameters string, mean_auc double"
                ),
            )
            if (model := study.refit(best.candidate)) is not None:
                bundle.write_model(
                    "model",
                    (
                        model
                        if isinstance(model, PipelineModel)
                        else PipelineModel([model])
                    ),
                )
    return outcomes


def resumable_model_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grids: Sequence[Mapping[str, Sequence]] = TREE_GRIDS,
    seed: int = FOLD_SEED,
    shards: int = 0,
) -> DataFrame:
    """Cross-validate gradient-boosted trees on the orders over successive grids, skipping completed trials.

    Each grid lists values of ``maxIter`` and ``maxDepth``. Returns one row per combination and fold, with the number of
    the search that fitted it. See ``search_and_refit`` for the written outputs, or to use other tables and classifiers.
    """
    orders_df = read_table(spark, data_dir, "order_features")
    feature_cols = get_columns_of_type(orders_df, "double")
    imputed_df = fill_constant(
        select_columns(orders_df, ["order_id", "label", *feature_cols])
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            as_estimator(DEFAULT_GBT_CONFIG),
        ]
    )
    outcomes = search_and_refit(
        imputed_df, "order_id", "label", pipeline, grids, seed, output_dir, shards
    )
    report_rows = []
    for outcome in outcomes:
        gbt = outcome.candidate.classifier.getStages()[-1]
        is_best = outcome is best_of(outcomes)
        params = gbt.getMaxIter(), gbt.getMaxDepth()
        for trial in outcome.trials:
            report_rows.append(
                (
                    *params,
                    trial.fold,
                    trial.search_no,
                    trial.n_scored,
                    trial.positives,
                    trial.auc,
                    is_best,
                )
            )
    schema = """n_trees int, max_depth int, fold int, search_no int, n_scored bigint, positives bigint, auc double,
                is_best boolean"""
    return create_small_dataframe(spark, report_rows, schema)
