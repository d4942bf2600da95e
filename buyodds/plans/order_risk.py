"""Jobs that encode raw orders as tree leaf features and compute risk scores from those features."""

from pyspark.sql import DataFrame, SparkSession

from buyodds.models.leaves import LeafEncoder, RiskModel
from buyodds.operators import roc
from buyodds.operators.columns import get_columns_of_type
from buyodds.operators.sampling import filter_by_classes, with_holdout
from buyodds.plans.user_inputs import SEED
from buyodds.runtime import spread
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.tables import read_table


def _read_labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_classes(read_table(spark, data_dir, "order_features"), "label")


def _read_distinct_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_orders").dropDuplicates(["order_id"])


def _fit_and_save_leaf_encoder(
    orders: DataFrame, folder: OutputFolder, shards: int
) -> LeafEncoder:
    encoder = LeafEncoder.fit(
        orders,
        "order_id",
        "label",
        get_columns_of_type(orders, "double"),
        shards=shards,
    )
    encoder.save(folder)
    return encoder


def fit_leaf_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 0
) -> DataFrame:
    """Fit 40 boosted trees, save them as ``leaf_model``, and return each labelled order's leaf index per tree."""
    orders = _read_labelled_orders(spark, data_dir)
    encoder = _fit_and_save_leaf_encoder(
        orders, OutputFolder(spark, output_dir), shards
    )
    return encoder.transform(spread(orders), ["order_id", "label"])


def apply_leaf_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 0
) -> DataFrame:
    """Encode training and new orders as leaf features using the ``leaf_model`` saved in the output folder.

    Fits and saves the model first if it does not exist.
    """
    orders = _read_labelled_orders(spark, data_dir)
    folder = OutputFolder(spark, output_dir)
    if not folder.has("leaf_model"):
        _fit_and_save_leaf_encoder(orders, folder, shards)
    encoder = LeafEncoder.load(folder)
    train_features = encoder.transform(spread(orders), ["order_id"]).selectExpr(
        "'fit' AS side", "*"
    )
    new_features = encoder.transform(
        _read_distinct_new_orders(spark, data_dir), ["order_id"]
    ).selectExpr("'new' AS side", "*")
    return train_features.unionByName(new_features)


def order_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    shards: int = 0,
) -> DataFrame:
    """Score labelled and new orders for late-payment risk.

    The model is trained on 70% of the labelled orders, saved as ``risk_model``, and reloaded for scoring. Writes
    ``risks`` and a ``held_out_summary`` with AUC, KS and the model's ``fitted_on`` value.
    """
    folder = OutputFolder(spark, output_dir)
    orders = with_holdout(_read_labelled_orders(spark, data_dir), "order_id", seed)
    RiskModel.fit(
        orders.filter("NOT held_out"), "order_id", "label", seed, shards=shards
    ).save(folder)
    model = RiskModel.load(folder)
    labelled_scores = model.score(
        spread(orders), ["order_id", "label", "held_out"]
    ).selectExpr("'train' AS side", "*")
    new_scores = model.score(
        _read_distinct_new_orders(spark, data_dir), ["order_id"]
    ).selectExpr("'new' AS side", "*")
    risk_scores = folder.write_table(
        "risks", labelled_scores.unionByName(new_scores, allowMissingColumns=True)
    )
    summary = roc.auc_ks(
        risk_scores.filter("held_out").selectExpr("label", "risk AS score")
    )
    folder.write_table(
        "held_out_summary", summary.selectExpr("*", f"'{model.fitted_on}' AS fitted_on")
    )
    return risk_scores
