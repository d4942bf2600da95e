"""Boosted-tree leaf indices as categorical features, and a risk model trained on them.

These models have a few dozen trees and no early stopping, so they are plain MLlib pipelines.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from buyodds.functions.literals import quoted
from buyodds.models.shards import dealt, get_num_shards
from buyodds.operators.columns import align_features, unpack_columns
from buyodds.operators.encoding import fill_constant
from buyodds.operators.imputation import Fills
from buyodds.operators.sampling import undersample_majority
from buyodds.runtime import checkpoint, create_small_dataframe
from buyodds.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)

# The trees and the regression are trained on the same rows, so the leaf coefficients need strong regularisation.
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class LeafEncoder:
    """Encodes rows as leaf indices, using fitted trees and their input column order."""

    stages: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        feature_cols: Sequence[str],
        num_trees: int = 40,
        max_depth: int = 5,
        learning_rate: float = 0.1,
        shards: int = 0,
    ) -> "LeafEncoder":
        """Fit the trees to a binary label, replacing null, NaN and infinity with the sentinel value.

        MLlib samples its bin edges per partition, so the data is first repartitioned deterministically into
        ``shards`` partitions; see ``get_num_shards``. If the input is empty, every tree is a single leaf.
        """
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="_features")
        booster = GBTClassifier(
            featuresCol="_features",
            labelCol=label,
            leafCol="_leaves",
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=learning_rate,
            seed=0,
        )
        n_rows = df.count()
        df = df if n_rows else _placeholder_rows(df, key, label)
        imputed_df = fill_constant(align_features(df, [key, label], feature_cols))
        with dealt(
            imputed_df,
            key,
            [quoted(name) for name in (label, *feature_cols)],
            get_num_shards(n_rows, shards),
        ) as train_df:
            return cls(Pipeline(stages=[assembler, booster]).fit(train_df))

    @classmethod
    def load(cls, folder: OutputFolder) -> "LeafEncoder":
        """Load a saved model from ``folder``."""
        return cls(folder.read_model("leaf_model"))

    def save(self, folder: OutputFolder) -> None:
        """Save the trees and their feature order, overwriting any existing model."""
        folder.write_model("leaf_model", self.stages)

    def leaves(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``(*keep_cols, leaves)``, where ``leaves`` holds the leaf index for each tree.

        Feature columns are matched by name; absent columns are treated as missing values.
        """
        features_df = fill_constant(
            align_features(df, keep_cols, self.stages.stages[0].getInputCols())
        )
        leaves = vector_to_array("_leaves").cast("array<int>").alias("leaves")
        return self.stages.transform(features_df).select(
            *map(quoted, keep_cols), leaves
        )

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` followed by one leaf index column per tree: ``gf_0``, ``gf_1`` and so on."""
        leaf_cols = [f"gf_{tree}" for tree in range(self.stages.stages[-1].getNumTrees)]
        return unpack_columns(self.leaves(df, keep_cols), {"leaves": leaf_cols})


def _placeholder_rows(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return one featureless row per class. MLlib rejects empty input, and these rows carry no signal."""
    return df.sparkSession.range(2).selectExpr(
        f"id AS {quoted(key)}", f"int(id) AS {quoted(label)}"
    )


def _leaf_categories(
    encoder: LeafEncoder, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    categories_expr = (
        "transform(leaves, (leaf, tree) -> concat(tree, ':', leaf)) AS _categories"
    )
    return encoder.leaves(df, keep_cols).selectExpr(
        *map(quoted, keep_cols), categories_expr
    )


@dataclass(frozen=True)
class RiskModel:
    """Imputation, leaf encoding and a logistic regression on the leaf features.

    ``fitted_on`` is either ``balanced`` or the reason the model predicts a constant: ``one_class`` or ``no_rows``.
    """

    fills: Fills
    encoder: LeafEncoder
    classifier: PipelineModel
    fitted_on: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        seed: int,
        max_ratio: float = 3,
        shards: int = 0,
    ) -> "RiskModel":
        """Fit the imputer on all rows, and the other stages on a class-balanced sample if both classes are present."""
        fills = Fills.fit(df)
        train_df = undersample_majority(df, key, label, max_ratio, seed)
        fitted_on = "balanced"
        if train_df.isEmpty():
            train_df, fitted_on = (
                (_placeholder_rows(df, key, label), "no_rows")
                if df.isEmpty()
                else (df, "one_class")
            )
            logger.warning(
                "The rows cannot be balanced (%s), so every risk will be the same",
                fitted_on,
            )
        imputed_df = checkpoint(fills.shape(train_df, [key, label]))
        encoder = LeafEncoder.fit(imputed_df, key, label, fills.names, shards=shards)
        vectorizer = CountVectorizer(
            inputCol="_categories", outputCol="features", binary=True
        )
        regression = LogisticRegression(
            labelCol=label, family="binomial", regParam=_LEAF_PENALTY, tol=1e-4
        )
        classifier = Pipeline(stages=[vectorizer, regression]).fit(
            _leaf_categories(encoder, imputed_df, [label])
        )
        return cls(fills, encoder, classifier, fitted_on)

    @classmethod
    def load(cls, folder: OutputFolder) -> "RiskModel":
        """Load a saved model from ``folder``."""
        bundle = folder.bundle("risk_model")
        [(fitted_on,)] = bundle.read_table("fitted_on").collect()
        return cls(
            Fills.load(bundle),
            LeafEncoder.load(bundle),
            bundle.read_model("classifier"),
            fitted_on,
        )

    def save(self, folder: OutputFolder) -> None:
        """Save all components as one bundle, overwriting any existing bundle as a whole."""
        folder.write_bundle(
            "risk_model",
            self.fills.save,
            self.encoder.save,
            lambda bundle: bundle.write_model("classifier", self.classifier),
            lambda bundle: bundle.write_table(
                "fitted_on",
                create_small_dataframe(
                    bundle.spark, [(self.fitted_on,)], "rows string"
                ),
            ),
        )

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``(*keep_cols, risk)``.

        After undersampling, ``risk`` is valid for ranking but overestimates the probability of the minority class.
        """
        categories_df = _leaf_categories(
            self.encoder, self.fills.shape(df, keep_cols), keep_cols
        )
        risk = vector_to_array("probability")[1].alias("risk")
        return self.classifier.transform(categories_df).select(
            *map(quoted, keep_cols), risk
        )
