"""Scoring, learning curves, feature importances and persistence for a fitted boosted model."""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.functions.literals import array_literal, quoted
from buyodds.models.batches import score_in_batches
from buyodds.models.boosted.forest import Forest
from buyodds.models.boosted.settings import BoostingConfig
from buyodds.models.boosted.staged import StagedAuc, iter_round_ranges
from buyodds.models.boosted.stored import StoredTrees
from buyodds.operators.partitions import Batches, reduce_partitions
from buyodds.operators.vectors import VECTOR_COLUMNS, FeatureSpace
from buyodds.runtime import run_concurrently, create_small_dataframe, spread
from buyodds.sources.outputs import OutputFolder


@dataclass(frozen=True)
class BoostedModel:
    """Boosted trees over the features in ``space``. With no training rows, ``ensemble`` is None and scores are 0.5."""

    settings: BoostingConfig
    space: FeatureSpace
    ensemble: GBTClassificationModel | None

    @classmethod
    def load(cls, folder: OutputFolder) -> "BoostedModel":
        """Load the model that ``save`` wrote to ``folder``."""
        [metadata] = folder.read_table("settings").collect()
        ensemble = folder.read_model("trees").stages[0] if metadata.has_trees else None
        space = FeatureSpace(
            tuple(metadata.features), metadata.gap, metadata.asDict().get("n_counts", 0)
        )
        return cls(BoostingConfig(**json.loads(metadata.settings)), space, ensemble)

    def save(self, folder: OutputFolder) -> None:
        """Write the ``trees`` model and the ``settings`` table, which includes the feature order."""
        space = self.space
        row = (
            json.dumps(asdict(self.settings)),
            space.names,
            space.gap,
            space.n_counts,
            self.ensemble is not None,
        )
        schema = "settings string, features array<string>, gap double, n_counts int, has_trees boolean"
        folder.write_table(
            "settings", create_small_dataframe(folder.spark, [row], schema)
        )
        if self.ensemble is not None:
            folder.write_model("trees", PipelineModel([self.ensemble]))

    @property
    def n_trees(self) -> int:
        """The number of boosting rounds in the model."""
        return 1 if self.ensemble is None else self.ensemble.getNumTrees

    def first(self, n_trees: int) -> "BoostedModel":
        """Return the model truncated to its first ``n_trees`` trees."""
        return (
            self
            if n_trees >= self.n_trees
            else replace(self, ensemble=self._stored.first(n_trees))
        )

    def with_score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of label 1 as ``output_col``."""
        if self.ensemble is None:
            return df.withColumn(output_col, F.lit(0.5))
        margin = score_in_batches(
            self._forest.margins, VECTOR_COLUMNS, self._forest.batch_size
        )
        return df.select("*", (1 - 1 / (1 + F.exp(2 * margin))).alias(output_col))

    def tree_outputs(self, df: DataFrame, label_col: str) -> DataFrame:
        """Return ``(label, outputs)`` with each tree's contribution to the row's margin, computed in one pass."""
        label_sql = f"int({quoted(label_col)}) AS label"
        if self.ensemble is None:
            return df.selectExpr(label_sql, "array(0D) AS outputs")
        leaves_df = self._with_leaves(spread(df)).withColumn(
            "_leaves", vector_to_array("_leaves")
        )
        trees = array_literal(self._stored.leaf_outputs(), "array<array<double>>")
        return leaves_df.selectExpr(
            label_sql,
            f"zip_with({trees}, _leaves, (tree, leaf) -> tree[int(leaf)]) AS outputs",
        )

    def by_round(
        self, df: DataFrame, label_col: str, metric: str
    ) -> list[float | None]:
        """Compute the exact, unweighted ``auc`` or ``logloss`` after each round, or None where it is undefined."""
        return {"auc": self._aucs, "logloss": self._loglosses}[metric](df, label_col)

    def learning_curve(
        self,
        df: DataFrame,
        label_col: str,
        metrics: Sequence[str],
        best_round: int,
        cached_metrics: Mapping[str, Sequence[float | None]] | None = None,
    ) -> DataFrame:
        """Return per-round metrics for the training and ``held_out`` rows, flagging the best round with ``is_best``.

        Held-out metrics in ``cached_metrics`` are reused if they cover every round.
        """
        splits = {"fit": df.filter("NOT held_out"), "held_out": df.filter("held_out")}

        def evaluate(split: str, metric: str) -> Sequence[float | None]:
            cached = (
                cached_metrics.get(metric, ())
                if cached_metrics and split == "held_out"
                else ()
            )
            return (
                cached[: self.n_trees]
                if len(cached) >= self.n_trees
                else self.by_round(splits[split], label_col, metric)
            )

        columns = {
            f"{split}_{metric} double": partial(evaluate, split, metric)
            for metric in metrics
            for split in splits
        }
        round_metrics = zip(
            *run_concurrently(df.sparkSession, *columns.values()), strict=True
        )
        curve = [
            (round_no, *values, round_no == best_round)
            for round_no, values in enumerate(round_metrics, 1)
        ]
        return create_small_dataframe(
            df.sparkSession,
            curve,
            f"round_no int, {', '.join(columns)}, is_best boolean",
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return normalised gain-based feature importances as ``(name, weight, place)``, in descending order."""
        weights = dict(
            enumerate(
                []
                if self.ensemble is None
                else self.ensemble.featureImportances.toArray().tolist()
            )
        )
        named_weights = (
            (name, weights.get(index, 0.0))
            for index, name in enumerate(self.space.names)
        )
        ranked = sorted(named_weights, key=lambda pair: (-pair[1], pair[0]))
        rows = [(*pair, rank) for rank, pair in enumerate(ranked, 1)]
        return create_small_dataframe(
            spark, rows, "name string, weight double, place int"
        )

    @cached_property
    def _stored(self) -> StoredTrees:
        return StoredTrees.of(self.ensemble)

    @cached_property
    def _forest(self) -> Forest:
        return Forest(self.space, self._stored.nodes)

    def _aucs(self, df: DataFrame, label_col: str) -> list[float | None]:
        evaluator = StagedAuc(
            {label_col: self.tree_outputs(df, label_col)}, self.n_trees
        )
        return [
            auc
            for rounds in iter_round_ranges(self.n_trees)
            for auc in evaluator.judge([label_col], rounds)[label_col]
        ]

    def _loglosses(self, df: DataFrame, label_col: str) -> list[float | None]:
        if df.isEmpty():
            return [None] * self.n_trees
        if self.ensemble is None:
            return [math.log(2)]
        examples_df = spread(df).selectExpr(
            f"double({quoted(label_col)}) AS _label", *VECTOR_COLUMNS
        )
        sum_losses = partial(_sum_log_losses, self._forest)
        n_partitions = examples_df.rdd.getNumPartitions()
        totals = reduce_partitions(
            examples_df, n_partitions, sum_losses, np.add, 8 * (1 + self.n_trees)
        )
        return (totals[1:] / totals[0]).tolist()

    def _with_leaves(self, df: DataFrame) -> DataFrame:
        disabled_cols = dict.fromkeys(
            ("rawPredictionCol", "probabilityCol", "predictionCol"), ""
        )
        column_params = disabled_cols | {
            "featuresCol": "_features",
            "leafCol": "_leaves",
        }
        params = {
            self.ensemble.getParam(name): value for name, value in column_params.items()
        }
        return self.ensemble.transform(self.space.with_vector(df, "_features"), params)


def _sum_log_losses(forest: Forest, batches: Batches) -> Iterator[np.ndarray]:
    """For each chunk of rows, yield the row count followed by the total log-loss after each round."""
    size = forest.batch_size
    for chunk in (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        labels = chunk["_label"].to_numpy(zero_copy_only=False)
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("The log-loss needs a label of 0 or 1 in every row")
        margin_scale = 2 - 4 * labels
        losses = (
            np.logaddexp(0, margin_scale * margins).sum()
            for margins in accumulate(forest.outputs(chunk))
        )
        yield np.array([len(chunk), *losses])
