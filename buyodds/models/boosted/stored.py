"""Access to an ensemble through MLlib's saved Parquet tables, the public interface to its trees and leaves."""

import json
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from buyodds.runtime import run_concurrently, new_scratch_path, create_small_dataframe
from buyodds.sources.storage import literal_glob


@dataclass(frozen=True)
class StoredTrees:
    """A saved ensemble: its ``metadata``, one row per node in ``data``, and one row per tree in ``treesMetadata``."""

    spark: SparkSession
    path: str

    @classmethod
    def of(cls, ensemble: GBTClassificationModel) -> "StoredTrees":
        """Save an ensemble to a scratch path on shared storage."""
        spark = SparkSession.active()
        ensemble.save(path := new_scratch_path(spark))
        return cls(spark, path)

    @cached_property
    def nodes(self) -> pa.Table:
        """The ``(tree, id, left, right, feature, threshold, output)`` table, sorted by tree and id. Roots have id 0.

        Values at or below the threshold go ``left``. Leaves have negative child ids and add ``output`` to the margin.
        """
        nodes_df = self._table("data").selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
            "nodeData.prediction",
        )
        trees_df = (
            self._table("treesMetadata")
            .toDF("tree", "settings", "weight")
            .drop("settings")
        )
        trees, nodes = run_concurrently(self.spark, trees_df.toArrow, nodes_df.toArrow)
        nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
        outputs = (
            trees.sort_by("tree")["weight"].take(nodes["tree"]).to_numpy()
            * nodes["prediction"].to_numpy()
        )
        return nodes.drop_columns("prediction").append_column(
            "output", pa.array(outputs)
        )

    def leaf_outputs(self) -> list[list[float]]:
        """Return each leaf's margin contribution as ``outputs[tree][leaf]``, with leaves indexed in node order."""
        nodes = self.nodes.to_pandas()
        return [
            outputs.tolist()
            for _, outputs in nodes[nodes.left < 0].groupby("tree").output
        ]

    def first(self, n_trees: int) -> GBTClassificationModel:
        """Return a standard MLlib model containing only the first ``n_trees`` trees."""
        output_path = new_scratch_path(self.spark)
        trees_df = self._table("treesMetadata")

        def write_metadata() -> None:
            [(line,)] = self.spark.read.text(
                literal_glob(f"{self.path}/metadata")
            ).collect()
            rows = [(json.dumps(json.loads(line) | {"numTrees": n_trees}),)]
            create_small_dataframe(self.spark, rows, "value string").coalesce(
                1
            ).write.text(f"{output_path}/metadata")

        run_concurrently(
            self.spark,
            write_metadata,
            lambda: self._table("data")
            .where(f"treeID < {n_trees}")
            .write.parquet(f"{output_path}/data"),
            lambda: trees_df.where(trees_df[0] < n_trees).write.parquet(
                f"{output_path}/treesMetadata"
            ),
        )
        return GBTClassificationModel.load(literal_glob(output_path))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal_glob(f"{self.path}/{name}"))
