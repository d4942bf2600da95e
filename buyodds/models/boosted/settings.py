"""Configuration for gradient-boosted tree models."""

import math
from dataclasses import dataclass, fields
from typing import Literal

from pyspark.ml.classification import GBTClassifier

from buyodds.functions.literals import double

# Upper bound on one row's contribution to the Hessian of the log-loss.
_HESSIAN_PER_ROW = 0.25


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters and training options for a boosted model.

    Each tree samples ``row_share`` of the rows, and each split samples ``column_share`` of the features, discretised
    into at most ``max_bins`` bins. ``min_child_weight`` is the minimum Hessian sum per leaf, enforced as four rows per
    unit. ``positive_weight`` is the sample weight for label 1. Early stopping keeps the round with the best held-out
    ``stop_on`` metric once ``patience`` further trees fail to improve it. Training rows are split into ``shards``
    partitions; see ``get_num_tree_shards``.
    """

    max_trees: int = 437
    max_depth: int = 5
    rate: float = 0.02
    row_share: float = 0.5
    column_share: float = 0.49
    max_bins: int = 32
    min_child_weight: float = 2.0
    min_gain: float = 0.0
    positive_weight: float = 1.0
    stop_on: Literal["auc", "logloss"] | None = "auc"
    patience: int = 30
    shards: int = 0
    seed: int = 2018

    def __post_init__(self):
        if self.stop_on not in ("auc", "logloss", None):
            raise ValueError(
                f"Unknown stop_on {self.stop_on!r}; choose 'auc', 'logloss' or None"
            )
        for name in (
            "max_trees",
            "max_depth",
            "patience",
            "min_child_weight",
            "positive_weight",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        # Coerce to float because configs are identified by their JSON form, in which 3 and 3.0 differ.
        for name in (field.name for field in fields(self) if field.type is float):
            object.__setattr__(self, name, float(getattr(self, name)))

    def params(self, n_trees: int) -> dict[str, object]:
        """Return the MLlib parameters for fitting the first ``n_trees`` trees."""
        return {
            "maxIter": n_trees,
            "maxDepth": self.max_depth,
            "stepSize": self.rate,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": str(self.column_share),
            "maxBins": self.max_bins,
            "minInstancesPerNode": math.ceil(self.min_child_weight / _HESSIAN_PER_ROW),
            # Prevent splits whose gain is only floating-point error.
            "minInfoGain": max(self.min_gain, 1e-12),
            "seed": self.seed,
        }

    def estimator(self, n_trees: int) -> GBTClassifier:
        """Build an estimator for the first ``n_trees`` trees that reads ``_features``, ``_label`` and ``_weight``."""
        return GBTClassifier(
            featuresCol="_features",
            labelCol="_label",
            weightCol="_weight",
            **self.params(n_trees),
        )

    def row_weight(self) -> str:
        """Return a SQL expression for the sample weight, based on ``_label``."""
        return f"if(_label = 1, {double(self.positive_weight)}, 1D)"
