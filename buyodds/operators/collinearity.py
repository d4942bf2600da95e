"""Multicollinearity diagnostics based on the variance inflation factor (VIF)."""

import math
from collections.abc import Mapping, Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from buyodds.operators.columns import match_column_names
from buyodds.operators.gram import TILE_SIZE
from buyodds.operators.inverse import compute_inverse_diagonal
from buyodds.operators.moments import Moments
from buyodds.runtime import create_small_dataframe

VIF_THRESHOLD = 10.0
_INFINITE_VIF_THRESHOLD = 1e6
_TIE_TOLERANCE = 1e-6


def compute_vif(moments: Moments, tile: int = TILE_SIZE) -> dict[str, float]:
    """Return the VIF of each non-constant feature. Values above one million are reported as infinity.

    The VIF is ``1 / (1 - R2)`` from regressing a feature on all others plus an intercept, which equals the diagonal of
    the inverse correlation matrix. Uses eigendecomposition for up to ``tile`` features and block elimination beyond
    that. With either method, an exact linear dependence affects only the features involved in it.
    """
    if len(names := moments.varied) > tile:
        vifs = compute_inverse_diagonal(
            moments.correlation, np.flatnonzero(moments.spread > 0), tile
        )
    else:
        eigenvalues, eigenvectors = np.linalg.eigh(moments.only(names).correlation)
        eigenvalue_floor = np.finfo(float).eps * eigenvalues.max(initial=1.0)
        vifs = eigenvectors**2 @ (1 / np.maximum(eigenvalues, eigenvalue_floor))
    return dict(
        zip(
            names,
            np.where(vifs > _INFINITE_VIF_THRESHOLD, math.inf, vifs).tolist(),
            strict=True,
        )
    )


def build_vif_report(
    spark: SparkSession,
    moments: Moments,
    selection_rules: Mapping[str, tuple[str, Sequence[str]]] | None = None,
    threshold: float = VIF_THRESHOLD,
) -> DataFrame:
    """Return each feature's ``vif`` (null if constant) and whether a single-pass filter at ``threshold`` keeps it.

    ``selection_rules`` maps each boolean output column to a mode and patterns (see ``match_column_names``) that select
    the features eligible to be dropped. The default is one column, ``kept``, for which all features are eligible.
    """
    selection_rules = selection_rules or {"kept": ("all", ())}
    candidate_sets = [
        set(match_column_names(moments.names, *rule))
        for rule in selection_rules.values()
    ]
    vifs = compute_vif(moments)
    rows = [
        (
            name,
            vifs.get(name),
            *(
                name not in candidates or vifs.get(name, 1) <= threshold
                for candidates in candidate_sets
            ),
        )
        for name in moments.names
    ]
    return create_small_dataframe(
        spark,
        rows,
        "feature string, vif double, "
        + ", ".join(f"{name} boolean" for name in selection_rules),
    )


def build_stepwise_vif_report(
    spark: SparkSession, moments: Moments, threshold: float = VIF_THRESHOLD
) -> DataFrame:
    """Repeatedly drop the feature with the highest VIF (last by name on ties) until none exceeds ``threshold``.

    Returns ``(feature, dropped_in, vif)``: the step at which each feature was dropped (null if kept) and its last VIF.
    """
    remaining, results = moments.varied, dict.fromkeys(moments.names, (None, None))
    for step in count(1):
        vifs = compute_vif(moments.only(remaining))
        max_vif = max(vifs.values(), default=0)
        if max_vif <= threshold:
            results |= {name: (None, vif) for name, vif in vifs.items()}
            break
        feature_to_drop = max(
            name for name, vif in vifs.items() if vif >= max_vif * (1 - _TIE_TOLERANCE)
        )
        results[feature_to_drop] = step, vifs[feature_to_drop]
        remaining.remove(feature_to_drop)
    rows = [(name, *result) for name, result in results.items()]
    return create_small_dataframe(
        spark, rows, "feature string, dropped_in int, vif double"
    )
