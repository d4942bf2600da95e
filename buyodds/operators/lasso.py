"""Rank features by their Lasso (L1-regularised linear regression) coefficients.

With an unpenalised intercept and standardised features, the coefficients minimise half the mean squared error plus
``penalty`` times their L1 norm. Narrow tables are fitted from their moments, which require a single scan. Wide, sparse
tables are fitted with MLlib, which scans the data many times but never builds the Gram matrix.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.functions.literals import quoted
from buyodds.operators.moments import Moments
from buyodds.operators.scaled import ScaledVectors
from buyodds.operators.vectors import (
    VECTOR_COLUMNS,
    FeatureSpace,
    build_sparse_vector,
    explode_vector_entries,
)
from buyodds.runtime import create_small_dataframe

DEFAULT_PENALTY = 0.001
MAX_ITERATIONS = 100_000
_RANKING_KEYS = {"signed": float, "absolute": abs}
_TOLERANCE = 1e-9
# Maximum violation of the KKT optimality conditions in a distributed fit, for a label with standard deviation <= 1.
_MAX_OPTIMALITY_GAP = 2e-5
# MLlib stops when the loss improves by less than the tolerance, which does not guarantee a small optimality gap.
_SOLVER_TOLERANCES = (1e-8, 1e-12)


class LassoTerm(NamedTuple):
    """A feature's mean, population standard deviation and standardised coefficient."""

    feature: str
    centre: float
    spread: float
    coefficient: float


def _solve_coefficients(
    correlation: np.ndarray, label_cov: np.ndarray, alpha: float, max_iterations: int
) -> np.ndarray:
    """Minimise ``w'Cw / 2 - label_cov'w + alpha |w|`` using accelerated proximal gradient (FISTA) with restarts."""
    step_size = 1 / np.linalg.eigvalsh(correlation).max(initial=1.0)
    tolerance = _TOLERANCE * np.abs(label_cov).max(initial=1.0)
    weights = lookahead = np.zeros_like(label_cov)
    momentum_steps = 0
    for _ in range(max_iterations):
        gradient_update = lookahead + step_size * (label_cov - correlation @ lookahead)
        next_weights = gradient_update - np.clip(
            gradient_update, -step_size * alpha, step_size * alpha
        )
        if np.abs(next_weights - lookahead).max(initial=0) <= step_size * tolerance:
            return next_weights
        momentum_steps = (
            0
            if (lookahead - next_weights) @ (next_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = next_weights, next_weights + momentum_steps / (
            momentum_steps + 3
        ) * (next_weights - weights)
    raise ArithmeticError(
        f"The Lasso fit did not converge in {max_iterations} iterations"
    )


def fit_lasso_from_moments(
    moments: Moments,
    label_col: str,
    penalty: float = DEFAULT_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> list[LassoTerm]:
    """Regress ``label_col`` on the other columns. The moments are sufficient statistics for the loss."""
    feature_moments = moments.only(
        [name for name in moments.names if name != label_col]
    )
    label_correlations = moments.correlations_with(label_col)
    label_cov = (
        np.array([label_correlations[name] for name in feature_moments.names])
        * moments.only([label_col]).spread
    )
    coefficients = _solve_coefficients(
        feature_moments.correlation, label_cov, penalty, max_iterations
    )
    return _build_terms(
        feature_moments.names,
        feature_moments.mean,
        feature_moments.spread,
        coefficients,
    )


def fit_lasso_from_vectors(
    vectors_df: DataFrame,
    feature_space: FeatureSpace,
    label_col: str,
    penalty: float = DEFAULT_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> list[LassoTerm]:
    """Regress ``label_col``, which must have no missing values, on sparse vectors from a saved or checkpointed table.

    Each task holds only a few values per feature. An extra scan verifies optimality, and the fit raises if that fails.
    """
    labelled_df = vectors_df.selectExpr(
        f"double({quoted(label_col)}) AS label", *VECTOR_COLUMNS
    )
    scaled = ScaledVectors.of(labelled_df, feature_space, ["label"])
    coefficients = np.zeros(feature_space.width)
    [(label_stddev,)] = scaled.rows.selectExpr(
        "if(min(label) < max(label), stddev_pop(label), 0D)"
    ).collect()
    if label_stddev and scaled.spread.any():
        coefficients = _fit_distributed(
            scaled, penalty, max_iterations, _MAX_OPTIMALITY_GAP * max(label_stddev, 1)
        )
    return _build_terms(
        feature_space.names, *scaled.raw_statistics(), scaled.by_feature(coefficients)
    )


def _fit_distributed(
    scaled: ScaledVectors, penalty: float, max_iterations: int, max_gap: float
) -> np.ndarray:
    train_df = scaled.rows.withColumn(
        "features", build_sparse_vector(len(scaled.spread), *VECTOR_COLUMNS)
    )
    # Adjust the penalty because MLlib standardises by the sample, not the population, standard deviation.
    reg_param = penalty * math.sqrt(1 - 1 / scaled.n_rows)
    estimator = LinearRegression(
        regParam=reg_param, elasticNetParam=1, solver="l-bfgs", maxIter=max_iterations
    )
    for tolerance in _SOLVER_TOLERANCES:
        model = estimator.setTol(tolerance).fit(train_df)
        coefficients = model.coefficients.toArray() * scaled.spread
        if (
            gap := _compute_optimality_gap(
                scaled, model.transform(train_df), coefficients, penalty
            )
        ) <= max_gap:
            return coefficients
    raise ArithmeticError(
        f"The Lasso fit did not converge in {max_iterations} iterations; it is off by {gap:.1e}"
    )


def _compute_optimality_gap(
    scaled: ScaledVectors,
    predictions_df: DataFrame,
    coefficients: np.ndarray,
    penalty: float,
) -> float:
    """Return the largest violation of the KKT optimality conditions.

    At an optimum, a standardised feature's covariance with the residual equals the penalty times the sign of its
    coefficient, or is at most the penalty in magnitude if the coefficient is zero.
    """
    residuals_df = predictions_df.selectExpr(
        "label - prediction AS residual", *VECTOR_COLUMNS
    )
    mean_products = 0 * coefficients
    sums_df = (
        explode_vector_entries(residuals_df, ["residual"])
        .groupBy("idx")
        .agg(F.expr("sum(val * residual)"))
    )
    for idx, total in sums_df.collect():
        mean_products[idx] = total / scaled.n_rows
    covariance = (
        mean_products
        - scaled.mean * residuals_df.selectExpr("avg(residual)").first()[0]
    )
    neg_gradient = np.divide(
        covariance,
        scaled.spread,
        out=np.zeros_like(covariance),
        where=scaled.spread > 0,
    )
    return np.where(
        coefficients == 0,
        np.abs(neg_gradient) - penalty,
        np.abs(neg_gradient - penalty * np.sign(coefficients)),
    ).max()


def _build_terms(names: Iterable[str], *stats: np.ndarray) -> list[LassoTerm]:
    return [
        LassoTerm(*term)
        for term in zip(
            names, *((values + 0.0).tolist() for values in stats), strict=True
        )
    ]


def rank_terms(terms: Iterable[LassoTerm], rank_by: str = "signed") -> list[LassoTerm]:
    """Sort terms by ``signed`` or ``absolute`` coefficient in descending order, breaking ties by feature name."""
    if rank_by not in _RANKING_KEYS:
        raise ValueError(
            f"Unknown ranking {rank_by!r}; choose from {', '.join(_RANKING_KEYS)}"
        )
    return sorted(
        terms,
        key=lambda term: (-_RANKING_KEYS[rank_by](term.coefficient), term.feature),
    )


def build_ranking_table(
    spark: SparkSession,
    terms: Iterable[LassoTerm],
    n_features: int,
    rank_by: str = "signed",
) -> DataFrame:
    """Return ``(feature, centre, spread, coefficient, place, kept)``, marking the top ``n_features`` as ``kept``."""
    rows = [
        (*term, rank, rank <= n_features)
        for rank, term in enumerate(rank_terms(terms, rank_by), 1)
    ]
    schema = "feature string, centre double, spread double, coefficient double, place int, kept boolean"
    return create_small_dataframe(spark, rows, schema)


def build_lasso_report(
    spark: SparkSession,
    moments: Moments,
    label_col: str,
    n_features: int = 100,
    alpha: float = DEFAULT_PENALTY,
    rank_by: str = "signed",
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a Lasso model with penalty ``alpha`` from ``moments`` and rank the features; see ``build_ranking_table``."""
    return build_ranking_table(
        spark,
        fit_lasso_from_moments(moments, label_col, alpha, max_iterations),
        n_features,
        rank_by,
    )
