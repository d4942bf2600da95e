"""Four-stage feature selection from a table's moments. Each stage filters the features kept by the previous one."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buyodds.operators.collinearity import VIF_THRESHOLD, compute_vif
from buyodds.operators.columns import match_column_names
from buyodds.operators.lasso import (
    MAX_ITERATIONS,
    DEFAULT_PENALTY,
    fit_lasso_from_moments,
    rank_terms,
)
from buyodds.operators.moments import Moments
from buyodds.operators.selection import MIN_CORRELATION, with_p_values
from buyodds.runtime import create_small_dataframe

KEPT = "kept"


@dataclass(frozen=True)
class ScreeningThresholds:
    """Thresholds that a feature must meet to be kept. A threshold of None disables its check.

    The ``constant`` stage drops features with at most one distinct value. The ``correlation`` stage requires an
    absolute correlation with the label above ``min_correlation`` and a p-value of at most ``max_p_value``. The
    ``collinear`` stage drops, in one pass, all features matched by ``vif_mode`` and ``vif_patterns`` whose variance
    inflation factor exceeds ``max_vif``. The ``lasso`` stage then keeps the ``max_features`` largest coefficients.
    """

    min_correlation: float | None = MIN_CORRELATION
    max_p_value: float | None = None
    max_vif: float | None = VIF_THRESHOLD
    vif_mode: str = "all"
    vif_patterns: Sequence[str] = ()
    max_features: int | None = None
    penalty: float = DEFAULT_PENALTY
    max_iterations: int = MAX_ITERATIONS
    rank_by: str = "signed"

    def __post_init__(self):
        # Both calls raise on an unknown option, so invalid settings fail before any data is scanned.
        match_column_names([], self.vif_mode)
        rank_terms([], self.rank_by)
        for name in (
            "min_correlation",
            "max_p_value",
            "max_vif",
            "max_features",
            "penalty",
            "max_iterations",
        ):
            if (getattr(self, name) or 0) < 0:
                raise ValueError(f"{name} must not be negative")


class ScreeningResult(NamedTuple):
    """A feature's metrics from each stage it reached. ``verdict`` is the stage that dropped it, or ``kept``."""

    feature: str
    r: float | None = None
    p_value: float | None = None
    vif: float | None = None
    coefficient: float | None = None
    place: int | None = None
    verdict: str = KEPT


def screen_features(
    spark: SparkSession,
    moments: Moments,
    label_column: str,
    thresholds: ScreeningThresholds,
) -> list[ScreeningResult]:
    """Return a screening result for every column of ``moments`` except the label."""
    non_constant = set(moments.varied)
    features = (name for name in moments.names if name != label_column)
    results = {
        name: ScreeningResult(
            name, verdict=KEPT if name in non_constant else "constant"
        )
        for name in features
    }

    def get_remaining_features() -> list[str]:
        return [name for name, result in results.items() if result.verdict == KEPT]

    def record_result(name: str, stage: str, passed: bool, **metrics) -> None:
        results[name] = results[name]._replace(
            verdict=KEPT if passed else stage, **metrics
        )

    for name, r, p_value in _compute_label_correlations(
        spark, moments.only([*get_remaining_features(), label_column]), label_column
    ):
        is_correlated = thresholds.min_correlation is None or (
            r is not None and abs(r) > thresholds.min_correlation
        )
        is_significant = thresholds.max_p_value is None or (
            p_value is not None and p_value <= thresholds.max_p_value
        )
        is_untested = thresholds.max_p_value is not None and p_value is None
        record_result(
            name,
            "correlation",
            is_correlated and is_significant,
            r=None if is_untested else r,
            p_value=p_value,
        )
    if thresholds.max_vif is not None:
        candidates = set(
            match_column_names(
                get_remaining_features(), thresholds.vif_mode, thresholds.vif_patterns
            )
        )
        for name, vif in compute_vif(moments.only(get_remaining_features())).items():
            record_result(
                name,
                "collinear",
                name not in candidates or vif <= thresholds.max_vif,
                vif=vif,
            )
    if thresholds.max_features is not None:
        terms = fit_lasso_from_moments(
            moments.only([*get_remaining_features(), label_column]),
            label_column,
            thresholds.penalty,
            thresholds.max_iterations,
        )
        for rank, term in enumerate(rank_terms(terms, thresholds.rank_by), 1):
            record_result(
                term.feature,
                "lasso",
                rank <= thresholds.max_features,
                coefficient=term.coefficient,
                place=rank,
            )
    return list(results.values())


def get_kept_features(results: Sequence[ScreeningResult]) -> list[str]:
    """Return the kept features sorted by Lasso rank (``place``), or in input order if they are unranked."""
    return [
        result.feature
        for result in sorted(results, key=lambda result: result.place or 0)
        if result.verdict == KEPT
    ]


def build_screening_report(
    spark: SparkSession, results: Sequence[ScreeningResult]
) -> DataFrame:
    """Build a DataFrame of screening results with one row per feature."""
    schema = "feature string, r double, p_value double, vif double, coefficient double, place int, verdict string"
    return create_small_dataframe(spark, results, schema)


def _compute_label_correlations(
    spark: SparkSession, moments: Moments, label_column: str
) -> list[tuple[str, float | None, float | None]]:
    """Return each feature's Pearson ``r`` with the label and its p-value.

    Both are None if the label is constant. The p-value is also None if there are fewer than three rows.
    """
    features = [name for name in moments.names if name != label_column]
    if label_column not in moments.varied:
        return [(name, None, None) for name in features]
    correlations = {
        name: max(-1.0, min(1.0, value))
        for name, value in moments.correlations_with(label_column).items()
    }
    rows = [(name, moments.n_rows, correlations[name]) for name in features]
    p_values_df = with_p_values(
        create_small_dataframe(spark, rows, "feature string, n_pairs bigint, r double")
    )
    return [
        (name, correlations[name], p_value)
        for name, p_value in p_values_df.select("feature", "p_value").collect()
    ]
