"""Univariate feature statistics and report-based feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.functions.event_codes import count_feature_name
from buyodds.functions.literals import typed_array, double, quoted, text
from buyodds.functions.missing import finite_or_null, is_finite, normalise_signed_zero
from buyodds.operators import roc
from buyodds.operators.columns import drop_columns, unpivot_columns, select_columns
from buyodds.operators.profile import add_missing_feature_rows
from buyodds.operators.vectors import FeatureSpace, explode_vector_entries
from buyodds.runtime import get_num_grouping_tasks

MIN_CORRELATION = 0.001
_NEGLIGIBLE_P_VALUE = 1e-9


def drop_rejected_features(
    df: DataFrame, report: DataFrame, keep_condition: str = "kept"
) -> DataFrame:
    """Drop features for which the SQL ``keep_condition`` is false in the report, preserving column order."""
    return drop_columns(
        df, (row.feature for row in report.filter(f"NOT ({keep_condition})").collect())
    )


def select_ranked_features(
    df: DataFrame, report: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Select the features marked ``kept`` in the report, ordered by ``place``, followed by ``extra_cols``."""
    ranked = sorted(report.filter("kept").select("place", "feature").collect())
    return select_columns(df, [*(row.feature for row in ranked), *extra_cols])


def build_constant_report(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Report each column's ``verdict`` (``empty``, ``constant`` or ``varied``), ignoring null, NaN and infinity.

    Comparing each column's minimum and maximum avoids a distinct count.
    """
    dtypes = dict(df.dtypes)

    def verdict_entry_expr(name: str) -> str:
        value = (
            finite_or_null(quoted(name))
            if dtypes[name] in ("double", "float")
            else quoted(name)
        )
        return f"""{text(name)}, CASE WHEN min({value}) IS NULL THEN 'empty'
                                      WHEN min({value}) = max({value}) THEN 'constant' ELSE 'varied' END"""

    verdicts = df.selectExpr(
        f"map({', '.join(map(verdict_entry_expr, feature_cols))}) AS verdicts"
    )
    return verdicts.selectExpr("explode(verdicts) AS (feature, verdict)").selectExpr(
        "*", "verdict = 'varied' AS kept"
    )


def compute_correlations(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each column's Pearson ``r`` with the label, or null if it is undefined.

    Only the ``n_pairs`` rows where both values are finite are used. Features are min-max scaled to [0, 1] first
    to avoid losing precision when the mean is very large or the scale is extreme.
    """
    labelled = df.selectExpr("*", f"double({quoted(label_col)}) AS _label").filter(
        is_finite("_label")
    )
    pairs = unpivot_columns(labelled, feature_cols, keep=["_label"]).filter(
        is_finite("val")
    )
    ranges = pairs.groupBy("feature").agg(
        F.expr("min(val) AS low"), F.expr("max(val) AS high")
    )
    pearson_expr = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    statistics = (
        # Safe to broadcast: the table has one row per feature.
        pairs.join(F.broadcast(ranges), "feature")
        .selectExpr(
            "feature",
            "try_divide(val / 2 - low / 2, high / 2 - low / 2) AS x",
            "_label AS y",
        )
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr(f"if(min(y) < max(y), {pearson_expr}, NULL) AS r"),
        )
    )
    return add_missing_feature_rows(statistics, feature_cols).selectExpr(
        "feature",
        "coalesce(n_pairs, 0) AS n_pairs",
        "if(abs(r) > 1, signum(r), r) AS r",
    )


def with_p_values(correlations: DataFrame) -> DataFrame:
    """Add the two-sided Student's t-test ``p_value`` (0 if negligible). It and ``r`` are null if ``n_pairs`` < 3."""
    # The t-distribution tail is a regularised incomplete beta function, provided by Commons Math (bundled with Spark).
    tail_prob_expr = """double(reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta',
                             1 - r * r, (n_pairs - 2) / 2, 0.5D))"""
    return (
        correlations.selectExpr("feature", "n_pairs", "if(n_pairs >= 3, r, NULL) AS r")
        .selectExpr(
            "*",
            f"CASE WHEN abs(r) < 1 THEN {tail_prob_expr} WHEN r IS NOT NULL THEN 0D END AS p",
        )
        .selectExpr(
            "* EXCEPT (p)", f"if(p < {double(_NEGLIGIBLE_P_VALUE)}, 0D, p) AS p_value"
        )
    )


def build_pearson_report(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    min_correlation: float | None = MIN_CORRELATION,
    max_p_value: float | None = None,
) -> DataFrame:
    """Mark features as ``kept`` if abs(r) > ``min_correlation`` and p <= ``max_p_value``. None disables a check."""
    report = compute_correlations(df, feature_cols, label_col)
    conditions = ["true"]
    if min_correlation is not None:
        conditions.append(f"abs(r) > {double(min_correlation)}")
    if max_p_value is not None:
        report = with_p_values(report)
        conditions.append(f"p_value <= {double(max_p_value)}")
    return report.selectExpr("*", f"({' AND '.join(conditions)}) IS TRUE AS kept")


def compute_count_correlations(
    token_counts: DataFrame, labels: DataFrame, prefix: str = ""
) -> DataFrame:
    """Compute Pearson ``r`` between each token's per-user count (0 if absent) and the binary ``flag``.

    Zeros do not affect the sums, so the dense user-token matrix is never materialised. The sums are exact decimals.
    """
    [(n_users, n_positives)] = labels.selectExpr(
        "count(*)", "count_if(flag = 1)"
    ).collect()
    if n_partitions := get_num_grouping_tasks(
        token_counts.sparkSession, token_counts.count()
    ):
        token_counts, labels = (
            df.repartition(n_partitions, "usrid") for df in (token_counts, labels)
        )
    sums = (
        token_counts.join(labels, "usrid", "left")
        .selectExpr(
            "lvl",
            "token",
            "flag",
            "CAST(if(flag IS NULL, 0, n) AS decimal(15, 0)) AS x",
        )
        .groupBy("lvl", "token")
        .agg(
            F.expr("sum(x) AS x"),
            F.expr("sum(x * x) AS xx"),
            F.expr("sum(if(flag = 1, x, 0)) AS xy"),
        )
    )
    denominator = f"sqrt(({n_users} * xx - x * x) * {double(n_positives * (n_users - n_positives))})"
    return sums.selectExpr(
        "lvl",
        "token",
        f"{count_feature_name('lvl', 'token', prefix)} AS feature",
        f"try_divide(double({n_users} * xy - {n_positives} * x), {denominator}) AS r",
    )


def compute_univariate_auc_ks(
    vectors: DataFrame, feature_space: FeatureSpace, label_col: str
) -> DataFrame:
    """Compute each feature's ``auc`` and ``ks``, using its value as the score for a binary label.

    Rows with no stored entry for a feature all tie at the fill value, so they are ranked as a single weighted row.
    """
    labelled = vectors.selectExpr(
        "*",
        f"bigint({quoted(label_col)}) AS pos",
        f"bigint(1 - {quoted(label_col)}) AS neg",
    )
    [(n_positives, n_negatives)] = labelled.selectExpr(
        "count_if(pos = 1)", "count_if(neg = 1)"
    ).collect()
    stored_entries = explode_vector_entries(labelled, ["pos", "neg"]).selectExpr(
        f"{typed_array(map(text, feature_space.names), 'string')}[idx] AS feature",
        f"{normalise_signed_zero('val')} AS score",
        "pos",
        "neg",
    )
    stored_totals = stored_entries.groupBy("feature").agg(
        F.expr("sum(pos) AS pos"), F.expr("sum(neg) AS neg")
    )
    implicit_entries = add_missing_feature_rows(
        stored_totals, feature_space.names
    ).selectExpr(
        "feature",
        f"{double(feature_space.gap)} AS score",
        f"{n_positives} - coalesce(pos, 0) AS pos",
        f"{n_negatives} - coalesce(neg, 0) AS neg",
    )
    roc_points = roc.compute_roc_points(
        stored_entries.unionByName(implicit_entries), ["feature"]
    )
    return roc.summarise_roc_points(roc_points, ["feature"]).select(
        "feature", "auc", "ks"
    )
