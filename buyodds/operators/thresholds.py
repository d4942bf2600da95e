"""Model evaluation at fixed thresholds: confusion matrices, the recommended threshold and error metrics.

Inputs are the same as in ``roc``. Here a row is predicted positive only if its score is strictly above the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.functions.literals import double, quoted
from buyodds.operators.roc import auc_ks, get_valid_scores

PROBABILITY_FLOOR = 1e-7


def _safe_divide_expr(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def build_threshold_histogram(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``pos`` and ``neg`` by group and ``passed``, the number of thresholds (0.01 to 0.99) the score exceeds.

    The result has at most 100 rows per group and determines all 99 confusion matrices. ``df`` may be streaming.
    """
    nearest_step = "int(rint(least(greatest(score, 0.01D), 0.99D) * 100))"
    return (
        get_valid_scores(df, group_cols)
        .selectExpr(
            "*", f"{nearest_step} - int(score <= {nearest_step} / 100) AS passed"
        )
        .groupBy(*group_cols, "passed")
        .agg(F.expr("sum(pos) AS pos"), F.expr("sum(neg) AS neg"))
    )


def build_confusion_table(
    histogram: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Expand a threshold histogram into one row of counts and metrics per ``step`` from 1 to 99. 0 / 0 returns 0."""

    def count_expr(count_col: str, comparison: str) -> str:
        return f"aggregate(bins, 0L, (total, bin) -> total + if(bin.passed {comparison} step, bin.{count_col}, 0))"

    counts = (
        histogram.groupBy(*group_cols)
        .agg(F.expr("collect_list(struct(passed, pos, neg)) AS bins"))
        .selectExpr("*", "explode(sequence(1, 99)) AS step")
        .selectExpr(
            *map(quoted, group_cols),
            "step",
            "step / 100 AS threshold",
            f"{count_expr('pos', '>=')} AS tp",
            f"{count_expr('neg', '>=')} AS fp",
            f"{count_expr('pos', '<')} AS fn",
            f"{count_expr('neg', '<')} AS tn",
        )
    )
    return counts.selectExpr(
        "*",
        f"{_safe_divide_expr('tp + tn', 'tp + fp + fn + tn')} AS accuracy",
        f"{_safe_divide_expr('tp + fp', 'tp + fp + fn + tn')} AS pass_ratio",
        f"{_safe_divide_expr('tn', 'tn + fn')} AS precision_0",
        f"{_safe_divide_expr('tn', 'tn + fp')} AS recall_0",
        f"{_safe_divide_expr('2 * tn', '2 * tn + fn + fp')} AS f1_0",
        f"{_safe_divide_expr('tp', 'tp + fp')} AS precision_1",
        f"{_safe_divide_expr('tp', 'tp + fn')} AS recall_1",
        f"{_safe_divide_expr('2 * tp', '2 * tp + fn + fp')} AS f1_1",
        "tn + fp AS support_0",
        "tp + fn AS support_1",
    )


def sweep_thresholds(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, accuracy, pass ratio and per-class precision, recall and F1 at 99 thresholds."""
    return build_confusion_table(build_threshold_histogram(df, group_cols), group_cols)


def compute_recommended_threshold(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the KS threshold, rounded to two decimal places, and its metrics for each group with both classes.

    The metrics are null if the rounded threshold is outside [0.01, 0.99]. ``group_cols`` must not contain nulls.
    """
    metric_cols = ["pass_ratio", "precision_0", "recall_0", "precision_1", "recall_1"]
    ks_thresholds = (
        auc_ks(df, group_cols)
        .filter("auc IS NOT NULL")
        .selectExpr("*", "rint(ks_threshold * 100) / 100 AS cut")
    )
    metrics = sweep_thresholds(df, group_cols).withColumnRenamed("threshold", "cut")
    return ks_thresholds.join(metrics, [*group_cols, "cut"], "left").select(
        *group_cols, "ks_threshold", "cut", *metric_cols
    )


def compute_error_metrics(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute RMSE, log-loss with probabilities clipped away from 0 and 1, and accuracy at a threshold of 0.5."""
    likelihood = "if(pos = 1, score, 1 - score)"
    clipped = f"least(greatest({likelihood}, {double(PROBABILITY_FLOOR)}), {double(1 - PROBABILITY_FLOOR)})"
    return (
        get_valid_scores(df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sqrt(avg((score - pos) * (score - pos))) AS rmse"),
            F.expr(f"avg(-ln({clipped})) AS logloss"),
            F.expr("avg(double((score > 0.5D) = (pos = 1))) AS accuracy"),
        )
    )
