"""Binary classification metrics: ROC curve, AUC and the Kolmogorov-Smirnov (KS) statistic.

Every operator takes rows with a ``label`` and a ``score`` and evaluates each combination of the ``groups`` columns
independently. A row is valid if its label is 0 or 1 and its score is finite. Scores at or above a threshold are
predicted positive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.functions.literals import typed_array, double, quoted
from buyodds.functions.missing import is_finite, normalise_signed_zero
from buyodds.operators.ranking import (
    SLICE_COLUMN,
    Slices,
    partition_by_clause,
    with_running_totals,
)


def pair_count_expr(left: str, right: str) -> str:
    """Return SQL for the exact product of two row counts, using decimals to avoid bigint overflow."""
    return f"CAST({left} AS decimal(18, 0)) * CAST({right} AS decimal(18, 0))"


def get_valid_scores(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return valid rows as ``(*groups, score, pos, neg)``, where ``pos`` and ``neg`` are 0/1 class indicators."""
    return rows.filter(f"label IN (0, 1) AND {is_finite('score')}").selectExpr(
        *map(quoted, groups),
        f"{normalise_signed_zero('score')} AS score",
        "bigint(label) AS pos",
        "bigint(1 - label) AS neg",
    )


def _aggregate_by_score(scores_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    return scores_df.groupBy(*groups, "score").agg(
        F.expr("sum(pos) AS pos"), F.expr("sum(neg) AS neg")
    )


def _with_cumulative_counts(sliced_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    return with_running_totals(
        sliced_df, groups, "score", ["pos", "neg"], descending=True
    ).withColumnsRenamed(
        {
            "pos_running": "tp",
            "neg_running": "fp",
            "pos_total": "positives",
            "neg_total": "negatives",
        }
    )


def compute_roc_points(scores_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ``pos``, ``neg``, cumulative ``tp`` and ``fp``, and the group's class sizes for each distinct score.

    A row of ``scores_df`` may represent any number of positives and negatives.
    """
    return _with_cumulative_counts(
        Slices.fit(scores_df, "score").assign(_aggregate_by_score(scores_df, groups)),
        groups,
    )


def summarise_roc_points(points_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``compute_roc_points`` output to ``positives``, ``negatives``, ``auc``, ``ks`` and ``ks_threshold``."""
    ks_numerator = (
        f"{pair_count_expr('tp', 'negatives')} - {pair_count_expr('fp', 'positives')}"
    )
    totals_df = points_df.groupBy(*groups).agg(
        F.expr("coalesce(max(positives), 0) AS positives"),
        F.expr("coalesce(max(negatives), 0) AS negatives"),
        F.expr(f"sum({pair_count_expr('neg', '2 * tp - pos')}) AS twice_won"),
        F.expr(f"max(struct(greatest({ks_numerator}, 0) AS gap, score)) AS widest"),
    )
    total_pairs = "double(positives) * negatives"
    return totals_df.selectExpr(
        *map(quoted, groups),
        "positives",
        "negatives",
        f"try_divide(double(twice_won), 2 * {total_pairs}) AS auc",
        f"try_divide(double(widest.gap), {total_pairs}) AS ks",
        f"if({total_pairs} > 0, widest.score, NULL) AS ks_threshold",
    )


def compute_roc_curve(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve with one point per distinct score. A rate is null if its class is absent."""
    return compute_roc_points(get_valid_scores(rows, groups), groups).selectExpr(
        *map(quoted, groups),
        "score AS threshold",
        "tp",
        "fp",
        "try_divide(tp, positives) AS tpr",
        "try_divide(fp, negatives) AS fpr",
    )


def auc_ks(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the exact AUC, counting ties as half, and KS, the maximum signed difference ``tpr - fpr``.

    ``ks_threshold`` is the highest score that attains the KS, or the maximum score if the difference is never
    positive. All three are null if a class is absent.
    """
    return summarise_roc_points(
        compute_roc_points(get_valid_scores(rows, groups), groups), groups
    )


def auc(
    rows: DataFrame, groups: Sequence[str] = (), slices: Slices | None = None
) -> DataFrame:
    """Compute only the exact ``auc``, ``positives`` and ``negatives``, in one scan if score ``slices`` are given.

    No group-wide running totals are needed per row: each slice counts its own concordant pairs, and pairs across
    slices are derived from the per-slice class counts.
    """

    def aggregate_concordant_pairs(
        counts_df: DataFrame, keys: Sequence[str], order_column: str
    ) -> DataFrame:
        positives_above = f"sum(pos) OVER ({partition_by_clause(keys)} ORDER BY {order_column} DESC ROWS UNBOUNDED PRECEDING) - pos AS above"
        agg_exprs = (
            "sum(pos) AS pos",
            "sum(neg) AS neg",
            "sum(won + double(neg) * above) AS won",
        )
        return (
            counts_df.selectExpr("*", positives_above)
            .groupBy(*keys)
            .agg(*map(F.expr, agg_exprs))
        )

    scores_df = get_valid_scores(rows, groups)
    score_counts_df = (slices or Slices.fit(scores_df, "score")).assign(
        _aggregate_by_score(scores_df, groups)
    )
    slice_counts_df = aggregate_concordant_pairs(
        score_counts_df.selectExpr("*", "0.5D * pos * neg AS won"),
        [*groups, SLICE_COLUMN],
        "score",
    )
    return aggregate_concordant_pairs(slice_counts_df, groups, SLICE_COLUMN).selectExpr(
        *map(quoted, groups),
        "coalesce(pos, 0) AS positives",
        "coalesce(neg, 0) AS negatives",
        "try_divide(won, double(pos) * neg) AS auc",
    )


def sketched_auc_ks(
    rows: DataFrame, groups: Sequence[str] = (), quantiles: int = 1000
) -> DataFrame:
    """Approximate AUC and KS to within ``1.2 / quantiles`` in one scan, shuffling only sketches.

    Each class is represented by equally weighted quantiles of its scores. This bounds the error in its CDF by
    ``0.6 / quantiles`` everywhere, regardless of class imbalance or clustered or tied scores.
    """
    probabilities = typed_array(
        (double((i + 0.5) / quantiles) for i in range(quantiles)), "double"
    )
    quantiles_df = (
        get_valid_scores(rows, groups)
        .groupBy(*groups, "pos", "neg")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"approx_percentile(score, {probabilities}, {10 * quantiles}) AS scores"
            ),
        )
        .selectExpr(
            *map(quoted, groups),
            "explode(scores) AS score",
            "pos * n AS pos",
            "neg * n AS neg",
        )
    )
    points_df = _with_cumulative_counts(
        _aggregate_by_score(quantiles_df, groups).selectExpr(
            "*", f"0 AS {SLICE_COLUMN}"
        ),
        groups,
    )
    return summarise_roc_points(points_df, groups).selectExpr(
        *map(quoted, groups),
        f"positives div {quantiles} AS positives",
        f"negatives div {quantiles} AS negatives",
        "auc",
        "ks",
    )


def interpolate_roc_curve(
    rows: DataFrame, groups: Sequence[str] = (), n_steps: int = 100
) -> DataFrame:
    """Interpolate the TPR on an evenly spaced FPR grid from 0 to 1, for groups with both classes.

    Each segment emits the grid points in its half-open interval ``[left, right)``. A point on a vertical segment
    therefore gets the highest TPR, and no join against the grid is needed.
    """
    max_step = n_steps - 1
    segments_df = (
        compute_roc_points(get_valid_scores(rows, groups), groups)
        .filter("positives > 0 AND negatives > 0")
        .selectExpr(
            "*",
            f"((fp - neg) * {max_step} + negatives - 1) div nullif(negatives, 0) AS first_step",
            f"""(fp * {max_step} + negatives - 1) div nullif(negatives, 0)
                - int(fp < negatives OR tp < positives) AS last_step""",
        )
        .filter("first_step <= last_step")
        .selectExpr("*", "explode(sequence(int(first_step), int(last_step))) AS step")
    )
    segment_fraction = (
        f"(step * negatives - (fp - neg) * {max_step}) / (neg * {max_step})"
    )
    return segments_df.selectExpr(
        *map(quoted, groups),
        "step",
        f"step / {max_step} AS fpr",
        f"if(step = {max_step}, 1D, (tp - pos + pos * ({segment_fraction})) / positives) AS tpr",
    )


def compute_pass_ratio_thresholds(
    rows: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """For each ``percent`` from 1 to 100, find the highest threshold that at least that percentage of rows pass.

    Tied scores pass together, so the actual ``pass_ratio`` may be higher. ``lift`` is precision divided by the base
    rate. Both ``lift`` and ``recall`` are null if there are no positives.
    """
    group_size = "(positives + negatives)"
    percent_ranges_df = compute_roc_points(
        get_valid_scores(rows, groups), groups
    ).selectExpr(
        "*",
        f"(tp + fp - pos - neg) * 100 div {group_size} + 1 AS first_percent",
        f"(tp + fp) * 100 div {group_size} AS last_percent",
    )
    return percent_ranges_df.filter("first_percent <= last_percent").selectExpr(
        *map(quoted, groups),
        "explode(sequence(int(first_percent), int(last_percent))) AS percent",
        "score AS threshold",
        f"(tp + fp) / {group_size} AS pass_ratio",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, positives) AS recall",
        f"try_divide(tp / (tp + fp), positives / {group_size}) AS lift",
    )
