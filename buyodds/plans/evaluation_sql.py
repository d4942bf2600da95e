"""DuckDB reference queries for the jobs in ``evaluation``."""

_SCORES_CTE = """
counted AS (
    SELECT {run} AS run_name, model, label, score + 0.0 AS score FROM (
        SELECT *, unnest(['net', 'tree']) AS model, unnest([net_score, tree_score]) AS score FROM scored_rows
    ) WHERE label IN (0, 1) AND isfinite(score)
), points AS (
    SELECT run_name, model, score, sum(label) AS pos, sum(1 - label) AS neg,
           sum(sum(label)) OVER so_far AS tp, sum(sum(1 - label)) OVER so_far AS fp,
           sum(sum(label)) OVER whole AS positives, sum(sum(1 - label)) OVER whole AS negatives
    FROM counted GROUP BY run_name, model, score
    WINDOW whole AS (PARTITION BY run_name, model), so_far AS (PARTITION BY run_name, model ORDER BY score DESC)
), summaries AS (
    SELECT run_name, model, (positives + negatives)::BIGINT AS n,
           positives::BIGINT AS positives, negatives::BIGINT AS negatives,
           sum(pos * (negatives - fp + neg / 2)) / nullif(positives * negatives, 0) AS auc,
           max(tp * negatives - fp * positives) / nullif(positives * negatives, 0) AS ks,
           CASE WHEN positives * negatives = 0 THEN NULL
                WHEN max(tp * negatives - fp * positives) = 0 THEN max(score)
                ELSE first(score ORDER BY tp * negatives - fp * positives DESC, score DESC) END AS ks_threshold
    FROM points GROUP BY run_name, model, points.positives, points.negatives
), confusion AS (
    SELECT run_name, model, step::INT AS step, step / 100 AS threshold,
           count(*) FILTER (label = 1 AND score > step / 100) AS tp,
           count(*) FILTER (label = 0 AND score > step / 100) AS fp,
           count(*) FILTER (label = 1 AND score <= step / 100) AS fn,
           count(*) FILTER (label = 0 AND score <= step / 100) AS tn
    FROM (SELECT *, unnest(range(1, 100)) AS step FROM counted) GROUP BY ALL
), sweep AS (
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, (tp + fp) / (tp + fp + fn + tn) AS pass_ratio,
           tn / greatest(tn + fn, 1) AS precision_0, tn / greatest(tn + fp, 1) AS recall_0,
           CASE WHEN tn = 0 THEN 0 ELSE 2 / (1 / precision_0 + 1 / recall_0) END AS f1_0,
           tp / greatest(tp + fp, 1) AS precision_1, tp / greatest(tp + fn, 1) AS recall_1,
           CASE WHEN tp = 0 THEN 0 ELSE 2 / (1 / precision_1 + 1 / recall_1) END AS f1_1,
           tn + fp AS support_0, tp + fn AS support_1
    FROM confusion
)"""
_PER_RUN_CTE = _SCORES_CTE.format(run="run_name")
_POOLED_CTE = _SCORES_CTE.format(run="'all'")

EVALUATION_SUMMARY = f"WITH {_PER_RUN_CTE} SELECT * EXCLUDE (negatives) FROM summaries"

ROC_CURVE = f"""
WITH {_PER_RUN_CTE}
SELECT run_name, model, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM points
"""

INTERPOLATED_ROC = f"""
WITH {_PER_RUN_CTE}, neighbours AS (
    SELECT run_name, model, step, positives, negatives,
           coalesce(max(fp) FILTER (fp * 99 <= step * negatives), 0) AS fp_left,
           coalesce(max(tp) FILTER (fp * 99 <= step * negatives), 0) AS tp_left,
           min(fp) FILTER (fp * 99 > step * negatives) AS fp_right,
           min(tp) FILTER (fp * 99 > step * negatives) AS tp_right
    FROM (SELECT *, unnest(range(100)) AS step FROM points WHERE positives * negatives > 0) GROUP BY ALL
)
SELECT run_name, model, step::INT AS step, step / 99 AS fpr,
       (tp_left + coalesce((tp_right - tp_left) * (step * negatives / 99 - fp_left) / (fp_right - fp_left), 0))
           / positives AS tpr
FROM neighbours
"""

POOLED_AUC_KS = f"""
WITH {_POOLED_CTE}
SELECT model, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc, ks
FROM (VALUES ('net'), ('tree')) models(model) LEFT JOIN summaries USING (model)
"""

THRESHOLD_SWEEP = f"WITH {_PER_RUN_CTE} SELECT * FROM sweep"

OPERATING_POINT = f"""
WITH {_PER_RUN_CTE}, cuts AS (
    SELECT *, round_even(ks_threshold * 100, 0) AS step FROM summaries WHERE auc IS NOT NULL
)
SELECT run_name, model, ks_threshold, cuts.step / 100 AS cut, pass_ratio, precision_0, recall_0, precision_1, recall_1
FROM cuts LEFT JOIN sweep USING (run_name, model, step)
"""

PASS_RATIO_CUTS = f"""
WITH {_PER_RUN_CTE}
SELECT DISTINCT ON (run_name, model, wanted)
       run_name, model, wanted::INT AS "percent", score AS threshold, (tp + fp) / (positives + negatives) AS pass_ratio,
       tp / (tp + fp) AS "precision", tp / nullif(positives, 0) AS recall, recall / pass_ratio AS lift
FROM (SELECT *, unnest(range(1, 101)) AS wanted FROM points)
WHERE (tp + fp) * 100 >= wanted * (positives + negatives) ORDER BY run_name, model, wanted, score DESC
"""

SCORE_ERRORS = f"""
WITH {_PER_RUN_CTE}
SELECT run_name, model, count(*) AS n, sqrt(avg((score - label) ** 2)) AS rmse,
       -avg(ln(least(greatest(CASE label WHEN 1 THEN score ELSE 1 - score END, 1e-7), 1 - 1e-7))) AS logloss,
       count(*) FILTER ((score > 0.5)::INT = label) / count(*) AS accuracy
FROM counted GROUP BY ALL
"""

RUN_HISTORY = f"""
WITH {_PER_RUN_CTE}
SELECT CASE model WHEN 'net' THEN 1 ELSE 2 END AS entry_no, run_name, model, n, auc FROM summaries
"""

BLEND_WEIGHT_SEARCH = """
WITH blends AS (
    SELECT run_name, label, step, step * 0.001::DOUBLE AS weight,
           net_score * weight + tree_score * (1 - weight) AS blend
    FROM (SELECT *, unnest(range(1000)) AS step FROM scored_rows)
    WHERE label IN (0, 1) AND isfinite(net_score) AND isfinite(tree_score)
), ranked AS (
    SELECT *, rank() OVER by_blend + count(*) OVER by_blend AS twice_rank
    FROM blends WINDOW by_blend AS (PARTITION BY run_name, step ORDER BY blend)
), steps AS (
    SELECT run_name, step, weight, sum(twice_rank * label) - sum(label) * (sum(label) + 1) AS twice_won,
           sum(label) * sum(1 - label) AS pairs
    FROM ranked GROUP BY ALL
)
SELECT run_name, step::INT AS step, weight, twice_won / (2 * pairs) AS auc,
       row_number() OVER (PARTITION BY run_name ORDER BY twice_won DESC, step) = 1 AS is_best
FROM steps WHERE pairs > 0
"""

BLENDED_SCORES = f"""
SELECT DISTINCT run_name, usrid, coalesce(best, 0) AS weight, net_score * weight + tree_score * (1 - weight) AS rst
FROM scored_rows LEFT JOIN (SELECT run_name, weight AS best FROM ({BLEND_WEIGHT_SEARCH}) WHERE is_best) USING (run_name)
WHERE isfinite(net_score) AND isfinite(tree_score)
"""

PUBLISHED_PREDICTIONS = """
SELECT DISTINCT run_name, unnest(['tsv', 'csv']) AS file_format, usrid, net_score AS rst
FROM scored_rows WHERE isfinite(net_score)
"""
