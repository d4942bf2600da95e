"""DuckDB reference queries for the jobs in ``selection`` that need no matrix algebra."""

from buyodds.plans.order_statistics_sql import ORDER_CELLS_CTE
from buyodds.plans.user_inputs_sql import USERS_CTE

CONSTANT_COLUMNS = f"""
WITH {ORDER_CELLS_CTE}
SELECT feature, CASE n WHEN 0 THEN 'empty' WHEN 1 THEN 'constant' ELSE 'varied' END AS verdict, n > 1 AS kept
FROM (
    SELECT feature, count(DISTINCT val) AS n FROM cells GROUP BY feature
    UNION ALL SELECT 'label', count(DISTINCT label) FROM order_features
    UNION ALL SELECT 'target', count(DISTINCT target) FROM order_features
    UNION ALL SELECT 'channel', count(DISTINCT channel) FROM order_features
    UNION ALL SELECT 'device', count(DISTINCT device) FROM order_features
)
"""

LABEL_CORRELATIONS = f"""
WITH {ORDER_CELLS_CTE}
SELECT feature, count(paired) AS n_pairs, nullif(corr(paired, label), 'NaN'::DOUBLE) AS r,
       coalesce(abs(r) > 0.001, false) AS kept
FROM (SELECT *, CASE WHEN label IN (0, 1) THEN val END AS paired FROM cells) GROUP BY feature
"""

_USER_CELLS_CTE = f"""{USERS_CTE},
user_cells AS (
    SELECT side, flag, val, coalesce(feature, 'v' || (idx + 31)) AS feature
    FROM (
        SELECT side, flag, unnest(attributes || counts::DOUBLE[]) AS val, unnest(range(-30, len(counts))) AS idx
        FROM user_features
    ) LEFT JOIN vocabulary USING (idx)
)"""

COUNT_CORRELATIONS = f"""
WITH {_USER_CELLS_CTE}
SELECT 'f_' || feature AS feature, nullif(corr(greatest(val, 0), flag), 'NaN'::DOUBLE) AS r,
       coalesce(abs(r) >= 0.05, false) AS kept
FROM user_cells WHERE side = 'train' AND starts_with(feature, 'l') GROUP BY user_cells.feature
"""

SCREENED_FEATURES = f"""
WITH {USERS_CTE}, passed AS (
    SELECT idx, screened.feature
    FROM ({COUNT_CORRELATIONS}) screened JOIN vocabulary ON screened.feature = 'f_' || vocabulary.feature WHERE kept
)
SELECT side, usrid, flag, list_concat(['v' || i FOR i IN range(1, 31)], names) AS features,
       list_concat([coalesce(v, 0) FOR v IN given], [greatest(counts[i + 1], 0)::DOUBLE FOR i IN places]) AS vals
FROM (
    SELECT *, (SELECT list(feature ORDER BY idx) FROM passed) AS names,
              (SELECT list(idx ORDER BY idx) FROM passed) AS places
    FROM user_features
)
"""

SINGLE_FEATURE_POWER = f"""
WITH {_USER_CELLS_CTE}, rates AS (
    SELECT feature, sum(flag) / nullif(sum(sum(flag)) OVER whole, 0) AS pos_share,
           sum(1 - flag) / nullif(sum(sum(1 - flag)) OVER whole, 0) AS neg_share,
           sum(sum(flag)) OVER so_far / nullif(sum(sum(flag)) OVER whole, 0) AS tpr,
           sum(sum(1 - flag)) OVER so_far / nullif(sum(sum(1 - flag)) OVER whole, 0) AS fpr
    FROM user_cells WHERE side = 'train' GROUP BY feature, val
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY val DESC)
)
SELECT feature, sum(neg_share * (tpr - pos_share / 2)) AS auc, max(tpr - fpr) AS ks FROM rates GROUP BY feature
"""

FEATURE_SHIFT = f"""
WITH {_USER_CELLS_CTE}, ranked AS (
    SELECT feature, (side = 'test')::INT AS later, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
    FROM user_cells WINDOW by_value AS (PARTITION BY feature ORDER BY val)
)
SELECT feature,
       (sum(mid_rank * later) - sum(later) * (sum(later) + 1) / 2) / nullif(sum(later) * sum(1 - later), 0) AS auc
FROM ranked GROUP BY feature
"""
