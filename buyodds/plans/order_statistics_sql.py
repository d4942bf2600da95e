"""DuckDB reference queries for the jobs in ``order_statistics``."""

NUMERIC_FEATURES = "COLUMNS(* EXCLUDE (order_id, label, target, channel, device))"

ORDER_CELLS_CTE = f"""
cells AS (
    SELECT order_id, label, target, feature, CASE WHEN isfinite(given) THEN given + 0.0 END AS val
    FROM order_features UNPIVOT INCLUDE NULLS (given FOR feature IN ({NUMERIC_FEATURES}))
), profiles AS (
    SELECT feature, count(*) AS n_rows, count(present) AS n_present, count(DISTINCT present) AS n_distinct,
           count(present) / count(*) AS coverage, median(present) AS median_value,
           first(present ORDER BY frequency DESC, present) AS mode_value
    FROM (
        SELECT feature, nullif(val, -1) AS present, count(nullif(val, -1)) OVER (PARTITION BY feature, val) AS frequency
        FROM cells
    ) GROUP BY feature
)"""

VALUE_COUNTS = f"""
WITH {ORDER_CELLS_CTE}
SELECT feature, val, count(*) AS n FROM (
    SELECT feature, val FROM cells
    UNION ALL SELECT 'label', label FROM order_features
    UNION ALL SELECT 'target', target FROM order_features
) WHERE val IS NOT NULL GROUP BY ALL
"""

TEXT_VALUE_COUNTS = """
SELECT feature, val, count(*) AS n, count(new_code) > 0 AS mapped
FROM (SELECT unnest(['channel', 'device']) AS feature, unnest([channel, device]) AS val FROM order_features)
LEFT JOIN value_codes ON col_name = feature AND raw_value = val
WHERE val IS NOT NULL GROUP BY feature, val
"""

COLUMN_PROFILE = f"WITH {ORDER_CELLS_CTE} SELECT * FROM profiles"

FEATURE_TREND = f"""
WITH {ORDER_CELLS_CTE}, halves AS (
    SELECT order_id, row_number() OVER (ORDER BY order_id) <= count(*) OVER () // 2 AS early FROM order_features
)
SELECT feature, avg(val) FILTER (early) AS early_mean, avg(val) FILTER (NOT early) AS late_mean,
       late_mean / nullif(early_mean, 0) AS coef
FROM cells JOIN halves USING (order_id) GROUP BY feature
"""
