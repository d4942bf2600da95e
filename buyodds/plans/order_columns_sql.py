"""DuckDB reference queries for the jobs in ``order_columns``."""

from buyodds.plans.order_columns import WATCH_LIST_COLUMNS
from buyodds.plans.order_statistics_sql import ORDER_CELLS_CTE

# The numeric features of the order table, in schema order.
ORDER_FEATURES = """
    age_years income amount amount_fee debt_ratio term_months city_tier has_guarantor tenure_days device_months
    contact_count balance_shift paid_in paid_out paid_total quoted_epoch probe_a probe_b plan_version legacy_mark
    spare_slot retired_score als_week_bank als_month_bank als_year_bank als_week_shop als_month_shop als_week_web
    als_month_web sl_phone_bank sl_phone_shop sl_phone_web sl_card_bank sl_card_shop report_score report_loans
    report_overdue
""".split()

FILLS_CTE = f"""{ORDER_CELLS_CTE},
fills AS (
    SELECT feature, n_distinct,
           CASE WHEN regexp_matches(feature, '^(als_|sl_|report)') THEN 'prefix' WHEN n_present = 0 THEN 'empty'
                WHEN n_present * 5 <= n_rows * 4 THEN 'sparse' WHEN n_distinct > 6 THEN 'median' ELSE 'mode'
           END AS fill_rule,
           CASE fill_rule WHEN 'median' THEN median_value WHEN 'mode' THEN mode_value ELSE -1 END AS fill_value
    FROM profiles
), aligned_new_orders AS (
    SELECT * FROM new_orders UNION ALL BY NAME SELECT * FROM order_features WHERE false
)"""

_NULLIFY_MISSING_TEMPLATE = "CASE WHEN isfinite({0}) THEN nullif({0}, -1) END"

FILLED_FEATURES = ", ".join(
    f"coalesce({_NULLIFY_MISSING_TEMPLATE.format(name)}, (SELECT fill_value FROM fills WHERE feature = '{name}')) AS {name}"
    for name in ORDER_FEATURES
)

PRUNED_COLUMNS = """
SELECT order_id, label, amount, als_week_bank, als_month_bank, als_year_bank, report_score, report_overdue
FROM order_features
"""

SENTINELS_AS_NULL = f"""
SELECT * REPLACE ({", ".join(f"{_NULLIFY_MISSING_TEMPLATE.format(name)} AS {name}" for name in ORDER_FEATURES)}) FROM order_features
"""

FAMILY_TOTALS = """
WITH families AS (
    SELECT order_id, unnest(['min', 'max', 'sum']) AS combine_mode,
           [als_week_bank, als_week_shop, als_week_web] AS als_week_ttl,
           [als_month_bank, als_month_shop, als_month_web] AS als_month_ttl,
           [als_year_bank] AS als_year_ttl,
           [sl_phone_bank, sl_phone_shop, sl_phone_web] AS sl_phone_ttl,
           [sl_card_bank, sl_card_shop] AS sl_card_ttl
    FROM order_features
), present AS (
    SELECT order_id, combine_mode, [v FOR v IN COLUMNS('_ttl$') IF isfinite(v) AND v != -1] FROM families
)
SELECT order_id, combine_mode,
       CASE combine_mode WHEN 'min' THEN coalesce(list_min(COLUMNS('_ttl$')), -1)
                         WHEN 'max' THEN coalesce(list_max(COLUMNS('_ttl$')), -1)
                         ELSE coalesce(list_sum(COLUMNS('_ttl$')), 0) END
FROM present
"""

_INDICATOR_EXPRS = (
    f"coalesce({name} = {k}, false)::INT AS {name}_{k}"
    for name in WATCH_LIST_COLUMNS
    for k in range(3)
)

WATCH_LIST_INDICATORS = (
    f"SELECT order_id, {', '.join(_INDICATOR_EXPRS)} FROM order_features"
)

RECODED_VALUES = """
SELECT order_id,
       coalesce((SELECT new_code FROM value_codes WHERE col_name = 'channel' AND raw_value = o.channel), 1) AS channel,
       coalesce((SELECT new_code FROM value_codes WHERE col_name = 'device' AND raw_value = o.device), 1) AS device
FROM order_features o
"""

FILL_VALUES = f"WITH {FILLS_CTE} SELECT feature, fill_rule, fill_value FROM fills"

FILLED_ORDERS = (
    f"WITH {FILLS_CTE} SELECT * REPLACE ({FILLED_FEATURES}) FROM order_features"
)

SHAPED_NEW_ORDERS = f"""
WITH {FILLS_CTE}, filled AS (
    SELECT order_id, {FILLED_FEATURES} FROM (SELECT DISTINCT ON (order_id) * FROM aligned_new_orders)
)
SELECT order_id, list(feature ORDER BY place) AS features, list(val ORDER BY place) AS vals
FROM filled UNPIVOT (val FOR feature IN (COLUMNS(* EXCLUDE (order_id))))
JOIN (SELECT *, list_position({ORDER_FEATURES}, feature) AS place FROM fills WHERE n_distinct >= 2) USING (feature)
GROUP BY order_id
"""

RECODED_NUMBERS = """
SELECT order_id,
       CASE WHEN term_months IN (3, 6) THEN 0 WHEN term_months IN (9, 12) THEN 2
            WHEN term_months IN (18, 24) THEN 3 ELSE 1 END AS term_months,
       CASE WHEN city_tier IN (1, 2) THEN 0 WHEN city_tier IN (3, 4) THEN 2
            WHEN city_tier IN (5, 6) THEN 3 ELSE 1 END AS city_tier,
       CASE sl_phone_bank WHEN -1 THEN 0 WHEN 0 THEN 4 WHEN 1 THEN 3 WHEN 2 THEN 2 ELSE 1 END AS sl_phone_bank
FROM order_features
"""
