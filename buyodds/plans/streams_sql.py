"""DuckDB reference queries for the results of the jobs in ``streams`` once all input has been processed."""

from buyodds.plans.evaluation_sql import THRESHOLD_SWEEP
from buyodds.plans.order_columns_sql import FILLED_FEATURES, FILLS_CTE
from buyodds.plans.user_inputs_sql import EVENTS_CTE, PADDED_LEVEL_EXPRS

USER_COUNTS = f"WITH {EVENTS_CTE} SELECT usrid, lvl, token, n FROM token_counts WHERE side = 'train'"

DAILY_COUNTS = f"""
WITH {EVENTS_CTE}
SELECT event_time::DATE AS event_date, lvl, token, count(*) AS n
FROM event_tokens WHERE side = 'train' AND event_time IS NOT NULL GROUP BY ALL
"""

RECENT_SEQUENCES = f"""
WITH {EVENTS_CTE}
SELECT usrid, n_events, last_seq, {PADDED_LEVEL_EXPRS} FROM histories WHERE side = 'train'
"""

CONFUSION_COUNTS = (
    f"SELECT run_name, model, step, tp, fp, fn, tn, pass_ratio FROM ({THRESHOLD_SWEEP})"
)

FILLED_NEW_ORDERS = (
    f"WITH {FILLS_CTE} SELECT order_id, {FILLED_FEATURES} FROM aligned_new_orders"
)
