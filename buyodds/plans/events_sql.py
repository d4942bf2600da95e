"""DuckDB reference queries for the jobs in ``events``."""

from buyodds.plans.user_inputs_sql import EVENTS_CTE, PADDED_LEVEL_EXPRS, USERS_CTE

SPLIT_EVENT_CODES = f"""
WITH {EVENTS_CTE}
SELECT side, seq, coded.usrid, l1, l2, l3,
       CASE WHEN coded.usrid IS NULL THEN 'no_user' WHEN evt_lbl IS NULL THEN 'no_code'
            WHEN len(tokens) < 3 THEN 'short' WHEN l1 IS NULL THEN 'bad_token' ELSE 'valid' END AS status
FROM coded LEFT JOIN valid_events USING (side, seq)
"""

TOKEN_VOCABULARY = f"""
WITH {EVENTS_CTE}
SELECT lvl, token, feature, idx, count(*) AS n_events, count(DISTINCT usrid) AS n_users
FROM event_tokens JOIN vocabulary USING (lvl, token) WHERE side = 'train' GROUP BY ALL
"""

USER_TOKEN_COUNTS = f"WITH {EVENTS_CTE} SELECT * FROM token_counts"

VOCABULARY_ALIGNMENT = f"""
WITH {EVENTS_CTE}
SELECT lvl, token, count(*) FILTER (side = 'train') AS train_events, count(*) FILTER (side = 'test') AS test_events,
       CASE WHEN count(DISTINCT side) = 2 THEN 'shared'
            WHEN min(side) = 'train' THEN 'filled' ELSE 'dropped' END AS fate
FROM event_tokens GROUP BY lvl, token
"""

EVENT_SEQUENCES = f"""
WITH {USERS_CTE}
SELECT usrid, row_number() OVER (PARTITION BY usrid ORDER BY seq) AS pos,
       coalesce(l1, 4399) AS l1, coalesce(l2, 4399) AS l2, coalesce(l3, 4399) AS l3,
       count(seq) OVER (PARTITION BY usrid) AS n_events
FROM known_users LEFT JOIN valid_events USING (side, usrid) WHERE side = 'train'
"""

PADDED_SEQUENCES = f"""
WITH {USERS_CTE}
SELECT side, usrid, {PADDED_LEVEL_EXPRS} FROM known_users LEFT JOIN histories USING (side, usrid)
"""

ACTIVE_USERS = f"WITH {USERS_CTE} SELECT * FROM known_users SEMI JOIN valid_events USING (side, usrid)"
