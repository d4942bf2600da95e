"""DuckDB SQL equivalents of the jobs in ``user_tables``."""

from buyodds.plans.user_inputs_sql import PADDED_LEVEL_EXPRS, USERS_CTE

_LABEL_PAIR_EXPR = (
    "CASE WHEN side = 'train' THEN [1 - flag, flag]::DOUBLE[] END AS label_pair"
)

INPUT_INTEGRITY = f"""
WITH {USERS_CTE}
SELECT side,
       (SELECT count(*) FROM known_users WHERE side = s.side) AS n_users,
       (SELECT count(*) - count(DISTINCT usrid) FROM user_rows WHERE side = s.side) AS repeated_rows,
       (SELECT count(*) FROM (SELECT usrid FROM train_agg INTERSECT SELECT usrid FROM test_agg)) AS shared_users,
       (SELECT count(*) FROM known_users ANTI JOIN valid_events USING (side, usrid) WHERE side = s.side)
           AS users_without_events,
       (SELECT count(*) FROM logs WHERE side = s.side) AS n_events,
       (SELECT count(*) FROM logs ANTI JOIN valid_events USING (side, seq) WHERE side = s.side) AS invalid_events,
       (SELECT count(*) FROM valid_events ANTI JOIN known_users USING (side, usrid) WHERE side = s.side)
           AS orphan_events,
       CASE WHEN side = 'train' THEN (
           SELECT count(*) FROM (SELECT usrid FROM train_agg EXCEPT SELECT usrid FROM train_flg WHERE flag IN (0, 1))
       ) END AS unlabelled_users,
       CASE WHEN side = 'train' THEN (
           SELECT count(*) FROM (SELECT usrid FROM train_flg EXCEPT SELECT usrid FROM train_agg)
       ) END AS orphan_labels
FROM (VALUES ('train'), ('test')) s(side)
"""

USER_FEATURE_TABLE = f"WITH {USERS_CTE} SELECT usrid, flag, attributes, counts FROM user_features WHERE side = 'train'"

SCORING_FEATURE_TABLE = f"WITH {USERS_CTE} SELECT usrid, attributes, counts FROM user_features WHERE side = 'test'"

PERCEPTRON_INPUT_VECTORS = f"""
WITH {USERS_CTE}, vectors AS (
    SELECT *, [coalesce(v, 0) FOR v IN given] || [greatest(n, 0)::DOUBLE FOR n IN counts] AS entries FROM user_features
)
SELECT side, usrid, len(entries)::INT AS width,
       [place::INT FOR place IN range(len(entries)) IF entries[place + 1] != 0] AS indices,
       [v FOR v IN entries IF v != 0] AS vals, {_LABEL_PAIR_EXPR}
FROM vectors
"""

HYBRID_MODEL_INPUTS = f"""
WITH {USERS_CTE}
SELECT side, usrid, {PADDED_LEVEL_EXPRS}, attributes || counts::DOUBLE[] AS tabular, {_LABEL_PAIR_EXPR}
FROM user_features LEFT JOIN histories USING (side, usrid)
"""

FEATURE_SAMPLE = f"""
WITH {USERS_CTE}
SELECT usrid, flag, attributes, counts,
       coalesce(l1, [4399]) AS l1, coalesce(l2, [4399]) AS l2, coalesce(l3, [4399]) AS l3
FROM user_features LEFT JOIN histories USING (side, usrid) WHERE side = 'train' ORDER BY usrid LIMIT 1000
"""
