"""DuckDB common table expressions for the inputs shared by the user jobs."""

from buyodds.sources.schemas import ATTRIBUTES

EVENTS_CTE = """
logs AS (
    SELECT 'train' AS side, seq, usrid, evt_lbl, event_time FROM train_log
    UNION ALL
    SELECT 'test', seq, usrid, evt_lbl, event_time FROM test_log
), coded AS (
    SELECT *, [CASE WHEN regexp_full_match(piece, '[0-9]+') AND TRY_CAST(piece AS INTEGER) <= 4399
                    THEN TRY_CAST(piece AS INTEGER) END
               FOR piece IN string_split(evt_lbl, '-')[1:3]] AS tokens
    FROM logs
), valid_events AS (
    SELECT side, seq, usrid, event_time, tokens[1] AS l1, tokens[2] AS l2, tokens[3] AS l3
    FROM coded WHERE usrid IS NOT NULL AND list_count(tokens) = 3
), event_tokens AS (
    SELECT side, usrid, event_time, unnest([1, 2, 3]) AS lvl, unnest([l1, l2, l3]) AS token FROM valid_events
), token_counts AS (
    SELECT side, usrid, lvl, token, count(*) AS n FROM event_tokens GROUP BY ALL
), vocabulary AS (
    SELECT lvl, token, 'l' || lvl || '_' || token AS feature, (row_number() OVER (ORDER BY lvl, token) - 1)::INT AS idx
    FROM (SELECT DISTINCT lvl, token FROM token_counts WHERE side = 'train')
), histories AS (
    SELECT side, usrid, count(*) AS n_events, max(seq) AS last_seq,
           list(l1 ORDER BY seq) AS l1, list(l2 ORDER BY seq) AS l2, list(l3 ORDER BY seq) AS l3
    FROM valid_events GROUP BY ALL
)"""

PADDED_LEVEL_EXPRS = ", ".join(
    f"(list_resize([0], 40, 0) || coalesce({level}, [4399]))[-40:] AS {level}"
    for level in ("l1", "l2", "l3")
)

USERS_CTE = f"""{EVENTS_CTE},
user_rows AS (
    SELECT 'train' AS side, * FROM train_agg UNION ALL BY NAME SELECT 'test' AS side, * FROM test_agg
), known_users AS (
    SELECT DISTINCT ON (side, usrid) * FROM user_rows
), modelled_users AS (
    SELECT side, usrid, flag, [CASE WHEN isfinite(v) THEN v END FOR v IN [{", ".join(ATTRIBUTES)}]] AS given
    FROM known_users
    LEFT JOIN (SELECT DISTINCT 'train' AS side, usrid, flag FROM train_flg WHERE flag IN (0, 1)) USING (side, usrid)
    WHERE side = 'test' OR flag IS NOT NULL
), user_features AS (
    SELECT side, usrid, flag, given,
           [coalesce(v, -1) FOR v IN given] AS attributes,
           [coalesce(amounts[list_position(places, place)], -1) FOR place IN range(width)] AS counts
    FROM (SELECT *, (SELECT count(*) FROM vocabulary) AS width FROM modelled_users)
    LEFT JOIN (
        SELECT side, usrid, list(idx ORDER BY idx) AS places, list(n ORDER BY idx) AS amounts
        FROM token_counts JOIN vocabulary USING (lvl, token) GROUP BY ALL
    ) USING (side, usrid)
)"""
