"""DuckDB reference queries for the jobs in ``ingest``."""

from buyodds.plans.user_inputs_sql import EVENTS_CTE

_DELIVERIES_CTE = r"""
split_lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r\z', '') AS line FROM delivery_lines
), headers AS (
    SELECT file_name, string_split(regexp_replace(line, '\A\x{FEFF}', ''), chr(9)) AS names
    FROM split_lines WHERE line_no = 1
), records AS (
    SELECT file_name, line_no, names, cells, TRY_CAST(cells[list_position(names, 'USRID')] AS BIGINT) AS usrid
    FROM (SELECT *, string_split(line, chr(9)) AS cells FROM split_lines WHERE line_no > 1)
    JOIN headers USING (file_name)
    WHERE len(cells) = len(names) AND regexp_full_match(cells[list_position(names, 'USRID')], '[0-9]{1,18}')
), attribute_lines AS (
    SELECT file_name, line_no, usrid,
           [CASE WHEN v NOT IN ('', 'NA', 'NaN', 'null') THEN TRY_CAST(v AS DOUBLE) END FOR v IN given] AS attributes
    FROM (SELECT *, [cells[list_position(names, 'V' || i)] FOR i IN range(1, 31)] AS given FROM records)
    WHERE ends_with(file_name, '_agg.csv') AND 30 = len([
        v FOR v IN given IF v IN ('', 'NA', 'NaN', 'null') OR (
            regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(v AS DOUBLE)))
    ])
), label_lines AS (
    SELECT file_name, line_no, usrid, TRY_CAST(cells[list_position(names, 'FLAG')] AS INT) AS flag
    FROM records WHERE ends_with(file_name, '_flg.csv') AND cells[list_position(names, 'FLAG')] IN ('0', '1')
), log_lines AS (
    SELECT file_name, line_no, usrid, tokens[1] AS l1, tokens[2] AS l2, tokens[3] AS l3
    FROM (
        SELECT *, [TRY_CAST(piece AS INT) FOR piece IN string_split(cells[list_position(names, 'EVT_LBL')], '-')[1:3]
                   IF regexp_full_match(piece, '[0-9]+') AND TRY_CAST(piece AS INT) <= 4399] AS tokens
        FROM records
    ) WHERE ends_with(file_name, '_log.csv') AND len(tokens) = 3
), delivered_counts AS (
    SELECT usrid, lvl, token, count(*) AS n FROM (
        SELECT usrid, unnest([1, 2, 3]) AS lvl, unnest([l1, l2, l3]) AS token
        FROM log_lines WHERE ends_with(file_name, '/train_log.csv')
    ) GROUP BY ALL
)"""

ACCEPTED_ATTRIBUTE_LINES = f"WITH {_DELIVERIES_CTE} SELECT * FROM attribute_lines"

ACCEPTED_LABEL_LINES = f"WITH {_DELIVERIES_CTE} SELECT * FROM label_lines"

ACCEPTED_LOG_LINES = f"WITH {_DELIVERIES_CTE} SELECT * FROM log_lines"

LINE_OUTCOMES = f"""
WITH {_DELIVERIES_CTE}, kinds(suffix, needed, bad_value) AS (
    VALUES ('_agg.csv', ['USRID'] || ['V' || i FOR i IN range(1, 31)], 'bad_number'),
           ('_flg.csv', ['USRID', 'FLAG'], 'bad_flag'),
           ('_log.csv', ['USRID', 'EVT_LBL'], 'bad_code')
), accepted AS (
    SELECT file_name, line_no, true AS is_accepted
    FROM (FROM attribute_lines UNION ALL BY NAME FROM label_lines UNION ALL BY NAME FROM log_lines)
)
SELECT file_name,
       CASE WHEN is_accepted THEN 'accepted' WHEN headers.names IS NULL THEN 'no_header'
            WHEN NOT list_has_all(headers.names, needed) THEN 'bad_header'
            WHEN len(string_split(line, chr(9))) != len(headers.names) THEN 'field_count'
            WHEN usrid IS NULL THEN 'bad_user' ELSE bad_value END AS outcome,
       count(*) AS n
FROM split_lines JOIN kinds ON right(file_name, 8) = suffix LEFT JOIN headers USING (file_name)
LEFT JOIN records USING (file_name, line_no) LEFT JOIN accepted USING (file_name, line_no)
WHERE line_no > 1 AND line != '' GROUP BY ALL
"""

DELIVERY_FEATURE_TABLE = f"""
WITH {_DELIVERIES_CTE}
SELECT usrid, flag, [coalesce(v, -1) FOR v IN attributes] AS attributes,
       coalesce(features, []) AS features, coalesce(counts, []) AS counts
FROM (
    SELECT DISTINCT ON (usrid) usrid, attributes FROM attribute_lines
    WHERE ends_with(file_name, '/train_agg.csv') ORDER BY usrid, file_name DESC, line_no DESC
) JOIN (
    SELECT DISTINCT ON (usrid) usrid, flag FROM label_lines
    WHERE ends_with(file_name, '/train_flg.csv') ORDER BY usrid, file_name DESC, line_no DESC
) USING (usrid) LEFT JOIN (
    SELECT usrid, list('l' || lvl || '_' || token ORDER BY lvl, token) AS features,
           list(n ORDER BY lvl, token) AS counts
    FROM delivered_counts GROUP BY usrid
) USING (usrid)
"""

MERGED_EVENT_COUNTS = f"""
WITH {EVENTS_CTE}, {_DELIVERIES_CTE}
SELECT usrid, lvl, token, sum(n)::BIGINT AS n
FROM (SELECT * EXCLUDE (side) FROM token_counts WHERE side = 'train' UNION ALL SELECT * FROM delivered_counts)
GROUP BY ALL
"""
