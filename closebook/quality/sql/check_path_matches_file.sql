WITH history AS ({{current_history}})
SELECT
    'history' AS source, board, dt, secid AS sec_id, 'boardid' AS column_name, boardid AS file_value
FROM history
WHERE boardid IS DISTINCT FROM board
UNION ALL
SELECT 'history', board, dt, secid, 'tradedate', tradedate::VARCHAR
FROM history
WHERE tradedate IS DISTINCT FROM dt
UNION ALL
SELECT 'listing', board, NULL, secid, 'boardid', boardid
FROM ({{current_listing}})
WHERE boardid IS DISTINCT FROM board
