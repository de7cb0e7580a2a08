WITH listing AS (
    SELECT * FROM board_listing
    WHERE board = 'TQBR'
    QUALIFY extracted_at = max(extracted_at) OVER ()
)
SELECT
    dt || '|' || h.board || '|' || h.secid AS history_key,
    dt, h.secid AS sec_id, closeprice AS close_price, secname AS security_name,
    l.secid IS NOT NULL AS in_listing
FROM ({{main_board_history}}) AS h
LEFT JOIN listing AS l ON l.secid = h.secid AND history_from <= dt AND dt <= history_till
WHERE closeprice IS NOT NULL
