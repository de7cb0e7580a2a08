WITH history AS (
    SELECT extracted_at, secid, dt AS trade_date, count(*) AS row_count
    FROM ({{main_board_history}})
    GROUP BY extracted_at, secid, dt
    HAVING secid IS NULL OR count(DISTINCT (legalcloseprice, currencyid)) > 1
), listing AS (
    SELECT extracted_at, secid, count(*) AS row_count
    FROM board_listing
    WHERE board = 'TQBR'
    GROUP BY extracted_at, secid
    HAVING secid IS NULL
        OR count(DISTINCT (shortname, secname, decimals, history_from, history_till)) > 1
), splits AS (
    SELECT
        extracted_at, secid, tradedate,
        (qty_before > 0 AND qty_after > 0) IS TRUE AS has_ratio,
        count(DISTINCT (qty_before, qty_after)) AS variants,
        count(*) AS row_count
    FROM split_events
    WHERE extracted_at = (SELECT max(extracted_at) FROM split_events)
    GROUP BY ALL
)
SELECT
    'history' AS feed, extracted_at, secid AS sec_id, trade_date,
    if(secid IS NULL, 'null_key', 'conflicting_key') AS reason, row_count
FROM history
UNION ALL
SELECT
    'listing', extracted_at, secid, NULL,
    if(secid IS NULL, 'null_key', 'conflicting_key'), row_count
FROM listing
UNION ALL
SELECT
    'splits', extracted_at, secid, tradedate,
    CASE
        WHEN NOT has_ratio THEN 'bad_quantity'
        WHEN secid IS NULL OR tradedate IS NULL THEN 'null_key'
        WHEN variants > 1 THEN 'conflicting_key'
    END AS reason,
    row_count
FROM splits
WHERE reason IS NOT NULL
