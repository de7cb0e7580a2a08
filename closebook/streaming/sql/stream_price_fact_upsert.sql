-- Each key's latest offer, dressed up as one load per day so that the full build's rules apply.
WITH offers AS (
    SELECT * FROM (
        SELECT DISTINCT dt, secid, board, currencyid, legalcloseprice, extracted_at
        FROM trade_history
        WHERE board = 'TQBR'
    )
    QUALIFY count(*) OVER (PARTITION BY dt, secid, extracted_at) = 1
), latest AS (
    SELECT * FROM offers QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY dt, secid)
), built AS (
    WITH trade_history AS (SELECT * REPLACE (to_timestamp(0) AS extracted_at) FROM latest)
    FROM ({{price_fact_full_build}})
)
SELECT built.* REPLACE (
    latest.extracted_at AS extracted_at, (SELECT run_at FROM ({{last_night}})) AS updated_at
)
FROM built
JOIN latest ON secid = sec_id AND dt = trade_date
