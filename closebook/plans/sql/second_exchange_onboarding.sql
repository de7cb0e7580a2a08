-- The second exchange is built as if its board were the main one and had no splits, then renamed.
WITH odd_history AS (
    SELECT * REPLACE ('TQBR' AS board) FROM trade_history WHERE board = 'XODD'
), odd_listing AS (
    SELECT * REPLACE ('TQBR' AS board) FROM board_listing WHERE board = 'XODD'
), prices AS (
    FROM ({{price_fact_full_build}})
    UNION ALL
    SELECT * REPLACE (
        'XQZV' || price_key[5:] AS price_key, 'XQZV' AS exchange, 'XODD' AS board,
        1 AS split_cum_factor
    )
    FROM (WITH trade_history AS (FROM odd_history) FROM ({{price_fact_full_build}}))
), dimension AS (
    FROM ({{security_dim_build}})
    UNION ALL
    SELECT * REPLACE ('XQZV' || security_key[5:] AS security_key, 'XQZV' AS exchange)
    FROM (WITH board_listing AS (FROM odd_listing) FROM ({{security_dim_build}}))
)
SELECT
    price_key, exchange, trade_date, sec_id, prices.board, currency, close_price, split_cum_factor,
    coalesce(versions, 0) AS versions, security_key, short_name, price_decimals
FROM prices
LEFT JOIN (SELECT exchange, sec_id, count(*) AS versions FROM dimension GROUP BY ALL)
    USING (exchange, sec_id)
LEFT JOIN (FROM dimension WHERE valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00')
    USING (exchange, sec_id)
