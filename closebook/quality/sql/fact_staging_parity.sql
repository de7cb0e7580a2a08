WITH staged AS (
    SELECT
        dt, secid, legalcloseprice,
        row_number() OVER same_key AS copy_no,
        count(DISTINCT (legalcloseprice, currencyid)) OVER same_key > 1 AS disputed
    FROM ({{main_board_history}})
    WINDOW same_key AS (PARTITION BY dt, secid)
), fact AS (
    SELECT trade_date AS dt, count(*) AS prices, count(*) - count(close_price) AS null_prices
    FROM ({{price_fact_full_build}})
    GROUP BY trade_date
)
SELECT
    dt AS trade_date,
    count(*) AS staging_rows,
    count(*) - count(legalcloseprice) AS staging_null_prices,
    coalesce(max(prices), 0) AS fact_rows,
    coalesce(max(null_prices), 0) AS fact_null_prices,
    count(*) - count(secid) AS null_ticker_rows,
    count(secid) FILTER (disputed) AS conflicting_rows,
    count(secid) FILTER (NOT disputed AND copy_no > 1) AS repeated_rows
FROM staged
LEFT JOIN fact USING (dt)
GROUP BY dt
