WITH numbered AS (
    SELECT
        *,
        row_number() OVER by_day
            - row_number() OVER (PARTITION BY sec_id, close_price IS NULL ORDER BY trade_date)
            AS streak,
        lag(close_price) OVER by_day AS close_before,
        max(trade_date) OVER (PARTITION BY sec_id) AS last_date
    FROM ({{price_fact_full_build}})
    WINDOW by_day AS (PARTITION BY sec_id ORDER BY trade_date)
)
SELECT
    exchange, sec_id, min(trade_date) AS from_date, max(trade_date) AS till_date,
    count(*) AS days, max(close_before) AS last_close, max(trade_date) = last_date AS ongoing
FROM numbered
WHERE close_price IS NULL
GROUP BY exchange, sec_id, streak, last_date
