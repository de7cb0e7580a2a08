SELECT
    board, night,
    count(*) AS row_count,
    count(*) FILTER (dt < night - 1) AS late_rows,
    count(*) FILTER (dt < night - 7) AS beyond_window_rows,
    count(*) - count(secid) AS null_tickers,
    count(*) - count(legalcloseprice) AS null_prices,
    count(*) FILTER (legalcloseprice IS NULL AND volume > 0) AS traded_without_price,
    min(dt) AS oldest_dt
FROM (SELECT *, timezone('UTC', extracted_at)::DATE AS night FROM trade_history)
GROUP BY board, night
