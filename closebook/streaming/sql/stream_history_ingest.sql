SELECT
    market, board, dt, extracted_at,
    count(*) AS row_count,
    count(DISTINCT secid) AS tickers,
    count(*) - count(legalcloseprice) AS null_prices,
    coalesce(sum(legalcloseprice), 0) AS close_sum
FROM ({{history_ingest}})
GROUP BY ALL
