-- Every usable lot on every trade day since it was opened. Needs a table `fact`.
SELECT portfolio_id, exchange, sec_id, quantity, opening_factor, trade_date
FROM ({{opened_lots}})
JOIN (SELECT DISTINCT trade_date FROM fact) ON trade_date >= open_date
WHERE quantity IS NOT NULL AND opening_factor > 0
