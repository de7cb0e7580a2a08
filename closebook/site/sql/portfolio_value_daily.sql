WITH fact AS ({{price_fact_full_build}})
SELECT
    portfolio_id, trade_date,
    count(*) AS open_lots,
    count(*) - count(close_price) AS unpriced_lots,
    coalesce(sum(quantity * split_cum_factor / opening_factor * close_price), 0) AS portfolio_value
FROM ({{lot_days}})
LEFT JOIN fact USING (exchange, sec_id, trade_date)
GROUP BY portfolio_id, trade_date
