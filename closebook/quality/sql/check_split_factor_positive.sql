SELECT exchange, sec_id, trade_date, split_cum_factor
FROM ({{price_fact_full_build}})
WHERE coalesce(split_cum_factor, 0) <= 0
