SELECT
    later.price_key, later.exchange, later.sec_id, later.trade_date,
    later.currency, later.close_price, later.split_cum_factor,
    earlier.close_price AS previous_close, earlier.split_cum_factor AS previous_factor,
    if(earlier.price_key IS NULL, 'new', 'changed') AS change_kind
FROM ({{price_fact_nightly_merge}}) AS later
LEFT JOIN ({{fact_before_last_night}}) AS earlier ON earlier.price_key = later.price_key
WHERE earlier.price_key IS NULL
    OR later.currency IS DISTINCT FROM earlier.currency
    OR later.close_price IS DISTINCT FROM earlier.close_price
    OR later.split_cum_factor IS DISTINCT FROM earlier.split_cum_factor
