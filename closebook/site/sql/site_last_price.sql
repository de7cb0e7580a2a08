WITH latest AS (
    SELECT * FROM ({{price_fact_full_build}})
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY sec_id)
), priced AS (
    SELECT exchange, sec_id, short_name, price_decimals, trade_date, currency, close_price
    FROM ({{site_export_securities}})
    LEFT JOIN latest USING (exchange, sec_id)
)
SELECT * FROM ({{shown_prices}})
