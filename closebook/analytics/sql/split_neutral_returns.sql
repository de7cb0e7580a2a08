WITH held AS (
    SELECT
        price_key, sec_id, trade_date,
        close_price * split_cum_factor AS holding_value,
        holding_value / lag(holding_value) OVER (PARTITION BY sec_id ORDER BY trade_date) AS growth
    FROM ({{price_fact_full_build}})
    WHERE close_price > 0 AND split_cum_factor > 0
)
SELECT
    *,
    if(count(growth) OVER recent = 20, stddev_samp(ln(growth)) OVER recent, NULL) AS volatility_20,
    holding_value / max(holding_value) OVER (PARTITION BY sec_id ORDER BY trade_date) AS peak_ratio
FROM held
WINDOW recent AS (PARTITION BY sec_id ORDER BY trade_date ROWS 19 PRECEDING)
