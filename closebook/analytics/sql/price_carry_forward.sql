WITH fact AS ({{price_fact_full_build}})
SELECT f.price_key, f.sec_id, f.trade_date, f.close_price, donor.trade_date AS price_date, if(
    donor.split_cum_factor = f.split_cum_factor,
    donor.close_price,
    donor.close_price * donor.split_cum_factor / nullif(f.split_cum_factor, 0)
) AS filled_price
FROM fact AS f
LEFT JOIN (FROM fact WHERE close_price IS NOT NULL) AS donor
    ON donor.sec_id = f.sec_id AND donor.trade_date BETWEEN f.trade_date - 30 AND f.trade_date
QUALIFY row_number() OVER (PARTITION BY f.price_key ORDER BY donor.trade_date DESC) = 1
