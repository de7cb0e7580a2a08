WITH fact AS ({{price_fact_full_build}}), splits AS (
    SELECT * FROM ({{usable_splits}}) WHERE split_date <= (SELECT max(trade_date) FROM fact)
)
SELECT
    price_key, fact.sec_id, trade_date, close_price,
    coalesce(product(ratio), 1) AS later_factor,
    close_price / later_factor AS adjusted_close
FROM fact
LEFT JOIN splits ON splits.sec_id = fact.sec_id AND split_date > trade_date
GROUP BY price_key, fact.sec_id, trade_date, close_price
