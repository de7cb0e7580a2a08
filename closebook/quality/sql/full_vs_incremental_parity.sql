SELECT
    trade_date,
    count(f.sec_id) AS full_rows,
    count(m.sec_id) AS merged_rows,
    coalesce(sum(f.close_price), 0) AS full_price_sum,
    coalesce(sum(m.close_price), 0) AS merged_price_sum,
    coalesce(sum(f.split_cum_factor), 0) AS full_factor_sum,
    coalesce(sum(m.split_cum_factor), 0) AS merged_factor_sum,
    count(*) FILTER (
        f.sec_id IS NULL OR m.sec_id IS NULL
        OR f.close_price IS DISTINCT FROM m.close_price
        OR abs(f.split_cum_factor - m.split_cum_factor) > 0.000001
    ) AS differing_keys
FROM ({{price_fact_full_build}}) AS f
FULL JOIN ({{price_fact_nightly_merge}}) AS m USING (price_key, trade_date)
GROUP BY trade_date
