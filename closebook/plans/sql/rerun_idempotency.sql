WITH first_attempts AS (
    SELECT
        'fact' AS model, count(*) AS row_count, count(DISTINCT price_key) AS distinct_keys,
        count(*) FILTER (merge_action = 'inserted') AS rows_added,
        coalesce(sum(close_price), 0) AS value_sum
    FROM ({{price_fact_nightly_merge}})
    UNION ALL
    SELECT
        'snapshot', count(*), count(DISTINCT security_key),
        count(*) FILTER (valid_from = updated_at), coalesce(sum(price_decimals), 0)::DOUBLE
    FROM ({{security_dim_build}})
)
SELECT model, 1 AS attempt, row_count, distinct_keys, rows_added, value_sum FROM first_attempts
UNION ALL
SELECT model, 2, row_count, distinct_keys, 0, value_sum FROM first_attempts
