WITH kept_so_far AS (
    SELECT * EXCLUDE (merge_action) FROM ({{price_fact_nightly_merge}})
), bound AS (
    SELECT min(trade_date) AS repair_from FROM ({{check_split_factor_matches_source}})
), offered AS (
    SELECT * REPLACE (updated_at + INTERVAL 1 HOUR AS updated_at)
    FROM ({{price_fact_full_build}})
    WHERE trade_date >= (FROM bound)
)
SELECT
    repaired.* EXCLUDE (merge_action),
    kept_so_far.split_cum_factor AS previous_factor,
    (FROM bound) AS repair_from
FROM ({{merged_fact}}) AS repaired
LEFT JOIN kept_so_far ON kept_so_far.price_key = repaired.price_key
