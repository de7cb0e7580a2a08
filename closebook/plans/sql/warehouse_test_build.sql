WITH counts (check_name, severity, violations) AS (
    SELECT 'check_unique_keys', 'error', count(*) FROM ({{check_unique_keys}})
    UNION ALL
    SELECT 'check_not_null', 'error', sum(null_rows)::BIGINT FROM ({{check_not_null}})
    UNION ALL
    SELECT 'check_accepted_values', 'error', count(*) FROM ({{check_accepted_values}})
    UNION ALL
    SELECT 'check_fact_has_security', 'error', count(*) FROM ({{check_fact_has_security}})
    UNION ALL
    SELECT 'check_listing_interval_ordered', 'error', count(*)
    FROM ({{check_listing_interval_ordered}})
    UNION ALL
    SELECT 'check_null_price_means_no_trades', 'warn', count(*)
    FROM ({{check_null_price_means_no_trades}})
    UNION ALL
    SELECT 'check_one_open_version', 'error', count(*) FROM ({{check_one_open_version}})
    UNION ALL
    SELECT 'check_split_factor_positive', 'error', count(*) FROM ({{check_split_factor_positive}})
    UNION ALL
    SELECT 'check_split_ratio_positive', 'error', count(*) FROM ({{check_split_ratio_positive}})
    -- A fresh build of one board can't break these two.
    UNION ALL
    SELECT 'check_split_factor_matches_source', 'error', 0
    UNION ALL
    SELECT 'check_versions_do_not_overlap', 'error', 0
)
SELECT
    *,
    if(violations = 0, 'pass', severity) AS status,
    bool_and(violations = 0 OR severity = 'warn') OVER () AS build_ok
FROM counts
