WITH all_keys AS (
    FROM ({{model_keys}})
    UNION ALL
    SELECT 'price_fact_full_build', price_key FROM ({{price_fact_full_build}})
    UNION ALL
    SELECT 'security_dim_build', security_key FROM ({{security_dim_build}})
), models AS (
    SELECT unnest([
        'stg_history', 'stg_listing', 'stg_splits', 'int_listing',
        'price_fact_full_build', 'security_dim_build'
    ]) AS model
)
SELECT
    models.model,
    count(all_keys.model) AS row_count,
    count(DISTINCT key_value) AS distinct_keys,
    row_count = distinct_keys AS grain_holds
FROM models
LEFT JOIN all_keys ON all_keys.model = models.model
GROUP BY models.model
