WITH all_rows AS (
    SELECT 'history' AS source, board AS scope, extracted_at, dt AS trade_date
    FROM ({{current_history}})
    UNION ALL BY NAME
    SELECT 'listing' AS source, board AS scope, extracted_at FROM ({{current_listing}})
    UNION ALL BY NAME
    SELECT 'splits' AS source, engine AS scope, extracted_at FROM ({{current_splits}})
    UNION ALL BY NAME
    SELECT 'fact' AS source, exchange AS scope, extracted_at, trade_date, updated_at
    FROM ({{price_fact_full_build}})
    UNION ALL BY NAME
    SELECT 'dimension' AS source, exchange AS scope, extracted_at, updated_at
    FROM ({{security_dim_build}})
)
SELECT
    source, scope, count(*) AS row_count, max(extracted_at) AS last_extracted_at,
    (
        timezone('UTC', max(max(extracted_at)) OVER ())::DATE
        - timezone('UTC', max(extracted_at))::DATE
    )::INT AS days_behind,
    max(trade_date) AS last_trade_date, max(updated_at) AS last_updated_at
FROM all_rows
GROUP BY source, scope
