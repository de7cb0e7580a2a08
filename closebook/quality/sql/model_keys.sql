SELECT 'stg_history' AS model, history_key AS key_value FROM ({{stg_history}})
UNION ALL
SELECT 'stg_listing', listing_key FROM ({{stg_listing}})
UNION ALL
SELECT 'stg_splits', split_key FROM ({{stg_splits}})
UNION ALL
SELECT 'int_listing', security_id FROM ({{int_listing}})
