WITH filled AS (
    SELECT
        'stg_history' AS model, count(*) AS row_count,
        count(COLUMNS(['history_key', 'board', 'dt', 'sec_id']))
    FROM ({{stg_history}})
    UNION ALL BY NAME
    SELECT
        'stg_listing' AS model, count(*) AS row_count,
        count(COLUMNS(['listing_key', 'board', 'sec_id']))
    FROM ({{stg_listing}})
    UNION ALL BY NAME
    SELECT
        'stg_splits' AS model, count(*) AS row_count,
        count(COLUMNS(['split_key', 'engine', 'trade_date', 'sec_id']))
    FROM ({{stg_splits}})
    UNION ALL BY NAME
    SELECT
        'int_listing' AS model, count(*) AS row_count,
        count(COLUMNS(['security_id', 'listing_till_date']))
    FROM ({{int_listing}})
    UNION ALL BY NAME
    SELECT
        'listing_snapshot_run' AS model, count(*) AS row_count,
        count(COLUMNS(['version_id', 'security_id']))
    FROM ({{listing_snapshot_run}})
    UNION ALL BY NAME
    SELECT
        'price_fact_full_build' AS model, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (board, close_price, split_cum_factor)))
    FROM ({{price_fact_full_build}})
    UNION ALL BY NAME
    SELECT
        'security_dim_build' AS model, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (full_name)))
    FROM ({{security_dim_build}})
)
SELECT model, column_name, row_count, row_count - filled_rows AS null_rows
FROM filled UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (model, row_count))))
