WITH all_history AS (
    FROM trade_history UNION ALL BY NAME FROM ({{history_ingest}})
), all_listing AS (
    FROM board_listing UNION ALL BY NAME FROM ({{listing_reload}})
), all_splits AS (
    FROM split_events UNION ALL BY NAME FROM ({{splits_reload}})
)
FROM (
    WITH trade_history AS (FROM all_history),
        board_listing AS (FROM all_listing),
        split_events AS (FROM all_splits)
    SELECT
        price_key, sec_id, trade_date, currency, close_price, split_cum_factor, extracted_at,
        short_name, price_decimals, valid_to IS NOT NULL AS has_open_version
    FROM ({{price_fact_full_build}})
    LEFT JOIN ({{open_versions}}) USING (exchange, sec_id)
)
