SELECT
    'MOEX|' || sec_id AS security_id,
    exchange, sec_id, board, short_name, full_name, price_decimals,
    listing_from_date, listing_till_date, extracted_at, valid_from, valid_to,
    valid_from AS snapshot_updated_at,
    md5(security_key) AS version_id,
    CASE
        WHEN valid_from = updated_at AND lag(valid_to) OVER in_order = updated_at THEN 'changed'
        WHEN valid_from = updated_at AND lag(valid_to) OVER in_order < updated_at THEN 'returned'
        WHEN valid_from = updated_at THEN 'new'
        WHEN valid_to = updated_at AND lead(valid_from) OVER in_order IS NULL THEN 'vanished'
        WHEN valid_to = updated_at THEN 'superseded'
        ELSE 'untouched'
    END AS run_action
FROM ({{security_dim_build}})
WINDOW in_order AS (PARTITION BY sec_id ORDER BY valid_from)
