WITH attributes AS (
    SELECT
        exchange, sec_id, valid_from,
        unnest([
            'short_name', 'full_name', 'price_decimals', 'listing_from_date', 'listing_till_date'
        ]) AS column_name,
        unnest([
            short_name, full_name, price_decimals::VARCHAR,
            listing_from_date::VARCHAR, listing_till_date::VARCHAR
        ]) AS new_value
    FROM ({{main_board_versions}})
)
SELECT
    exchange, sec_id, valid_from AS changed_at, column_name,
    lag(new_value) OVER in_order AS old_value, new_value
FROM attributes
WINDOW in_order AS (PARTITION BY sec_id, column_name ORDER BY valid_from)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
