WITH span AS (
    SELECT min(extracted_at) AS first_run, max(extracted_at) AS last_run
    FROM board_listing
    WHERE board = 'TQBR'
), instants AS (
    SELECT timezone('UTC', unnest(generate_series(
        date_trunc('month', timezone('UTC', first_run)), timezone('UTC', last_run), INTERVAL 1 MONTH
    ))) AS as_of
    FROM span
)
SELECT as_of, exchange, sec_id, short_name, full_name, price_decimals, listing_till_date, valid_from
FROM instants
JOIN ({{main_board_versions}}) ON valid_from <= as_of AND as_of < valid_to
