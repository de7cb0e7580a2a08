SELECT
    'MOEX|' || sec_id AS security_id, 'MOEX' AS exchange,
    sec_id, board, short_name, full_name, price_decimals, listing_from_date,
    if(
        listing_till_date = max(listing_till_date) OVER (PARTITION BY market, board),
        DATE '9999-12-31',
        listing_till_date
    ) AS listing_till_date,
    extracted_at
FROM ({{stg_listing}})
