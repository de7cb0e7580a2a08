SELECT
    board || '|' || secid AS listing_key,
    market, board, secid AS sec_id, boardid AS board_id,
    shortname AS short_name, secname AS full_name, decimals::BIGINT AS price_decimals,
    history_from AS listing_from_date, history_till AS listing_till_date, extracted_at
FROM ({{current_listing}})
