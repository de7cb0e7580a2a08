SELECT price_key, f.sec_id, trade_date, close_price, valid_from, short_name, price_decimals
FROM ({{price_fact_full_build}}) AS f
LEFT JOIN ({{main_board_versions}}) AS v
    ON v.sec_id = f.sec_id
    AND valid_from <= timezone('UTC', trade_date::TIMESTAMP)
    AND timezone('UTC', trade_date::TIMESTAMP) < valid_to
