SELECT price_key, sec_id, trade_date
FROM ({{price_fact_full_build}})
ANTI JOIN ({{main_board_versions}}) USING (sec_id)
