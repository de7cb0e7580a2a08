SELECT sec_id, trade_date, split_before, split_after
FROM ({{stg_splits}})
WHERE least(split_before, split_after) <= 0
