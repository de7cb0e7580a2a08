SELECT
    tradedate || '|' || secid AS split_key,
    engine, tradedate AS trade_date, secid AS sec_id,
    qty_before AS split_before, qty_after AS split_after, extracted_at
FROM ({{current_splits}})
