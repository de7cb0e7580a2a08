SELECT
    exchange, sec_id, trade_date,
    round(h.volume)::BIGINT AS volume, round(numtrades)::BIGINT AS num_trades
FROM ({{price_fact_full_build}}) AS f
JOIN trade_history AS h
    ON secid = sec_id AND h.board = f.board AND dt = trade_date AND h.extracted_at = f.extracted_at
WHERE close_price IS NULL AND round(h.volume) > 0
