SELECT * FROM trade_history
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY market, board, dt)
