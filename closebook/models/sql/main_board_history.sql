SELECT * FROM trade_history
WHERE board = 'TQBR'
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY dt)
