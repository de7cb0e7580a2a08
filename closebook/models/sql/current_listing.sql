SELECT * FROM board_listing
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY market, board)
