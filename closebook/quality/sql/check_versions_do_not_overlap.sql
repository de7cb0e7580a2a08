SELECT
    sec_id, board, valid_from, valid_to,
    lead(board) OVER in_order AS next_board,
    lead(valid_from) OVER in_order AS next_valid_from
FROM ({{board_versions}})
WINDOW in_order AS (PARTITION BY sec_id ORDER BY valid_from, board)
QUALIFY next_valid_from < valid_to
