SELECT
    'MOEX|' || sec_id || strftime(timezone('UTC', valid_from), '|%Y-%m-%d %H:%M:%S.%f+00')
        AS security_key,
    *,
    valid_from AS extracted_at,
    (SELECT max(extracted_at) FROM board_listing WHERE board = 'TQBR') AS updated_at
FROM ({{main_board_versions}})
