SELECT
    exchange, sec_id,
    count(*) FILTER (valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00') AS open_versions,
    count(*) AS versions,
    max(valid_to) AS last_valid_to
FROM ({{main_board_versions}})
GROUP BY ALL
HAVING open_versions <> 1
