WITH states AS (
    SELECT
        run_at,
        lead(run_at) OVER (ORDER BY run_at) AS replaced_at,
        CASE
            WHEN replaced_at IS NULL THEN 'current'
            WHEN replaced_at <= max(run_at) OVER () - INTERVAL 168 HOUR THEN 'expired'
            ELSE 'kept'
        END AS status
    FROM (SELECT DISTINCT extracted_at AS run_at FROM board_listing WHERE board = 'TQBR')
)
SELECT
    run_at, replaced_at, status,
    if(status = 'expired', NULL, count(valid_from)) AS versions,
    if(status = 'expired', NULL, count(*) FILTER (valid_to > run_at)) AS open_versions
FROM states
LEFT JOIN ({{main_board_versions}}) ON valid_from <= run_at
GROUP BY run_at, replaced_at, status
