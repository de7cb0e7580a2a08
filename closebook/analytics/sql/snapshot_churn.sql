WITH runs AS (
    SELECT DISTINCT extracted_at AS run_at FROM board_listing WHERE board = 'TQBR'
), per_security AS (
    SELECT
        run_at, sec_id,
        bool_or(valid_from = run_at) AS opened,
        bool_or(valid_to = run_at) AS closed,
        bool_or(valid_from < run_at) AS known,
        bool_or(run_at < valid_to) AS is_open
    FROM runs
    LEFT JOIN ({{main_board_versions}}) ON valid_from <= run_at
    GROUP BY run_at, sec_id
)
SELECT
    run_at,
    count(*) FILTER (opened AND NOT known) AS first_seen,
    count(*) FILTER (opened AND closed) AS changed,
    count(*) FILTER (closed AND NOT opened) AS vanished,
    count(*) FILTER (opened AND known AND NOT closed) AS returned,
    count(sec_id) AS securities,
    count(*) FILTER (is_open) AS open_versions
FROM per_security
GROUP BY run_at
