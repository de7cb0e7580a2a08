WITH gaps AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY sec_id ORDER BY valid_from) AS back_at
    FROM ({{main_board_versions}})
    QUALIFY valid_to < TIMESTAMPTZ '9999-12-31 00:00:00+00' AND back_at IS DISTINCT FROM valid_to
), bounded AS (
    SELECT
        exchange, sec_id, valid_to AS gap_from,
        coalesce(back_at, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS gap_to,
        back_at IS NOT NULL AS returned, short_name AS last_short_name
    FROM gaps
)
SELECT bounded.*, count(price_key) AS fact_rows
FROM bounded
LEFT JOIN ({{price_fact_full_build}}) AS f
    ON f.sec_id = bounded.sec_id
    AND timezone('UTC', trade_date::TIMESTAMP) >= gap_from
    AND timezone('UTC', trade_date::TIMESTAMP) < gap_to
GROUP BY ALL
