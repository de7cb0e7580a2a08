WITH days AS (
    SELECT board, unnest(generate_series(
        (SELECT min(dt) FROM trade_history), (SELECT max(dt) FROM trade_history), INTERVAL 1 DAY
    ))::DATE AS dt
    FROM (SELECT DISTINCT board FROM trade_history)
), loaded AS (
    SELECT
        board, dt, count(DISTINCT extracted_at) AS loads,
        min(extracted_at) AS first_loaded_at, max(extracted_at) AS last_loaded_at,
        (timezone('UTC', max(extracted_at))::DATE - dt)::INT AS delay_days
    FROM days
    LEFT JOIN trade_history USING (board, dt)
    GROUP BY board, dt
)
SELECT *, CASE
    WHEN loads = 0 THEN if(dt IN (SELECT dt FROM trade_history), 'missing', 'closed')
    WHEN delay_days > 7 THEN 'beyond_window'
    WHEN delay_days >= 2 THEN 'late'
    ELSE 'on_time'
END AS status
FROM loaded
