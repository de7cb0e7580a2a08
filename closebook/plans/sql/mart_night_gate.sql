WITH days AS (
    SELECT dt, arg_max(status, extracted_at) FILTER (
        timezone('UTC', extracted_at)::DATE = dt + 1
    ) AS status
    FROM ({{history_nightly_load}})
    WHERE market = 'shares' AND board = 'TQBR'
    GROUP BY dt
)
SELECT
    dt AS trade_date,
    coalesce(days.status, 'missing') AS history_status,
    coalesce(nights.status, 'missing') AS reference_status,
    CASE
        WHEN list_has_any([history_status, reference_status], ['failed', 'red', 'missing'])
            THEN 'fail'
        WHEN history_status = 'skipped' THEN 'skip'
        ELSE 'build'
    END AS decision,
    if(decision = 'build', dt - 6, NULL) AS window_start
FROM days
LEFT JOIN ({{reference_nightly_load}}) AS nights ON night = dt + 1
