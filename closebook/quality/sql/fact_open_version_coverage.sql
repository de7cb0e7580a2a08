WITH closed AS (
    SELECT sec_id, max(valid_to) AS closed_at FROM ({{main_board_versions}}) GROUP BY sec_id
)
SELECT
    exchange, sec_id, if(closed_at IS NULL, 'never_listed', 'vanished') AS reason, closed_at,
    count(*) AS fact_rows, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
FROM ({{price_fact_full_build}})
ANTI JOIN ({{open_versions}}) USING (exchange, sec_id)
LEFT JOIN closed USING (sec_id)
GROUP BY ALL
