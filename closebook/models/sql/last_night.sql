WITH last_day AS (
    SELECT coalesce(max(dt), DATE '1900-01-01') AS trade_day, max(extracted_at) AS loaded_at
    FROM trade_history
    WHERE board = 'TQBR'
)
SELECT
    trade_day,
    greatest(
        loaded_at,
        (SELECT max(extracted_at) FROM split_events),
        timezone('UTC', (trade_day + 1)::TIMESTAMP)
    ) AS run_at
FROM last_day
