WITH history AS (
    SELECT dt AS trade_date, extracted_at AS history_at, count(*) AS history_rows
    FROM trade_history
    WHERE board = 'TQBR'
    GROUP BY ALL
), splits AS (
    SELECT extracted_at AS splits_at, count(*) AS split_rows FROM split_events GROUP BY ALL
)
SELECT
    timezone('UTC', history_at)::DATE AS night, trade_date, history_at, splits_at,
    greatest(history_at, splits_at) AS ready_at, history_rows, split_rows
FROM history
JOIN splits ON timezone('UTC', history_at)::DATE = timezone('UTC', splits_at)::DATE
