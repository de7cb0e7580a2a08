-- Needs a table `cutoff` with one row and the column `known_day`.
WITH day_end AS (
    SELECT timezone('UTC', (known_day + 1)::TIMESTAMP - INTERVAL 1 MICROSECOND) AS instant
    FROM cutoff
), known_history AS (
    SELECT * FROM trade_history WHERE extracted_at <= (SELECT instant FROM day_end)
), known_splits AS (
    SELECT * FROM split_events WHERE extracted_at <= (SELECT instant FROM day_end)
)
SELECT * REPLACE ((SELECT instant FROM day_end) AS updated_at)
FROM (
    WITH trade_history AS (FROM known_history), split_events AS (FROM known_splits)
    FROM ({{price_fact_full_build}})
)
