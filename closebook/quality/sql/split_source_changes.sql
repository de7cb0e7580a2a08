WITH reloads AS (
    SELECT
        engine, extracted_at AS new_at,
        lag(extracted_at) OVER (PARTITION BY engine ORDER BY extracted_at) AS old_at
    FROM (SELECT DISTINCT engine, extracted_at FROM split_events)
    QUALIFY old_at IS NOT NULL
), sides AS (
    SELECT DISTINCT
        engine, new_at, secid, tradedate, qty_before, qty_after,
        if(extracted_at = new_at, 'added', 'removed') AS change_kind
    FROM split_events
    JOIN reloads USING (engine)
    WHERE extracted_at IN (new_at, old_at)
        AND secid IS NOT NULL AND tradedate IS NOT NULL AND qty_before > 0 AND qty_after > 0
)
SELECT
    engine, new_at AS extracted_at, secid AS sec_id, tradedate AS trade_date,
    qty_before AS split_before, qty_after AS split_after, change_kind,
    (timezone('UTC', new_at)::DATE - tradedate)::INT AS days_late,
    days_late > 7 AS needs_repair
FROM sides
QUALIFY count(*) OVER (PARTITION BY engine, new_at, secid, tradedate, qty_before, qty_after) = 1
