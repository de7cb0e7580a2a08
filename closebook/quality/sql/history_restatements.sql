WITH reloads AS (
    SELECT
        market, board, dt, extracted_at AS new_at,
        lag(extracted_at) OVER (PARTITION BY market, board, dt ORDER BY extracted_at) AS old_at
    FROM (SELECT DISTINCT market, board, dt, extracted_at FROM trade_history)
    QUALIFY old_at IS NOT NULL
), closes AS (
    SELECT market, board, dt, new_at, old_at, extracted_at, secid, max(legalcloseprice) AS price
    FROM trade_history
    JOIN reloads USING (market, board, dt)
    WHERE secid IS NOT NULL
    GROUP BY ALL
)
SELECT
    market, board, dt, new_at AS extracted_at, secid AS sec_id,
    CASE
        WHEN o.extracted_at IS NULL THEN 'added'
        WHEN n.extracted_at IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    o.price AS old_close, n.price AS new_close, old_at AS previous_extracted_at
FROM (FROM closes WHERE extracted_at = new_at) AS n
FULL JOIN (FROM closes WHERE extracted_at = old_at) AS o
    USING (market, board, dt, new_at, old_at, secid)
WHERE change_kind <> 'changed' OR o.price IS DISTINCT FROM n.price
