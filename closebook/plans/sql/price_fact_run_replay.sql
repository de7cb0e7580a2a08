-- Every run's whole source is spelled out; a run's window follows from the sources before it.
WITH runs AS (
    SELECT DISTINCT extracted_at AS run_at FROM split_events
), seen AS (
    SELECT DISTINCT run_at, dt, secid, currencyid, legalcloseprice, extracted_at
    FROM runs
    JOIN trade_history ON extracted_at <= run_at AND board = 'TQBR'
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY run_at, dt)
), sources AS (
    SELECT * FROM seen
    WHERE secid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY run_at, dt, secid) = 1
), bounds AS (
    SELECT
        run_at,
        max(max(dt)) OVER (ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7
            AS window_start
    FROM sources
    GROUP BY run_at
), written AS (
    SELECT *, min(run_at) OVER same_key AS first_run_at, count(*) OVER same_key AS writes
    FROM sources
    JOIN bounds USING (run_at)
    WHERE window_start IS NULL OR dt >= window_start
    WINDOW same_key AS (PARTITION BY dt, secid)
    QUALIFY run_at = max(run_at) OVER same_key
), splits AS (
    SELECT extracted_at AS run_at, secid, tradedate, min(qty_after / qty_before) AS ratio
    FROM split_events
    WHERE qty_before > 0 AND qty_after > 0
    GROUP BY ALL
    HAVING count(DISTINCT (qty_before, qty_after)) = 1
)
SELECT
    'MOEX|' || secid || '|' || dt AS price_key, secid AS sec_id, dt AS trade_date,
    if(currencyid = 'SUR', 'RUB', currencyid) AS currency, legalcloseprice AS close_price,
    coalesce((
        SELECT round(product(ratio ORDER BY tradedate), 6) FROM splits AS s
        WHERE s.run_at = w.run_at AND s.secid = w.secid AND s.tradedate <= w.dt
    ), 1) AS split_cum_factor,
    extracted_at, first_run_at, run_at AS last_run_at, writes
FROM written AS w
