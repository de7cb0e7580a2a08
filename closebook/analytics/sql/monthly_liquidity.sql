WITH months AS (
    SELECT
        board, secid AS sec_id, date_trunc('month', dt)::DATE AS month_start,
        count(DISTINCT dt) AS days,
        count(DISTINCT dt) FILTER (volume > 0) AS traded_days,
        count(DISTINCT dt) FILTER (legalcloseprice IS NOT NULL) AS priced_days,
        coalesce(sum(numtrades), 0) AS trades,
        coalesce(sum(tradevalue), 0) AS turnover
    FROM (SELECT DISTINCT * FROM ({{current_history}}) WHERE secid IS NOT NULL)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY board, month_start ORDER BY trades DESC) AS trades_rank
FROM months
