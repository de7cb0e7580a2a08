WITH fact AS ({{price_fact_full_build}}), unpriced AS (
    SELECT l.trade_date, portfolio_id, if(
        l.trade_date - p.trade_date <= 30,
        quantity * split_cum_factor / opening_factor * close_price,
        NULL
    ) AS carried
    FROM ({{lot_days}}) AS l
    ASOF LEFT JOIN (FROM fact WHERE close_price IS NOT NULL) AS p
        ON p.sec_id = l.sec_id AND l.trade_date >= p.trade_date
    WHERE p.trade_date IS DISTINCT FROM l.trade_date
)
SELECT
    trade_date,
    count(portfolio_id) AS unpriced_lots,
    count(DISTINCT portfolio_id) AS affected_portfolios,
    count(carried) AS carried_lots,
    coalesce(sum(carried), 0) AS carried_value
FROM (SELECT DISTINCT trade_date FROM fact)
LEFT JOIN unpriced USING (trade_date)
GROUP BY trade_date
