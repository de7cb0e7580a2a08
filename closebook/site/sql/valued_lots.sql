-- Needs a table `fact`, and a table `valuation` with one row and the column `value_date`.
WITH latest AS (
    SELECT * FROM fact
    WHERE trade_date <= (FROM valuation)
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY exchange, sec_id)
)
SELECT *, coalesce(current_quantity * close_price, 0) AS position_value
FROM (
    SELECT
        lot_id, portfolio_id, exchange, sec_id, (FROM valuation) AS value_date,
        quantity * split_cum_factor / nullif(opening_factor, 0) AS current_quantity,
        if(trade_date = (FROM valuation), close_price, NULL) AS close_price
    FROM ({{opened_lots}})
    LEFT JOIN latest USING (exchange, sec_id)
    WHERE open_date <= (FROM valuation)
)
