WITH valuation AS (
    SELECT max(trade_date) AS value_date FROM ({{price_fact_full_build}})
), fact AS ({{price_fact_nightly_merge}})
SELECT
    lot_id, l.portfolio_id, l.sec_id, open_date,
    shown.current_quantity AS shown_quantity, correct.current_quantity AS correct_quantity
FROM portfolio_lots AS l
JOIN ({{valued_lots}}) AS shown USING (lot_id)
JOIN ({{lot_valuation}}) AS correct USING (lot_id)
WHERE abs(shown_quantity - correct_quantity)
    > 0.000001 * greatest(abs(shown_quantity), abs(correct_quantity))
