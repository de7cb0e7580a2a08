SELECT
    portfolio_id,
    count(*) AS lots,
    count(current_quantity * close_price) AS valued_lots,
    coalesce(sum(position_value), 0) AS portfolio_value,
    max(created_at) AS last_created_at
FROM portfolio_lots
LEFT JOIN ({{lot_valuation}}) USING (lot_id, portfolio_id)
GROUP BY portfolio_id
