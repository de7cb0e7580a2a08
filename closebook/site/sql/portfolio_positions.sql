WITH held AS (
    SELECT
        portfolio_id, exchange, sec_id, count(*) AS lots,
        sum(current_quantity) AS current_quantity, sum(position_value) AS position_value
    FROM ({{lot_valuation}})
    WHERE current_quantity IS NOT NULL
    GROUP BY ALL
)
SELECT
    portfolio_id, exchange, sec_id, short_name, lots, current_quantity, position_value,
    position_value / nullif(sum(position_value) OVER (PARTITION BY portfolio_id), 0) AS weight
FROM held
LEFT JOIN ({{open_versions}}) USING (exchange, sec_id)
