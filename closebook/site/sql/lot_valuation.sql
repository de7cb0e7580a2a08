WITH fact AS ({{price_fact_full_build}}),
    valuation AS (SELECT max(trade_date) AS value_date FROM fact)
SELECT * FROM ({{valued_lots}})
