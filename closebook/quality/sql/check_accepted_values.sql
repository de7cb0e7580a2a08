WITH fact AS ({{price_fact_full_build}}), dimension AS ({{security_dim_build}})
SELECT model, column_name, bad_value, count(*) AS row_count
FROM (
    SELECT 'fact', 'exchange', exchange FROM fact WHERE exchange <> 'MOEX'
    UNION ALL
    SELECT 'fact', 'currency', currency FROM fact WHERE currency <> 'RUB'
    UNION ALL
    SELECT 'dimension', 'exchange', exchange FROM dimension WHERE exchange <> 'MOEX'
    UNION ALL
    SELECT 'dimension', 'board', board FROM dimension WHERE board <> 'TQBR'
) AS offenders (model, column_name, bad_value)
GROUP BY ALL
