WITH fact AS ({{price_fact_full_build}})
SELECT lot_id, sec_id, open_date, matched_date, opening_price, opening_factor, CASE
    WHEN matched_date IS NULL THEN 'none'
    WHEN matched_date = open_date THEN 'exact'
    ELSE 'earlier'
END AS match_kind
FROM ({{opened_lots}})
