WITH kept_so_far AS ({{fact_before_last_night}}), offered AS (
    SELECT * FROM ({{price_fact_full_build}})
    WHERE trade_date >= (SELECT trade_day - 6 FROM ({{last_night}}))
)
SELECT * FROM ({{merged_fact}})
