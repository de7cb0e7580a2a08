WITH cutoff AS (
    SELECT trade_day - 14 AS known_day FROM ({{last_night}})
), kept_so_far AS ({{fact_at_end_of_day}}), offered AS (
    SELECT * FROM ({{price_fact_full_build}}) AS today
    WHERE NOT EXISTS (
        FROM kept_so_far AS kept
        WHERE kept.trade_date = today.trade_date AND kept.extracted_at >= today.extracted_at
    )
)
FROM ({{merged_fact}})
