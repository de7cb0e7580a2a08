WITH cutoff AS (
    SELECT trade_day - 14 AS known_day FROM ({{last_night}})
), kept_so_far AS ({{fact_at_end_of_day}}), bound AS (
    SELECT coalesce(max(trade_date) - 7, DATE '1900-01-01') AS window_start FROM kept_so_far
), offered AS (
    SELECT * FROM ({{price_fact_full_build}}) WHERE trade_date >= (FROM bound)
)
SELECT *, (FROM bound) AS window_start FROM ({{merged_fact}})
