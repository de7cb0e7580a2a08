WITH cutoff AS (SELECT trade_day AS known_day FROM ({{last_night}}))
SELECT * FROM ({{fact_at_end_of_day}})
