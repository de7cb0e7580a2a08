WITH tested AS (
    SELECT * FROM ({{price_fact_nightly_merge}})
    WHERE trade_date >= (SELECT trade_day - 6 FROM ({{last_night}}))
        OR sec_id IN (
            SELECT secid FROM split_events
            WHERE extracted_at = (SELECT max(extracted_at) FROM split_events)
        )
), compared AS (
    SELECT
        exchange, tested.sec_id, trade_date, split_cum_factor AS "stored",
        coalesce(round(product(ratio ORDER BY split_date), 6), 1) AS expected
    FROM tested
    LEFT JOIN ({{usable_splits}}) AS s ON s.sec_id = tested.sec_id AND split_date <= trade_date
    GROUP BY ALL
)
SELECT *, min(trade_date) OVER (PARTITION BY sec_id) AS first_bad_date
FROM compared
WHERE abs("stored" - expected) > 0.000001
