WITH closes AS (SELECT * FROM ({{price_fact_full_build}}) WHERE close_price > 0)
SELECT
    s.sec_id, split_date, ratio,
    b.trade_date AS before_date, b.close_price AS before_close,
    a.trade_date AS after_date, a.close_price AS after_close,
    a.close_price * ratio / b.close_price AS continuity
FROM ({{usable_splits}}) AS s
ASOF LEFT JOIN closes AS b ON b.sec_id = s.sec_id AND split_date > b.trade_date
ASOF LEFT JOIN closes AS a ON a.sec_id = s.sec_id AND split_date <= a.trade_date
