-- Needs a table `fact`.
SELECT
    l.*, trade_date AS matched_date, close_price AS opening_price, split_cum_factor AS opening_factor
FROM portfolio_lots AS l
ASOF LEFT JOIN fact AS f
    ON f.exchange = l.exchange AND f.sec_id = l.sec_id AND open_date >= trade_date
