WITH priced AS (
    SELECT
        view_id, q.sec_id, viewed_at, valid_from, short_name, price_decimals,
        trade_date AS price_date, close_price
    FROM (SELECT DISTINCT * FROM quote_views) AS q
    ASOF LEFT JOIN ({{price_fact_full_build}}) AS f
        ON f.exchange = q.exchange AND f.sec_id = q.sec_id
        AND timezone('UTC', viewed_at)::DATE > trade_date
    LEFT JOIN ({{main_board_versions}}) AS v
        ON v.exchange = q.exchange AND v.sec_id = q.sec_id
        AND valid_from <= viewed_at AND viewed_at < valid_to
)
SELECT * EXCLUDE (close_price) FROM ({{shown_prices}})
