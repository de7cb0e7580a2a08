WITH prices AS (
    SELECT * FROM (
        SELECT DISTINCT dt, secid, board, currencyid, legalcloseprice, extracted_at
        FROM ({{main_board_history}})
        WHERE secid IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY dt, secid) = 1
)
SELECT
    'MOEX|' || secid || '|' || dt AS price_key,
    'MOEX' AS exchange, dt AS trade_date, secid AS sec_id, board,
    if(currencyid = 'SUR', 'RUB', currencyid) AS currency,
    legalcloseprice AS close_price,
    coalesce(round(product(ratio ORDER BY split_date), 6), 1) AS split_cum_factor,
    extracted_at,
    (SELECT run_at FROM ({{last_night}})) AS updated_at
FROM prices
LEFT JOIN ({{usable_splits}}) AS s ON s.sec_id = secid AND split_date <= dt
GROUP BY dt, secid, board, currencyid, legalcloseprice, extracted_at
