SELECT board, secid AS sec_id, dt AS trade_date, legalcloseprice AS close_price, extracted_at
FROM trade_history
WHERE secid IS NOT NULL AND legalcloseprice IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY board, secid ORDER BY dt DESC, extracted_at DESC, legalcloseprice DESC
) = 1
