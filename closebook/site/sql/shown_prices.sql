-- Needs a table `priced` with the columns `close_price` and `price_decimals`.
SELECT *, CASE
    WHEN price_decimals IS NULL THEN close_price
    WHEN price_decimals < 0 THEN round(close_price, price_decimals::INT)
    ELSE round(close_price::VARCHAR::DECIMAL(24, 12) * (10 ** price_decimals)::DECIMAL(13, 0))::DOUBLE
        / 10 ** price_decimals
END AS shown_price
FROM priced
