SELECT
    dt || '|' || board || '|' || secid AS history_key,
    market, board, dt, secid AS sec_id, boardid AS board_id, tradedate AS trade_date,
    trade_session_date, tradingsession::BIGINT AS trading_session,
    shortname AS short_name, currencyid AS currency_id,
    openprice AS open_price, high AS high_price, low AS low_price, closeprice AS close_price,
    legalcloseprice AS legal_close_price, waprice AS wa_price,
    marketprice2 AS market_price_2, marketprice3 AS market_price_3,
    admittedquote AS admitted_quote, trendclspr AS trend_close_price,
    round(numtrades)::BIGINT AS num_trades, round(volume)::BIGINT AS volume,
    tradevalue AS trade_value, mp2valtrd AS mp2_value_traded,
    marketprice3tradesvalue AS market_price_3_value, admittedvalue AS admitted_value,
    waval AS avg_turnover_3m, extracted_at
FROM ({{current_history}})
