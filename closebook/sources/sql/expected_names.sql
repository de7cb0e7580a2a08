SELECT feed, unnest(string_split(names, ' ')) AS name, kind
FROM (VALUES
    ('history', 'text', 'BOARDID SHORTNAME SECID CURRENCYID'),
    ('history', 'date', 'TRADEDATE TRADE_SESSION_DATE'),
    ('history', 'int', 'TRADINGSESSION'),
    ('history', 'double', 'NUMTRADES VALUE OPEN LOW HIGH LEGALCLOSEPRICE WAPRICE CLOSE VOLUME'),
    ('history', 'double', 'MARKETPRICE2 MARKETPRICE3 ADMITTEDQUOTE MP2VALTRD'),
    ('history', 'double', 'MARKETPRICE3TRADESVALUE ADMITTEDVALUE WAVAL TRENDCLSPR'),
    ('listing', 'text', 'SECID BOARDID SHORTNAME NAME'),
    ('listing', 'int', 'decimals'),
    ('listing', 'date', 'history_from history_till'),
    ('splits', 'date', 'tradedate'),
    ('splits', 'text', 'secid'),
    ('splits', 'bigint', 'before after')
) AS declared (feed, kind, names)
