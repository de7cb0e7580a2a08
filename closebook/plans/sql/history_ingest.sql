SELECT
    cell['BOARDID'] AS boardid,
    try_cast(cell['TRADEDATE'] AS DATE) AS tradedate,
    cell['SHORTNAME'] AS shortname,
    cell['SECID'] AS secid,
    try_cast(cell['NUMTRADES'] AS DOUBLE) AS numtrades,
    try_cast(cell['VALUE'] AS DOUBLE) AS tradevalue,
    try_cast(cell['OPEN'] AS DOUBLE) AS openprice,
    try_cast(cell['LOW'] AS DOUBLE) AS low,
    try_cast(cell['HIGH'] AS DOUBLE) AS high,
    try_cast(cell['LEGALCLOSEPRICE'] AS DOUBLE) AS legalcloseprice,
    try_cast(cell['WAPRICE'] AS DOUBLE) AS waprice,
    try_cast(cell['CLOSE'] AS DOUBLE) AS closeprice,
    try_cast(cell['VOLUME'] AS DOUBLE) AS volume,
    try_cast(cell['MARKETPRICE2'] AS DOUBLE) AS marketprice2,
    try_cast(cell['MARKETPRICE3'] AS DOUBLE) AS marketprice3,
    try_cast(cell['ADMITTEDQUOTE'] AS DOUBLE) AS admittedquote,
    try_cast(cell['MP2VALTRD'] AS DOUBLE) AS mp2valtrd,
    try_cast(cell['MARKETPRICE3TRADESVALUE'] AS DOUBLE) AS marketprice3tradesvalue,
    try_cast(cell['ADMITTEDVALUE'] AS DOUBLE) AS admittedvalue,
    try_cast(cell['WAVAL'] AS DOUBLE) AS waval,
    try_cast(cell['TRADINGSESSION'] AS INT) AS tradingsession,
    cell['CURRENCYID'] AS currencyid,
    try_cast(cell['TRENDCLSPR'] AS DOUBLE) AS trendclspr,
    try_cast(cell['TRADE_SESSION_DATE'] AS DATE) AS trade_session_date,
    extracted_at, market, board, dt
FROM ({{accepted_rows}})
WHERE feed = 'history'
