SELECT
    try_cast(cell['tradedate'] AS DATE) AS tradedate,
    cell['secid'] AS secid,
    try_cast(cell['before'] AS BIGINT) AS qty_before,
    try_cast(cell['after'] AS BIGINT) AS qty_after,
    extracted_at, engine
FROM ({{accepted_rows}})
WHERE feed = 'splits'
