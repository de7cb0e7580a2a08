SELECT
    cell['SECID'] AS secid,
    cell['BOARDID'] AS boardid,
    cell['SHORTNAME'] AS shortname,
    cell['NAME'] AS secname,
    try_cast(cell['decimals'] AS INT) AS decimals,
    try_cast(cell['history_from'] AS DATE) AS history_from,
    try_cast(cell['history_till'] AS DATE) AS history_till,
    extracted_at, market, board
FROM ({{accepted_rows}})
WHERE feed = 'listing'
