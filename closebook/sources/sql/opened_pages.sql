-- The pages of all feeds. `load` names a page's load; path levels that a feed lacks are null.
WITH landed AS (
    SELECT 'history' AS feed, 'history' AS block, * FROM history_pages
    UNION ALL BY NAME
    SELECT 'securities' AS block, * EXCLUDE (engine) FROM reference_pages WHERE feed = 'listing'
    UNION ALL BY NAME
    SELECT 'splits' AS block, * EXCLUDE (market, board) FROM reference_pages WHERE feed = 'splits'
), parsed AS (
    SELECT *, json_extract(if(json_valid(body), body, NULL), '$.' || block) AS content FROM landed
)
SELECT
    feed, page_id, struct_pack(feed, engine, market, board, dt, extracted_at) AS load,
    if(json_type(content, '$.columns') = 'ARRAY', content ->> '$.columns[*]', NULL) AS names,
    if(json_type(content, '$.data') = 'ARRAY', json_extract(content, '$.data[*]'), NULL) AS data
FROM parsed
