SELECT
    source, partition_path, count(*) AS row_count, count(DISTINCT secid) AS tickers, extracted_at
FROM (
    SELECT
        'history' AS source,
        'market=' || market || '/board=' || board || '/dt=' || dt AS partition_path,
        secid, extracted_at
    FROM ({{current_history}})
    UNION ALL
    SELECT 'listing', 'market=' || market || '/board=' || board, secid, extracted_at
    FROM ({{current_listing}})
    UNION ALL
    SELECT 'splits', 'engine=' || engine, secid, extracted_at FROM ({{current_splits}})
)
GROUP BY ALL
