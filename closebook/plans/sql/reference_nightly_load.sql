WITH latest AS (
    SELECT timezone('UTC', load.extracted_at)::DATE AS night, load.feed, load, row_count
    FROM ({{landed_loads}})
    WHERE (load.feed = 'listing' AND load.market = 'shares' AND load.board = 'TQBR')
        OR (load.feed = 'splits' AND load.engine = 'stock')
    QUALIFY load.extracted_at = max(load.extracted_at) OVER (PARTITION BY night, load.feed)
), keyed AS (
    SELECT
        load,
        if(load.feed = 'listing', cell['SECID'], cell['tradedate'] || cell['secid']) AS row_key,
        row_key IS NULL OR count(*) OVER (PARTITION BY load, row_key) > 1 AS bad_key,
        try_cast(cell['before'] AS BIGINT) <= 0 OR try_cast(cell['after'] AS BIGINT) <= 0
            AS bad_ratio
    FROM ({{landed_rows}})
), tested AS (
    SELECT
        night, feed, row_count,
        count(*) FILTER (bad_key) AS bad_keys, count(*) FILTER (bad_ratio) AS bad_ratios
    FROM latest
    JOIN keyed USING (load)
    WHERE row_count IS NOT NULL
    GROUP BY ALL
)
SELECT
    nights.night,
    l.row_count AS listing_rows, l.bad_keys AS listing_bad_keys,
    s.row_count AS split_rows, s.bad_keys AS split_bad_keys, s.bad_ratios AS split_bad_ratios,
    CASE
        WHEN l.row_count IS NULL OR s.row_count IS NULL THEN 'failed'
        WHEN l.bad_keys > 0 OR s.bad_keys > 0 OR s.bad_ratios > 0 THEN 'red'
        ELSE 'green'
    END AS status
FROM (SELECT DISTINCT timezone('UTC', extracted_at)::DATE AS night FROM reference_pages) AS nights
LEFT JOIN tested AS l ON l.night = nights.night AND l.feed = 'listing'
LEFT JOIN tested AS s ON s.night = nights.night AND s.feed = 'splits'
