WITH tickers AS (
    SELECT load, cell['SECID'] AS secid, count(*) AS copies FROM ({{landed_rows}}) GROUP BY ALL
), tested AS (
    SELECT
        load.market, load.board, load.dt, load.extracted_at, pages, row_count,
        if(row_count IS NULL, NULL, coalesce(sum(copies) FILTER (secid IS NULL), 0))::BIGINT
            AS null_keys,
        if(row_count IS NULL, NULL, count(secid) FILTER (copies > 1)) AS repeated_keys
    FROM (FROM ({{landed_loads}}) LEFT JOIN tickers USING (load))
    WHERE load.feed = 'history'
    GROUP BY load, pages, row_count
)
SELECT
    *,
    CASE
        WHEN row_count IS NULL THEN 'failed'
        WHEN row_count = 0 THEN 'skipped'
        WHEN null_keys > 0 OR repeated_keys > 0 THEN 'red'
        ELSE 'green'
    END AS status,
    coalesce(arg_max(row_count, extracted_at) FILTER (row_count > 0) OVER (
        PARTITION BY market, board, dt ORDER BY extracted_at
    ), 0) AS partition_rows
FROM tested
