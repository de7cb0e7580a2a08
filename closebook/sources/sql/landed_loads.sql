-- Each load with its pages and its rows; `row_count` is null if the load fails.
WITH required AS (
    SELECT feed, list(name) AS expected FROM ({{expected_names}}) GROUP BY feed
), by_page AS (
    SELECT load, count(*) AS pages, bool_and(
        names IS NOT NULL AND data IS NOT NULL AND (feed = 'history' OR list_has_all(names, expected))
    ) AS sound
    FROM ({{opened_pages}})
    JOIN required USING (feed)
    GROUP BY load
), by_row AS (
    SELECT load, count(*) AS found, bool_and(fits) AS fits FROM ({{landed_rows}}) GROUP BY load
)
SELECT load, pages, CASE
    WHEN sound AND fits THEN found
    WHEN sound AND found IS NULL AND load.feed = 'history' THEN 0
END AS row_count
FROM by_page
LEFT JOIN by_row USING (load)
