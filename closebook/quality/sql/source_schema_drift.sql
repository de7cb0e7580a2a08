WITH declared AS (
    SELECT feed, list(name) AS expected FROM ({{expected_names}}) GROUP BY feed
), readable AS (
    SELECT feed, page_id, load.extracted_at, names, expected
    FROM ({{opened_pages}})
    JOIN declared USING (feed)
    WHERE names IS NOT NULL
), candidates AS (
    SELECT *, unnest(list_distinct(list_concat(names, expected))) AS column_name FROM readable
)
SELECT
    feed, column_name, if(list_contains(names, column_name), 'unknown', 'missing') AS drift,
    count(*) AS pages, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM candidates
WHERE list_contains(names, column_name) <> list_contains(expected, column_name)
GROUP BY ALL
