-- Each value array as a map from expected name to text, and whether all its values fit.
WITH arrays AS (
    SELECT feed, page_id, load, names, unnest(data) AS cells, generate_subscripts(data, 1) AS row_no
    FROM ({{opened_pages}})
), named_cells AS (
    SELECT
        *,
        json_extract_string(cells, list_position(names, name) - 1) AS text,
        json_type(json_extract(cells, list_position(names, name) - 1)) = 'VARCHAR' AS is_string
    FROM arrays
    JOIN ({{expected_names}}) USING (feed)
)
SELECT
    load,
    map_from_entries(list((name, text))) AS cell,
    bool_and(json_type(cells) = 'ARRAY' AND (text IS NULL OR CASE kind
        WHEN 'text' THEN is_string
        WHEN 'date' THEN try_cast(text AS DATE)::VARCHAR = text AND length(text) = 10
        WHEN 'double' THEN NOT is_string AND isfinite(try_cast(text AS DOUBLE))
        WHEN 'int' THEN NOT is_string AND try_cast(text AS INT) = try_cast(text AS DOUBLE)
        WHEN 'bigint' THEN NOT is_string AND try_cast(text AS BIGINT) = try_cast(text AS DOUBLE)
    END IS TRUE)) AS fits
FROM named_cells
GROUP BY load, page_id, row_no
