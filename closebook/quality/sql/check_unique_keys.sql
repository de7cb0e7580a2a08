SELECT model, key_value, count(*) AS occurrences
FROM ({{model_keys}})
WHERE key_value IS NOT NULL
GROUP BY model, key_value
HAVING count(*) > 1
