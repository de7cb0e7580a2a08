-- Needs the tables `kept_so_far` and `offered`, both shaped like the fact.
SELECT *, if(price_key IN (SELECT price_key FROM kept_so_far), 'updated', 'inserted') AS merge_action
FROM offered
UNION ALL
SELECT *, 'kept' FROM kept_so_far ANTI JOIN offered USING (price_key)
