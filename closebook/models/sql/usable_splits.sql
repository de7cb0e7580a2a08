SELECT secid AS sec_id, tradedate AS split_date, min(qty_after / qty_before) AS ratio
FROM split_events
WHERE extracted_at = (SELECT max(extracted_at) FROM split_events)
    AND secid IS NOT NULL AND tradedate IS NOT NULL AND qty_before > 0 AND qty_after > 0
GROUP BY secid, tradedate
HAVING count(DISTINCT (qty_before, qty_after)) = 1
