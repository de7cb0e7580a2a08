SELECT * FROM split_events
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY engine)
