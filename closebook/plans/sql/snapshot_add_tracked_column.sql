WITH details AS (
    SELECT * FROM (SELECT DISTINCT secid, isin, lotsize FROM security_details)
    QUALIFY count(*) OVER (PARTITION BY secid) = 1
)
SELECT v.*, isin, lotsize AS lot_size
FROM ({{main_board_versions}}) AS v
LEFT JOIN details ON secid = sec_id AND valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00'
