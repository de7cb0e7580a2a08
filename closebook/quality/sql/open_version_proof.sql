WITH last_listing AS (
    SELECT secid FROM board_listing
    WHERE board = 'TQBR'
    QUALIFY extracted_at = max(extracted_at) OVER ()
), counts AS (
    SELECT
        count(*) AS versions,
        count(DISTINCT sec_id) AS securities,
        (SELECT count(*) FROM ({{open_versions}})) AS open_versions,
        (SELECT count(DISTINCT secid) FROM last_listing) AS listing_tickers
    FROM ({{main_board_versions}})
)
SELECT *, securities = open_versions AND open_versions = listing_tickers AS counts_agree FROM counts
