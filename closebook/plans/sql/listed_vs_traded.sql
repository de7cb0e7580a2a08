WITH last_day AS (
    SELECT dt, secid FROM ({{main_board_history}}) QUALIFY dt = max(dt) OVER ()
), on_board AS (
    SELECT sec_id AS secid FROM ({{site_export_securities}})
)
SELECT *, listed = traded AS counts_agree
FROM (
    SELECT
        (SELECT max(dt) FROM last_day) AS trade_date,
        (SELECT count(*) FROM on_board) AS listed,
        (SELECT count(*) FROM last_day) AS traded,
        (SELECT count(*) FROM on_board ANTI JOIN last_day USING (secid)) AS listed_only,
        (SELECT count(DISTINCT secid) FROM last_day ANTI JOIN on_board USING (secid)) AS traded_only
)
