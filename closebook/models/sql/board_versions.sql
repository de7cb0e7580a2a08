-- Every ticker's state in every run of its board: its values, absent, or disputed and skipped.
WITH listed AS (
    SELECT DISTINCT board, extracted_at, secid, struct_pack(
        short_name := shortname,
        full_name := secname,
        price_decimals := decimals::BIGINT,
        listing_from_date := history_from,
        listing_till_date := if(
            history_till = max(history_till) OVER (PARTITION BY board, extracted_at),
            DATE '9999-12-31',
            history_till
        )
    ) AS state
    FROM board_listing
), states AS (
    SELECT board, secid, extracted_at, min(state) AS state
    FROM (SELECT DISTINCT board, extracted_at FROM listed)
    JOIN (SELECT DISTINCT board, secid FROM listed WHERE secid IS NOT NULL) USING (board)
    LEFT JOIN listed USING (board, extracted_at, secid)
    GROUP BY board, secid, extracted_at
    HAVING count(*) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY board, secid ORDER BY extracted_at)
)
SELECT
    'MOEX' AS exchange, secid AS sec_id, board, state.*,
    extracted_at AS valid_from,
    coalesce(
        lead(extracted_at) OVER (PARTITION BY board, secid ORDER BY extracted_at),
        TIMESTAMPTZ '9999-12-31 00:00:00+00'
    ) AS valid_to
FROM changes
QUALIFY state IS NOT NULL
