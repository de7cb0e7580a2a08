WITH runs AS (
    SELECT
        extracted_at,
        row_number() OVER (ORDER BY extracted_at) <= ceil(count(*) OVER () / 2) AS tracks_name
    FROM (SELECT DISTINCT extracted_at FROM board_listing WHERE board = 'TQBR')
), listed AS (
    SELECT DISTINCT extracted_at, secid, if(tracks_name, secname, NULL) AS full_name, struct_pack(
        short_name := shortname,
        price_decimals := decimals::BIGINT,
        listing_from_date := history_from,
        listing_till_date := if(
            history_till = max(history_till) OVER (PARTITION BY extracted_at),
            DATE '9999-12-31',
            history_till
        )
    ) AS state
    FROM board_listing
    JOIN runs USING (extracted_at)
    WHERE board = 'TQBR'
), states AS (
    SELECT secid, extracted_at, tracks_name, min(full_name) AS full_name, min(state) AS state
    FROM runs
    JOIN (
        SELECT secid, min(extracted_at) AS first_seen FROM listed WHERE secid IS NOT NULL GROUP BY 1
    ) ON extracted_at >= first_seen
    LEFT JOIN listed USING (extracted_at, secid)
    GROUP BY secid, extracted_at, tracks_name
    HAVING count(*) = 1
), changes AS (
    SELECT * FROM states
    WINDOW in_order AS (PARTITION BY secid ORDER BY extracted_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER in_order
        OR (tracks_name AND full_name IS DISTINCT FROM lag(full_name) OVER in_order)
)
SELECT
    'MOEX' AS exchange, secid AS sec_id, 'TQBR' AS board, state.short_name, full_name,
    state.price_decimals, state.listing_from_date, state.listing_till_date,
    extracted_at AS valid_from,
    coalesce(
        lead(extracted_at) OVER (PARTITION BY secid ORDER BY extracted_at),
        TIMESTAMPTZ '9999-12-31 00:00:00+00'
    ) AS valid_to
FROM changes
QUALIFY state IS NOT NULL
