WITH latest AS (
    SELECT load FROM ({{landed_loads}})
    WHERE row_count > 0
    QUALIFY load.extracted_at = max(load.extracted_at) OVER (
        PARTITION BY load.feed, load.engine, load.market, load.board, load.dt
    )
)
SELECT cell, unnest(load) FROM ({{landed_rows}}) SEMI JOIN latest USING (load)
