SELECT * FROM (
    SELECT board, dt, secid AS sec_id, unnest([
        if(legalcloseprice <= 0, 'close_not_positive', NULL),
        if(low > high, 'low_above_high', NULL),
        if(closeprice < low OR closeprice > high, 'last_outside_range', NULL),
        if(volume > 0 AND numtrades = 0, 'volume_without_trades', NULL),
        if(volume <> floor(volume), 'fractional_volume', NULL)
    ]) AS rule_name
    FROM ({{current_history}})
)
WHERE rule_name IS NOT NULL
