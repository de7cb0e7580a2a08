SELECT security_key, sec_id, listing_from_date, listing_till_date
FROM ({{security_dim_build}})
WHERE listing_from_date > listing_till_date
