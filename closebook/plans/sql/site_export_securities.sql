SELECT * EXCLUDE (valid_to, extracted_at, updated_at)
FROM ({{security_dim_build}})
WHERE valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00' AND listing_till_date = DATE '9999-12-31'
