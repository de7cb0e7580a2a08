WITH splits AS ({{usable_splits}})
SELECT
    this.sec_id,
    this.split_date AS from_date,
    coalesce(
        min(other.split_date) FILTER (other.split_date > this.split_date), DATE '9999-12-31'
    ) AS to_date,
    this.ratio,
    round(
        product(other.ratio ORDER BY other.split_date) FILTER (other.split_date <= this.split_date),
        6
    ) AS split_cum_factor
FROM splits AS this
JOIN splits AS other USING (sec_id)
GROUP BY this.sec_id, this.split_date, this.ratio
