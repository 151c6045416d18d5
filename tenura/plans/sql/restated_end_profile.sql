-- uses: collapse_periods
SELECT r.to_date,
       count(*) AS reported_rows,
       count(*) FILTER (p.to_date > r.to_date) AS superseded_rows,
       superseded_rows / reported_rows AS superseded_share,
       avg(p.to_date - r.to_date) FILTER (p.to_date > r.to_date) AS mean_extension_days
FROM (SELECT DISTINCT * FROM activity WHERE to_date IS NOT NULL) r
JOIN collapse_periods p
    ON p.customer_id IS NOT DISTINCT FROM r.customer_id
   AND p.subscription_id IS NOT DISTINCT FROM r.subscription_id
   AND p.from_date IS NOT DISTINCT FROM r.from_date
GROUP BY r.to_date
