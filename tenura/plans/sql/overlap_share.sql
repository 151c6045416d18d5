-- uses: sound_rows
WITH judged AS (
    SELECT year(min(from_date)) AS join_year,
           bool_or(EXISTS (FROM sound_rows b
                           WHERE b.customer_id = a.customer_id AND b.subscription_id <> a.subscription_id
                             AND b.from_date <= a.to_date AND a.from_date <= b.to_date)) AS shares_a_day
    FROM sound_rows a
    GROUP BY customer_id
)
SELECT join_year, count(*) AS customers, count(*) FILTER (shares_a_day) AS overlapping_customers,
       overlapping_customers / count(*) AS overlap_share
FROM judged
GROUP BY ROLLUP (join_year)
HAVING count(*) > 0
