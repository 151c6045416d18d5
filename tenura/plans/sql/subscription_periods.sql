-- uses: collapse_periods
SELECT customer_id, subscription_id,
       from_date AS subscription_period_start_date,
       to_date AS subscription_period_end_date,
       min(from_date) OVER subscription AS subscription_start_date,
       row_number() OVER (subscription ORDER BY from_date NULLS FIRST) AS subscription_period
FROM collapse_periods
WINDOW subscription AS (PARTITION BY customer_id, subscription_id)
