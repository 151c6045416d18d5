-- uses: customer_month_states, active_days_by_month
WITH judged AS (
    SELECT min_days::BIGINT AS min_days, month_start_date,
           coalesce(active_days, 0) >= min_days AS qualifies,
           lag(qualifies, 1, false) OVER in_time AS qualified,
           sum(qualifies::INT) OVER in_time AS times
    FROM customer_month_states
    LEFT JOIN active_days_by_month USING (customer_id, month_start_date),
    unnest([1, 7, 15, 28]) thresholds(min_days)
    WINDOW in_time AS (PARTITION BY min_days, customer_id ORDER BY month_start_date)
)
SELECT min_days, month_start_date,
       count(*) FILTER (qualifies) AS active_customers,
       count(*) FILTER (qualifies AND times = 1) AS new_customers,
       count(*) FILTER (qualifies AND times > 1 AND NOT qualified) AS reactivated_customers,
       count(*) FILTER (qualified AND NOT qualifies) AS churned_customers,
       churned_customers / nullif(lag(active_customers) OVER (PARTITION BY min_days ORDER BY month_start_date), 0)
           AS churn_rate
FROM judged
GROUP BY min_days, month_start_date
