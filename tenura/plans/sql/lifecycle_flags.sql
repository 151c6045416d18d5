-- uses: customer_months, active_days_by_month
SELECT customer_id, month_start_date, first_active_date, cohort_month,
       date_diff('month', cohort_month, month_start_date) AS months_since_acquisition,
       days AS active_days,
       days_in_month - days AS non_active_days,
       days > 0 AS is_active,
       month_start_date = cohort_month AS is_acquisition,
       days > 0 AND month_start_date <> cohort_month AND lag(days) OVER in_time = 0 AS is_reactivation,
       days = 0 AND lag(days) OVER in_time > 0 AS is_churn
FROM (
    SELECT customer_months.*, coalesce(active_days, 0) AS days
    FROM customer_months
    LEFT JOIN active_days_by_month USING (customer_id, month_start_date)
)
WINDOW in_time AS (PARTITION BY customer_id ORDER BY month_start_date)
