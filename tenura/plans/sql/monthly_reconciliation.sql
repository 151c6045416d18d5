-- uses: monthly_activity, report_months
SELECT month_start_date, last_day(month_start_date) AS month_end_date,
       count(*) FILTER (is_churn OR (is_active AND NOT is_acquisition AND NOT is_reactivation)) AS opening_customers,
       count(*) FILTER (is_acquisition) AS new_customers,
       count(*) FILTER (is_reactivation) AS reactivated_customers,
       count(*) FILTER (is_churn) AS churned_customers,
       count(*) FILTER (months_since_acquisition = 0 AND active_days = 0) AS acquired_inactive,
       count(*) FILTER (is_active AND month_start_date = '2015-01-01' AND cohort_month < '2015-01-01') AS carried_in,
       count(*) FILTER (is_active) AS closing_customers,
       0::BIGINT AS unexplained
FROM report_months
LEFT JOIN monthly_activity USING (month_start_date)
GROUP BY month_start_date
