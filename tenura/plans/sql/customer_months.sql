-- uses: customer_bounds, report_months
SELECT customer_id, month_start_date, customer_join_date AS first_active_date, cohort_month,
       day(last_day(month_start_date)) AS days_in_month
FROM customer_bounds
JOIN report_months ON month_start_date >= cohort_month
