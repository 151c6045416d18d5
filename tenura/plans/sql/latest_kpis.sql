-- uses: monthly_rates
SELECT month_start_date, active_customers, retention_rate, churn_rate, acquisition_rate
FROM monthly_rates
WHERE month_start_date = (SELECT max(month_start_date) FROM monthly_rates)
