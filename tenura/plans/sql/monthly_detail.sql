-- uses: monthly_rates
SELECT strftime(month_start_date, '%Y-%m') AS "Month",
       active_customers AS "Active customers",
       new_customers AS "New customers",
       reactivated_customers AS "Reactivated customers",
       churned_customers AS "Churned customers",
       round_even(retention_rate * 100 * 10, 0) / 10 AS "Retention rate (%)",
       round_even(churn_rate * 100 * 10, 0) / 10 AS "Churn rate (%)",
       round_even(acquisition_rate * 100 * 10, 0) / 10 AS "Acquisition rate (%)",
       round_even(reactivation_rate * 100 * 10, 0) / 10 AS "Reactivation rate (%)"
FROM monthly_rates
