-- uses: monthly_rates
SELECT month_start_date, active_customers, new_customers, reactivated_customers, churned_customers FROM monthly_rates
