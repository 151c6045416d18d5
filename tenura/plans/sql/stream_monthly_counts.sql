-- uses: customer_month_states
SELECT month_start_date,
       count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (state = 'new') AS new_customers,
       count(*) FILTER (state = 'reactivated') AS reactivated_customers,
       count(*) FILTER (state = 'churned') AS churned_customers
FROM customer_month_states
GROUP BY month_start_date
