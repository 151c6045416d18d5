-- uses: winning_changes, subscription_periods, dim_customer, monthly_activity
WITH held(table_name, customer_id, is_row) AS (
    SELECT 'customers', customer_id, true FROM customers
    UNION ALL SELECT 'activity', customer_id, true FROM activity
    UNION ALL SELECT 'acq_orders', customer_id, true FROM acq_orders
    UNION ALL SELECT 'fct_customer_subscription_period', customer_id, true FROM subscription_periods
    UNION ALL SELECT 'dim_customer', customer_id, true FROM dim_customer
    UNION ALL SELECT 'fct_customer_monthly_activity', customer_id, true FROM monthly_activity
)
SELECT table_name, count(is_row) AS rows_before, count(is_row) - count(e.customer_id) AS rows_after,
       count(DISTINCT e.customer_id) AS customers_removed
FROM unnest(['customers', 'activity', 'acq_orders', 'fct_customer_subscription_period', 'dim_customer',
             'fct_customer_monthly_activity']) tables(table_name)
LEFT JOIN held USING (table_name)
LEFT JOIN (FROM winning_changes WHERE change_type = 'delete') e ON e.customer_id = held.customer_id
GROUP BY table_name
