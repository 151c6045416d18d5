-- uses: check_unique, check_unique_combination, check_expression, subscription_periods, monthly_activity
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'stg_customers' AS model, 'unique' AS check_name, count(*) AS failures
    FROM check_unique WHERE check_unique.model = 'stg_customers'
    UNION ALL SELECT 'stg_acq_orders', 'unique', count(*) FROM check_unique WHERE model = 'stg_acq_orders'
    UNION ALL SELECT 'dim_customer', 'unique', count(*) FROM check_unique WHERE model = 'dim_customer'
    UNION ALL SELECT 'stg_customers', 'not_null', count(*) FROM customers WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_acq_orders', 'not_null', count(*) FROM acq_orders WHERE customer_id IS NULL
    UNION ALL SELECT 'dim_customer', 'not_null', count(*) FROM dim_customer WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_activity', 'not_null', count(*) FROM activity WHERE subscription_id IS NULL
    UNION ALL SELECT 'stg_activity', 'expression', count(*) FROM check_expression
    UNION ALL SELECT 'stg_activity', 'unique_combination', count(*) FROM check_unique_combination
    UNION ALL SELECT 'fct_customer_subscription_period', 'unique_combination', count(*)
              FROM (SELECT 1 FROM subscription_periods
                    GROUP BY customer_id, subscription_id, subscription_period_start_date HAVING count(*) > 1)
    UNION ALL SELECT 'fct_customer_monthly_activity', 'unique_combination', count(*)
              FROM (SELECT 1 FROM monthly_activity GROUP BY customer_id, month_start_date HAVING count(*) > 1)
)
