-- uses: subscription_periods, dim_customer, calendar_days, monthly_activity
SELECT 'stg_customers' AS relation_name, 'view' AS materialized,
       count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
FROM customers
UNION ALL SELECT 'stg_activity', 'view', count(*), count(DISTINCT customer_id) FROM activity
UNION ALL SELECT 'stg_acq_orders', 'view', count(*), count(DISTINCT customer_id) FROM acq_orders
UNION ALL SELECT 'fct_customer_subscription_period', 'table', count(*), count(DISTINCT customer_id)
          FROM subscription_periods
UNION ALL SELECT 'dim_customer', 'table', count(*), count(DISTINCT customer_id) FROM dim_customer
UNION ALL SELECT 'dim_date', 'table', count(*), NULL FROM calendar_days
UNION ALL SELECT 'fct_customer_monthly_activity', 'table', count(*), count(DISTINCT customer_id) FROM monthly_activity
