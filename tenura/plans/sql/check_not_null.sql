SELECT 'stg_activity' AS model, 'subscription_id' AS column_name, * FROM activity WHERE subscription_id IS NULL
UNION ALL BY NAME
SELECT 'stg_customers' AS model, 'customer_id' AS column_name, * FROM customers WHERE customer_id IS NULL
UNION ALL BY NAME
SELECT 'stg_acq_orders' AS model, 'customer_id' AS column_name, * FROM acq_orders WHERE customer_id IS NULL
