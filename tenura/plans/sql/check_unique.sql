-- uses: dim_customer
SELECT model, customer_id, count(*) AS n_records
FROM (
    SELECT 'stg_customers' AS model, customer_id FROM customers
    UNION ALL SELECT 'stg_acq_orders', customer_id FROM acq_orders
    UNION ALL SELECT 'dim_customer', customer_id FROM dim_customer
)
WHERE customer_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
