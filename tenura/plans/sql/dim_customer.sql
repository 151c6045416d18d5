-- uses: customer_bounds
SELECT c.customer_id, customer_country, taxonomy_business_category_group, customer_join_date,
       CASE WHEN customer_join_date IS NULL THEN 'Inactive'
            WHEN latest_end_date >= DATE '2024-07-24' THEN 'Active'
            ELSE 'Expired' END AS customer_status
FROM customers c
LEFT JOIN acq_orders o ON o.customer_id = c.customer_id
LEFT JOIN customer_bounds b ON b.customer_id = c.customer_id
