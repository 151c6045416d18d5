WITH cells(table_name, column_name, number, text) AS (
    SELECT 'customers', 'customer_id', customer_id, customer_id::VARCHAR FROM customers
    UNION ALL SELECT 'customers', 'customer_country', 0, customer_country FROM customers
    UNION ALL SELECT 'acq_orders', 'customer_id', customer_id, customer_id::VARCHAR FROM acq_orders
    UNION ALL SELECT 'acq_orders', 'taxonomy_business_category_group', 0, taxonomy_business_category_group
              FROM acq_orders
    UNION ALL SELECT 'activity', 'customer_id', customer_id, customer_id::VARCHAR FROM activity
    UNION ALL SELECT 'activity', 'subscription_id', subscription_id, subscription_id::VARCHAR FROM activity
    UNION ALL SELECT 'activity', 'from_date', from_date - DATE '1970-01-01', from_date::VARCHAR FROM activity
    UNION ALL SELECT 'activity', 'to_date', to_date - DATE '1970-01-01', to_date::VARCHAR FROM activity
),
declared(table_name, column_name) AS (
    SELECT 'customers', unnest(['customer_id', 'customer_country'])
    UNION ALL SELECT 'acq_orders', unnest(['customer_id', 'taxonomy_business_category_group'])
    UNION ALL SELECT 'activity', unnest(['customer_id', 'subscription_id', 'from_date', 'to_date'])
)
SELECT table_name, column_name,
       count(frequency) AS row_count,
       count(frequency) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       coalesce(max(frequency), 0) AS top_count,
       first(text ORDER BY number, text) FILTER (text IS NOT NULL) AS min_value,
       last(text ORDER BY number, text) FILTER (text IS NOT NULL) AS max_value
FROM declared
LEFT JOIN (SELECT *, count(text) OVER (PARTITION BY table_name, column_name, text) AS frequency FROM cells)
    USING (table_name, column_name)
GROUP BY table_name, column_name
