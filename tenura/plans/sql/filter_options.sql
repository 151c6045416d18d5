-- uses: monthly_activity, month_bounds
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value) AS position
FROM (
    SELECT 'country' AS dimension, customer_country AS value FROM monthly_activity
    UNION SELECT 'category', taxonomy_business_category_group FROM monthly_activity
    UNION SELECT 'min_month', min_month::VARCHAR FROM month_bounds
    UNION SELECT 'max_month', max_month::VARCHAR FROM month_bounds
)
WHERE value IS NOT NULL
