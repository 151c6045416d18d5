SELECT customer_id, min(from_date) AS customer_join_date, max(to_date) AS latest_end_date,
       CASE WHEN customer_join_date IS NULL THEN 'Inactive'
            WHEN latest_end_date >= DATE '2024-11-15' THEN 'Active'
            ELSE 'Expired' END AS customer_status,
       count(delivery_id) AS deliveries
FROM (FROM activity UNION ALL BY NAME FROM activity_feed)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
