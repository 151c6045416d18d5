SELECT customer_id, subscription_id, from_date, max(to_date) AS to_date
FROM activity
GROUP BY ALL
