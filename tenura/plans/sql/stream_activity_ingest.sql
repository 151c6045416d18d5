SELECT DISTINCT customer_id, subscription_id, from_date, to_date
FROM activity_feed
WHERE customer_id IS NOT NULL AND subscription_id IS NOT NULL AND from_date <= to_date
