SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS deliveries,
       count(*) FILTER (customer_id IS NULL OR subscription_id IS NULL) AS null_ids,
       count(*) FILTER (from_date IS NULL OR to_date IS NULL) AS null_dates,
       count(*) FILTER (to_date < from_date) AS reversed_dates,
       count(*) FILTER (received_at - INTERVAL 72 HOUR > changed_at) AS late_deliveries
FROM activity_feed
GROUP BY hour_start
