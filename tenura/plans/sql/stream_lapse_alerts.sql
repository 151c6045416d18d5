SELECT e.customer_id, e.subscription_id, e.to_date AS paid_through, e.to_date + 4 AS alert_date
FROM (SELECT DISTINCT customer_id, subscription_id, to_date FROM activity_feed) e
JOIN activity_feed d
    ON d.customer_id = e.customer_id AND d.subscription_id = e.subscription_id AND d.received_at < e.to_date + 4
WHERE e.to_date + 4 <= (SELECT max(received_at) FROM activity_feed)
GROUP BY e.customer_id, e.subscription_id, e.to_date
HAVING max(d.to_date) = e.to_date
