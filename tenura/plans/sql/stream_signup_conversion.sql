SELECT s.customer_id, signup_at, min(a.changed_at) AS converted_at, converted_at IS NOT NULL AS converted
FROM (
    SELECT customer_id, changed_at AS signup_at
    FROM customer_feed
    WHERE change_type = 'insert' AND customer_id IS NOT NULL AND changed_at IS NOT NULL
) s
LEFT JOIN (FROM activity_feed WHERE from_date <= to_date) a
    ON a.customer_id = s.customer_id AND a.changed_at BETWEEN signup_at AND signup_at + INTERVAL 168 HOUR
GROUP BY s.customer_id, signup_at
