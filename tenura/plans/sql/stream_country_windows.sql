-- uses: customer_countries
SELECT changed_at::DATE - days_back::INT AS window_start, customer_country, count(*) AS changes
FROM (
    SELECT DISTINCT changed_at, customer_id, subscription_id, from_date, to_date
    FROM activity_feed
    WHERE received_at - INTERVAL 72 HOUR <= changed_at
)
LEFT JOIN customer_countries USING (customer_id), range(7) offsets(days_back)
GROUP BY ALL
