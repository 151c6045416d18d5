-- uses: sound_rows
WITH RECURSIVE spans AS (
    SELECT customer_id, subscription_id, min(from_date) AS first_day, max(to_date) AS last_day
    FROM sound_rows
    GROUP BY ALL
),
linked AS (
    SELECT s.*, first(p.subscription_id ORDER BY p.last_day DESC, p.subscription_id) AS predecessor_id
    FROM spans s
    LEFT JOIN spans p ON p.customer_id = s.customer_id AND p.last_day BETWEEN s.first_day - 7 AND s.first_day - 1
    GROUP BY ALL
),
traced AS (
    SELECT customer_id, subscription_id, predecessor_id,
           subscription_id AS root_subscription_id, first_day AS root_start_date, 0::BIGINT AS switches
    FROM linked
    WHERE predecessor_id IS NULL
    UNION ALL
    SELECT l.customer_id, l.subscription_id, l.predecessor_id, root_subscription_id, root_start_date, switches + 1
    FROM linked l
    JOIN traced t ON t.customer_id = l.customer_id AND t.subscription_id = l.predecessor_id
)
SELECT * FROM traced
