-- uses: customer_bounds
WITH RECURSIVE holders AS (SELECT DISTINCT customer_id, subscription_id FROM activity WHERE customer_id IS NOT NULL),
reachable AS (
    SELECT customer_id, customer_id AS member FROM holders
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r
    JOIN holders a ON a.customer_id = r.member
    JOIN holders b ON b.subscription_id = a.subscription_id
)
SELECT r.customer_id, min(member) AS group_id, count(*) AS group_size, min(customer_join_date) AS group_join_date
FROM reachable r
JOIN customer_bounds b ON b.customer_id = r.member
GROUP BY r.customer_id
