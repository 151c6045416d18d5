SELECT customer_id,
       coalesce(c.n, 0) AS customer_rows, coalesce(o.n, 0) AS order_rows, coalesce(a.n, 0) AS activity_rows,
       c.n IS NULL AS is_orphan
FROM (SELECT customer_id, count(*) AS n FROM customers GROUP BY ALL) c
FULL JOIN (SELECT customer_id, count(*) AS n FROM acq_orders GROUP BY ALL) o USING (customer_id)
FULL JOIN (SELECT customer_id, count(*) AS n FROM activity GROUP BY ALL) a USING (customer_id)
WHERE customer_id IS NOT NULL AND (c.n IS NULL OR o.n IS NULL OR a.n IS NULL)
