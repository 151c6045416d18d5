-- uses: csv_ingest
WITH periods AS (
    SELECT dense_rank() OVER (ORDER BY export_date) AS number, export_date,
           customer_id, subscription_id, from_date, max(to_date) AS to_date
    FROM csv_ingest
    WHERE table_name = 'activity'
    GROUP BY export_date, customer_id, subscription_id, from_date
)
SELECT e.export_date,
       coalesce(n.customer_id, o.customer_id) AS customer_id,
       coalesce(n.subscription_id, o.subscription_id) AS subscription_id,
       coalesce(n.from_date, o.from_date) AS from_date,
       CASE WHEN o.number IS NULL THEN 'added'
            WHEN n.number IS NULL THEN 'removed'
            WHEN o.to_date IS DISTINCT FROM n.to_date THEN 'end_changed' END AS change_kind,
       o.to_date AS old_to_date, n.to_date AS new_to_date
FROM periods o
FULL JOIN periods n
    ON n.number = o.number + 1
   AND n.customer_id IS NOT DISTINCT FROM o.customer_id
   AND n.subscription_id IS NOT DISTINCT FROM o.subscription_id
   AND n.from_date IS NOT DISTINCT FROM o.from_date
JOIN (SELECT DISTINCT number, export_date FROM periods WHERE number > 1) e
    ON e.number = coalesce(n.number, o.number + 1)
WHERE change_kind IS NOT NULL
