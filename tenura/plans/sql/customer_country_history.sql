-- uses: valid_changes, customer_countries
WITH events AS (
    SELECT customer_id, changed_at, change_type <> 'delete' AS opens, customer_country
    FROM valid_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_id, changed_at)
    UNION ALL
    SELECT customer_id, NULL, true, customer_country FROM customer_countries
),
effective AS (
    SELECT * FROM events
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    QUALIFY NOT (opens AND lag(opens, 1, false) OVER in_time
                 AND customer_country IS NOT DISTINCT FROM lag(customer_country) OVER in_time)
)
SELECT customer_id, count(*) FILTER (opens) OVER in_time AS version_number, customer_country,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM effective
WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
QUALIFY opens
