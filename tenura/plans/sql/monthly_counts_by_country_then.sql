-- uses: delivered_activity, customer_country_history
WITH judged AS (
    SELECT customer_id, month, month + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS last_instant,
           bool_or(from_date <= last_day(month) AND to_date >= month) AS active,
           bool_or(from_date < month AND to_date >= month - INTERVAL 1 MONTH) AS was_active
    FROM delivered_activity, generate_series(DATE '2024-08-01', DATE '2024-11-01', INTERVAL 1 MONTH) months(month)
    WHERE customer_id IS NOT NULL AND from_date <= to_date
    GROUP BY customer_id, month
)
SELECT month::DATE AS month_start_date, customer_country,
       count(*) FILTER (active) AS active_customers, count(*) FILTER (NOT active) AS churned_customers
FROM judged j
LEFT JOIN customer_country_history h
    ON h.customer_id = j.customer_id
   AND coalesce(valid_from, '-infinity') <= last_instant AND last_instant < coalesce(valid_to, 'infinity')
WHERE active OR was_active
GROUP BY ALL
