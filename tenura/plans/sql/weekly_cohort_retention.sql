-- uses: known_customer_days, customer_bounds
SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_since_acquisition,
       count(*) AS cohort_size, count(w.week) AS active_customers, active_customers / cohort_size * 100 AS retention_pct
FROM (
    SELECT customer_id, date_trunc('week', customer_join_date)::DATE AS cohort_week,
           unnest(generate_series(cohort_week, DATE '2024-07-22', INTERVAL 7 DAY)) AS week
    FROM customer_bounds
    WHERE customer_id IS NOT NULL AND customer_join_date BETWEEN '2015-01-01' AND '2024-07-24'
)
LEFT JOIN (SELECT DISTINCT customer_id, date_trunc('week', date_day) AS week FROM known_customer_days) w
    USING (customer_id, week)
GROUP BY cohort_week, weeks_since_acquisition
