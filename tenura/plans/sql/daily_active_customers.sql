-- uses: known_customer_days, report_days
WITH days AS (
    SELECT *, lag(date_day) OVER in_time AS previous_day, lead(date_day) OVER in_time AS next_day
    FROM known_customer_days
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY date_day)
)
SELECT r.date_day,
       count(customer_id) AS active_customers,
       count(customer_id) FILTER (previous_day IS NULL) AS new_customers,
       count(customer_id) FILTER (previous_day < r.date_day - 1) AS returning_customers,
       (SELECT count(*) FROM days y WHERE y.date_day + 1 = r.date_day AND y.next_day IS DISTINCT FROM y.date_day + 1)
           AS lapsed_customers
FROM report_days r
LEFT JOIN days ON days.date_day = r.date_day
GROUP BY r.date_day
