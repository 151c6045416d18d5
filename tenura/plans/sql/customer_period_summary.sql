-- uses: known_customer_days
WITH days AS (
    SELECT *, date_day - (row_number() OVER in_time)::INT AS run, date_day - lag(date_day) OVER in_time - 1 AS gap
    FROM known_customer_days
    WHERE date_day BETWEEN '2023-07-25' AND '2024-07-24'
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY date_day)
)
SELECT customer_id, count(*) AS active_days, count(DISTINCT month_start_date) AS active_months,
       min(date_day) AS first_active_day, max(date_day) AS last_active_day,
       max(run_days) AS longest_run_days, coalesce(max(gap), 0) AS longest_gap_days
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, run) AS run_days FROM days)
GROUP BY customer_id
