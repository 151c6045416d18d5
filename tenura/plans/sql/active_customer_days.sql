SELECT DISTINCT customer_id, day::DATE AS date_day, date_trunc('month', day)::DATE AS month_start_date
FROM (
    SELECT customer_id,
           unnest(generate_series(greatest(from_date, DATE '2015-01-01'), least(to_date, DATE '2029-12-31'),
                                  INTERVAL 1 DAY)) AS day
    FROM activity
    WHERE from_date <= to_date
)
