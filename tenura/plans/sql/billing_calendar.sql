-- uses: sound_rows, calendar_days
WITH periods AS (
    SELECT from_date, max(to_date) AS to_date,
           row_number() OVER (PARTITION BY customer_id, subscription_id ORDER BY from_date) AS number
    FROM sound_rows
    GROUP BY customer_id, subscription_id, from_date
)
SELECT date_day, isodow(date_day) AS day_of_week, dayname(date_day) AS day_name, day_name LIKE 'S%' AS is_weekend,
       date_trunc('month', date_day)::DATE AS month_start_date, last_day(date_day) AS month_end_date,
       monthname(date_day) AS month_name, date_trunc('quarter', date_day)::DATE AS quarter_start_date,
       year(date_day) AS year_number,
       (SELECT count(*) FROM periods WHERE from_date = date_day AND number = 1) AS new_subscriptions,
       (SELECT count(*) FROM periods WHERE from_date = date_day AND number > 1) AS renewals,
       (SELECT count(*) FROM periods WHERE to_date = date_day) AS period_ends
FROM calendar_days
WHERE date_day BETWEEN '2019-01-01' AND '2024-07-24'
