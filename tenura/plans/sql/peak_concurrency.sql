-- uses: sound_rows, calendar_days
WITH loads AS (
    SELECT customer_id, date_day, count(DISTINCT subscription_id) AS held
    FROM sound_rows
    JOIN calendar_days ON date_day BETWEEN from_date AND to_date
    WHERE date_day <= '2024-07-24'
    GROUP BY ALL
)
SELECT customer_id, max(held) AS peak_subscriptions, first(date_day ORDER BY held DESC, date_day) AS first_peak_date,
       count(*) FILTER (held >= 2) AS overlap_days, sum(held)::BIGINT AS subscription_days
FROM loads
GROUP BY customer_id
