-- uses: known_customer_days
SELECT grace::BIGINT AS grace_days,
       date_trunc('month', date_day + grace + 1)::DATE AS month_start_date,
       count(*) AS lapses,
       count(DISTINCT customer_id) AS lapsed_customers,
       count(*) FILTER (next_day <= '2024-07-24') AS recovered_lapses
FROM (
    SELECT customer_id, date_day, lead(date_day) OVER (PARTITION BY customer_id ORDER BY date_day) AS next_day
    FROM known_customer_days
), unnest([0, 7, 30, 60]) graces(grace)
WHERE (next_day IS NULL OR next_day - date_day - 1 >= grace + 1) AND date_day + grace + 1 <= '2024-07-24'
GROUP BY ALL
