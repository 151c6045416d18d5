-- uses: known_customer_days, customer_countries
SELECT customer_id, customer_country,
       row_number() OVER (PARTITION BY customer_country ORDER BY active_days DESC, last_active_day DESC, customer_id)
           AS audience_rank,
       active_days, last_active_day
FROM (
    SELECT customer_id, count(*) AS active_days, max(date_day) AS last_active_day FROM known_customer_days GROUP BY ALL
)
JOIN customer_countries USING (customer_id)
WHERE last_active_day < '2024-07-24' AND customer_country IS NOT NULL
QUALIFY audience_rank <= 100
