-- uses: customer_month_states, customer_countries
WITH quarters AS (
    SELECT customer_id, date_trunc('quarter', month_start_date)::DATE AS quarter_start_date,
           bool_or(is_active) AS active,
           lag(active, 1, false) OVER (PARTITION BY customer_id ORDER BY quarter_start_date) AS was_active
    FROM customer_month_states
    WHERE month_start_date < '2024-07-01'
    GROUP BY customer_id, quarter_start_date
)
SELECT market, quarter_start_date,
       count(*) FILTER (active) AS active_customers,
       count(*) FILTER (active AND was_active) AS retained_customers,
       count(*) FILTER (was_active AND NOT active) AS churned_customers,
       retained_customers / nullif(lag(active_customers) OVER (PARTITION BY market ORDER BY quarter_start_date), 0)
           AS retention_rate
FROM quarters
LEFT JOIN customer_countries USING (customer_id)
LEFT JOIN country_markets USING (customer_country)
GROUP BY market, quarter_start_date
