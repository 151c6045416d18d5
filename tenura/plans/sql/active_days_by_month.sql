-- uses: active_customer_days
SELECT customer_id, month_start_date, count(*) AS active_days
FROM active_customer_days
GROUP BY ALL
