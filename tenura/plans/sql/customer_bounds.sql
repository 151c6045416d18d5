SELECT customer_id,
       min(from_date) AS customer_join_date,
       max(to_date) AS latest_end_date,
       date_trunc('month', min(from_date))::DATE AS cohort_month
FROM activity
GROUP BY customer_id
