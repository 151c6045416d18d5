-- uses: customer_month_states, report_months
WITH churns AS (
    SELECT c.month_start_date AS churn_month, min(r.month_start_date) AS return_month
    FROM (FROM customer_month_states WHERE state = 'churned') c
    LEFT JOIN (FROM customer_month_states WHERE is_active) r ON r.customer_id = c.customer_id AND r.tenure > c.tenure
    GROUP BY c.customer_id, c.month_start_date
)
SELECT churn_month, date_diff('month', churn_month, month_start_date) AS months_since_churn,
       count(*) AS churned_customers,
       count(*) FILTER (return_month = month_start_date) AS returned_customers,
       count(*) FILTER (return_month <= month_start_date) / count(*) AS returned_share
FROM churns
JOIN report_months ON month_start_date > churn_month
GROUP BY ALL
