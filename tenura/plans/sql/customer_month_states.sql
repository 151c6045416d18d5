-- uses: active_days_by_month, report_months
SELECT c.customer_id, first_month, m.month_start_date, date_diff('month', first_month, m.month_start_date) AS tenure,
       active_days IS NOT NULL AS is_active,
       CASE WHEN tenure = 0 THEN 'new'
            WHEN lag(is_active) OVER in_time THEN if(is_active, 'retained', 'churned')
            ELSE if(is_active, 'reactivated', 'dormant') END AS state
FROM (SELECT customer_id, min(month_start_date) AS first_month FROM active_days_by_month GROUP BY ALL) c
JOIN report_months m ON m.month_start_date >= first_month
LEFT JOIN active_days_by_month a ON a.customer_id = c.customer_id AND a.month_start_date = m.month_start_date
WHERE c.customer_id IS NOT NULL
WINDOW in_time AS (PARTITION BY c.customer_id ORDER BY m.month_start_date)
