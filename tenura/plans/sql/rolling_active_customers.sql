-- uses: report_days
SELECT date_day,
       count(DISTINCT customer_id) FILTER (to_date > date_day - 7) AS active_7d,
       count(DISTINCT customer_id) FILTER (to_date > date_day - 28) AS active_28d,
       count(DISTINCT customer_id) AS active_90d
FROM report_days
LEFT JOIN (FROM activity WHERE from_date <= to_date AND to_date >= '2015-01-01')
    ON from_date <= date_day AND to_date > date_day - 90
GROUP BY date_day
