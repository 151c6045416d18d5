-- uses: monthly_activity
SELECT make_date(year(cohort_month), 1, 1) AS cohort_group, months_since_acquisition,
       count(*) FILTER (is_active) AS active_customers,
       count(*) AS eligible_customers,
       active_customers / eligible_customers * 100 AS retention_pct
FROM monthly_activity
WHERE months_since_acquisition <= 24
GROUP BY cohort_group, months_since_acquisition
