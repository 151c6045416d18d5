-- uses: monthly_activity
WITH cells AS (
    SELECT date_trunc('quarter', cohort_month)::DATE AS cohort_group, months_since_acquisition,
           count(*) FILTER (is_active) AS active_customers,
           count(*) AS eligible_customers,
           active_customers / eligible_customers * 100 AS retention_pct,
           format('{}-Q{}', year(cohort_month), quarter(cohort_month)) AS cohort_label
    FROM monthly_activity
    WHERE customer_country IN ('Aldermoor', 'Brevia')
      AND cohort_month BETWEEN '2022-02-01' AND '2024-07-01'
      AND months_since_acquisition <= 12
    GROUP BY cohort_group, cohort_label, months_since_acquisition
)
SELECT c.*, s.eligible_customers AS cohort_size, format('{} (n={:,})', c.cohort_label, cohort_size) AS legend
FROM cells c
JOIN cells s ON s.cohort_group = c.cohort_group AND s.months_since_acquisition = 0
WHERE c.cohort_label IN ('2022-Q1', '2023-Q1', '2023-Q4', '2024-Q2')
