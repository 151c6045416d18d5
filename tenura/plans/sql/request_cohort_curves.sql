-- uses: requested_rows
WITH cells AS (
    SELECT request_id, date_trunc(grain, cohort_month)::DATE AS cohort_group, months_since_acquisition,
           count(*) FILTER (is_active) AS active_customers,
           count(*) AS eligible_customers,
           active_customers / eligible_customers * 100 AS retention_pct,
           CASE grain WHEN 'Year' THEN strftime(cohort_month, '%Y')
                      WHEN 'Quarter' THEN strftime(cohort_month, '%Y-Q') || quarter(cohort_month)
                      WHEN 'Month' THEN strftime(cohort_month, '%Y-%m') END AS cohort_label
    FROM requested_rows
    WHERE cohort_label IS NOT NULL
      AND (timeframes IS NULL OR list_contains(timeframes, cohort_label))
      AND months_since_acquisition <= max_tenure_months
    GROUP BY request_id, cohort_group, cohort_label, months_since_acquisition
)
SELECT c.*, s.eligible_customers AS cohort_size
FROM cells c
LEFT JOIN (FROM cells WHERE months_since_acquisition = 0) s USING (request_id, cohort_group)
