-- uses: monthly_activity
SELECT date_trunc('quarter', cohort_month)::DATE AS cohort_group,
       format('{}-Q{}', year(cohort_month), quarter(cohort_month)) AS cohort_label,
       count(*) AS cohort_size,
       format('{} (n={:,})', cohort_label, cohort_size) AS legend
FROM monthly_activity
WHERE months_since_acquisition = 0
GROUP BY cohort_group, cohort_label
